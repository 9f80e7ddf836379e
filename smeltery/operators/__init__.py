"""Table-agnostic operators, designed for skewed data where one key holds a third of the rows."""
