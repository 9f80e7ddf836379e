"""Models trained on warehouse data. Models with a cutoff train only on sales before that date."""
