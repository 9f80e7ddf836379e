"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lit, when

from smeltery.functions.amounts import is_inconsistent_sale
from smeltery.functions.dates import SENTINEL_DATES, is_after, is_bad_compact_date
from smeltery.functions.text import has_outer_spaces
from smeltery.operators.shape import any_of, union_with_label


def value_counts(
    df: DataFrame, columns: Sequence[str], value_col: str, where: Column | None = None
) -> DataFrame:
    """Return the ``row_count`` of each distinct value, including null, per ``column_name``."""
    unpivoted = df.unpivot([], list(columns), "column_name", value_col)
    filtered = unpivoted if where is None else unpivoted.filter(where)
    return filtered.groupBy("column_name", value_col).agg(count("*").alias("row_count"))


def find_null_or_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys with their ``row_count``."""
    counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.filter(any_of([col("row_count") > 1, *map(isnull, keys)]))


def find_untrimmed_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per column of each ``found_value`` with leading/trailing spaces."""
    return value_counts(
        df, columns, "found_value", has_outer_spaces(col("found_value"))
    )


def is_null_or_negative(column: str) -> Column:
    """Return whether a numeric column is null or negative."""
    return isnull(column) | (col(column) < 0)


def find_invalid_compact_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per column of each invalid or implausible yyyyMMdd ``raw_value``."""
    return value_counts(df, columns, "raw_value", is_bad_compact_date(col("raw_value")))


def find_out_of_order_dates(
    df: DataFrame, date_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return rows where any start date is after its end date, with a flag for each named pair."""
    flags = {
        name: is_after(col(start), col(end))
        for name, (start, end) in date_pairs.items()
    }
    return df.withColumns(flags).filter(any_of(map(col, flags)))


def find_inconsistent_amounts(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return the distinct inconsistent combinations of amount, quantity and price.

    Quantity and price must be positive, and amount must equal their product.
    """
    sale_cols = [col(amount_col), col(quantity_col), col(price_col)]
    return df.filter(is_inconsistent_sale(*sale_cols)).select(*sale_cols).distinct()


def find_out_of_range_dates(
    df: DataFrame, column: str, min_date: date, max_date: date
) -> DataFrame:
    """Return each date outside the inclusive range, with its ``problem`` and ``row_count``."""
    date_col = col(column)
    problem = when(date_col < min_date, "too_old").otherwise("future").alias("problem")
    out_of_range = df.filter(~date_col.between(min_date, max_date))
    return out_of_range.groupBy(column).agg(problem, count("*").alias("row_count"))


def find_sentinel_dates(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    sentinels: Iterable[date] = SENTINEL_DATES,
) -> DataFrame:
    """Return ``column_name``, ``record_id`` and ``found_date`` for every sentinel date found."""
    sentinel_literals = [lit(sentinel) for sentinel in sentinels]
    # Filter first to enable predicate pushdown and reduce the number of rows to unpivot.
    filtered = df.filter(any_of(col(name).isin(sentinel_literals) for name in columns))
    unpivoted = filtered.unpivot(id_col, list(columns), "column_name", "found_date")
    return unpivoted.filter(col("found_date").isin(sentinel_literals)).select(
        "column_name", col(id_col).cast("string").alias("record_id"), "found_date"
    )


def find_date_offset_mismatches(
    df: DataFrame, start_col: str, end_col: str, days: int, output_col: str
) -> DataFrame:
    """Return rows whose non-null dates are not ``days`` apart, with the gap in ``output_col``."""
    return df.withColumn(output_col, datediff(end_col, start_col)).filter(
        col(output_col) != days
    )


def count_rows_by_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per non-null key, with one count column named after each table."""
    keys = union_with_label(
        "_table", {name: df.select(key).dropna() for name, df in tables.items()}
    )
    return keys.groupBy(key).agg(
        *(count_if(col("_table") == t).alias(t) for t in tables)
    )


def find_grain_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``line_count``, ``distinct_lines`` and ``exact_repeats`` per duplicate non-null key."""
    row_counts = df.dropna(subset=list(keys)).groupBy(*df.columns).count()
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("count").alias("line_count"), count("*").alias("distinct_lines")
    )
    duplicates = key_counts.filter("line_count > 1")
    return duplicates.withColumn("exact_repeats", F.expr("line_count - distinct_lines"))


def count_violations(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    """Evaluate all count aggregates in one scan, returning ``check_name`` and ``violations``."""
    counts = df.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return counts.unpivot([], list(count_exprs), "check_name", "violations")
