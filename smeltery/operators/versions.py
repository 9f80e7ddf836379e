"""Versioned records: deduplication, validity intervals, SCD Type 2 history and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    floor,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from smeltery.operators.joins import left_join, lookup
from smeltery.scratch import checkpoint
from smeltery.session import get_shuffle_partitions

# Maximum number of a key's versions that an as-of join compares a row with at a time.
PAGE_SIZE = 64

# More salted slices would send more rows to the single task that orders a key across days.
MAX_SLICES_PER_DAY = 256


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies this limit before the shuffle, so each task sends at most ``count`` rows
    per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, which should sort newest first."""
    return get_top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def rebuild_validity_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or null for the last version.

    Versions are ordered by ``start`` and then ``tiebreakers``, nulls first.

    Only the last version starting on a given day depends on another day. Each day's versions are
    therefore first ordered within salted slices, where every row but the last has a same-day
    successor. The remaining rows, at most one per day and salt, are then windowed by key.
    """
    salt_count = min(get_shuffle_partitions(df.sparkSession), MAX_SLICES_PER_DAY)
    salt = pmod(xxhash64(spark_partition_id(), *tiebreakers), lit(salt_count))
    salted = df.withColumn("_slice", xxhash64(start, salt))
    slice_window = Window.partitionBy(*keys, start, "_slice").orderBy(*tiebreakers)
    # Take the next row's slice, so that null marks the last row of each slice.
    marked = salted.withColumn("_slice", lead("_slice").over(slice_window))
    key_window = Window.partitionBy(*keys, "_slice").orderBy(start, *tiebreakers)
    next_start = when(isnull("_slice"), lead(start).over(key_window)).otherwise(
        col(start)
    )
    return marked.withColumn(end, date_sub(next_start, 1)).drop("_slice")


def get_current_versions(df: DataFrame, end: str) -> DataFrame:
    """Return the versions with no end date."""
    return df.filter(isnull(end))


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], day: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse daily records into numbered versions with inclusive ``valid_from`` and ``valid_to``.

    A new version starts whenever a tracked column changes. ``df`` must have one record per key
    and day, which also bounds each window partition by the number of days.
    """
    window = Window.partitionBy(*keys).orderBy(day)
    state = struct(*tracked_cols)
    changes = df.withColumn("_same", state.eqNullSafe(lag(state).over(window))).filter(
        "!_same"
    )
    return changes.select(
        *keys,
        F.row_number().over(window).alias("version_no"),
        *tracked_cols,
        col(day).alias("valid_from"),
        date_sub(lead(day).over(window), 1).alias("valid_to"),
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, day: str, start: str
) -> DataFrame:
    """Left join each row to the latest version of its key that starts on or before ``day``.

    ``versions`` must have one row per key and start date. If any key has a long history, rows are
    joined first to a page of versions and then within that page, to avoid comparing every version.
    """
    window = Window.partitionBy(key).orderBy(start)
    intervals = checkpoint(
        versions.withColumns(
            {
                "_until": lead(start).over(window),
                "_page": floor((F.row_number().over(window) - 1) / PAGE_SIZE),
            }
        )
    )

    def in_interval(start_col: str, end_col: str) -> Column:
        return expr(
            f"`{day}` >= `{start_col}` AND (`{end_col}` IS NULL OR `{day}` < `{end_col}`)"
        )

    lookups = []
    condition = in_interval(start, "_until")
    if intervals.filter("_page > 0").count():
        pages = intervals.groupBy(key, col("_page").alias("_row_page")).agg(
            F.min(start).alias("_page_start"),
            max_by("_until", start).alias("_page_until"),
        )
        lookups.append(
            lookup(checkpoint(pages), key, in_interval("_page_start", "_page_until"))
        )
        condition &= expr("_row_page = _page")
    joined = left_join(df, *lookups, lookup(intervals, key, condition))
    return joined.drop("_until", "_page", "_row_page", "_page_start", "_page_until")
