"""Detect skewed keys and distribute their rows across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, pmod, posexplode, xxhash64

from smeltery.session import get_shuffle_partitions


def hash_bucket(value: Column | str, share: float) -> Column:
    """Hash a value into enough buckets that only a heavy hitter's holds ``share`` of the rows."""
    return pmod(xxhash64(value), lit(max(8192, int(32 / share))))


def find_heavy_hitters(
    rows: DataFrame, column: str, share: float, min_rows: int = 1
) -> DataFrame:
    """Find each ``value`` in at least ``share`` of the rows, with ``row_count`` and ``total_rows``.

    Counts are exact without shuffling all the rare values. The first pass counts rows per hash
    bucket; a heavy hitter can only be in a hot bucket, and there are at most ``1 / share`` of
    those. The second pass counts only the values in these buckets. Null counts as a value.
    """
    bucket = hash_bucket(column, share)
    counts = rows.select(bucket.alias("bucket")).groupBy("bucket").count()
    with_total = counts.rollup("bucket").agg(F.sum("count").alias("rows"))
    top_counts = with_total.orderBy(desc("rows")).take(int(1 / share) + 2)
    total = top_counts[0].rows if top_counts else 0
    threshold = max(share * total, min_rows)
    hot_buckets = [
        row.bucket
        for row in top_counts
        if row.bucket is not None and row.rows >= threshold
    ]
    return (
        rows.filter(bucket.isin(hot_buckets))
        .groupBy(col(column).alias("value"))
        .agg(
            F.count("*").alias("row_count"),
            lit(total).cast("bigint").alias("total_rows"),
        )
        .filter(col("row_count") >= threshold)
    )


def heavy_buckets(
    rows: DataFrame, keys: Sequence[Column], share: float, min_rows: int
) -> list[dict[int, float]]:
    """For each key, map hash buckets with at least ``share`` of the rows to their actual share.

    All keys are processed in a single scan.
    """
    buckets = posexplode(array(*(hash_bucket(key, share) for key in keys)))
    counts = (
        rows.select(buckets.alias("key", "bucket")).groupBy("key", "bucket").count()
    )
    with_totals = counts.rollup("key", "bucket").agg(F.sum("count").alias("rows"))
    sorted_counts = with_totals.filter("key IS NOT NULL").orderBy(desc("rows"))
    top_counts = sorted_counts.take(len(keys) * (int(1 / share) + 2))
    hot_buckets: list[dict[int, float]] = [{} for _ in keys]
    for key_index, bucket, count in top_counts:
        if bucket is not None and count >= max(share * top_counts[0].rows, min_rows):
            hot_buckets[key_index][bucket] = count / top_counts[0].rows
    return hot_buckets


def add_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_fn: Callable[[Column | str], Column],
    value: Column | str,
    spread_by: str,
) -> DataFrame:
    """Add ``agg_fn(value)`` over each row's group, like a window aggregate, for non-null keys.

    ``agg_fn`` must be able to re-aggregate its own partial results, like ``min``, ``max`` and
    ``sum``. Groups are salted by the hash of ``spread_by`` and pre-aggregated to one row per salt.
    """
    salt_count = lit(get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_slice", pmod(xxhash64(spread_by), salt_count))
    per_salt = salted.groupBy(*keys, "_slice").agg(agg_fn(value).alias(name))
    per_group = per_salt.withColumn(name, agg_fn(name).over(Window.partitionBy(*keys)))
    return salted.join(per_group, [*keys, "_slice"]).drop("_slice")
