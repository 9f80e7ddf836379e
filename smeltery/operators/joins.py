"""Join a large table to lookup tables of any size.

Each lookup's size is measured first. Small lookups are broadcast to avoid shuffling the large
table. Larger ones use a sort-merge join, with hot keys salted on both sides.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructField,
)

from smeltery.operators.skew import hash_bucket, heavy_buckets, find_heavy_hitters
from smeltery.scratch import checkpoint
from smeltery.session import run_concurrently, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.smeltery.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# A key is salted if it fills half an average shuffle partition and has at least this many rows.
HOT_KEY_MIN_ROWS = 10_000

KeyNormalizer = Callable[[Column], Column]


def _field_size_sql(field: StructField) -> str:
    dtype = field.dataType
    if isinstance(dtype, AtomicType) and not isinstance(dtype, StringType | BinaryType):
        return "8"
    return f"16 + zeroifnull(octet_length(string(`{field.name}`)))"


def _hash_overhead_sql(keys: Sequence[StructField]) -> str:
    """Build SQL for per-row hash table overhead. Only a single integral key isn't stored twice."""
    if len(keys) == 1 and isinstance(keys[0].dataType, IntegralType):
        return "24"
    return " + ".join(["56", *map(_field_size_sql, keys)])


def _get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, capped at Spark's threshold if explicitly set."""
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return limit
    return min(limit, spark._jconf.autoBroadcastJoinThreshold())


def fits_broadcast(table: DataFrame, key: str | None = None) -> bool:
    """Scan ``table`` and return whether a hash table of its rows fits the broadcast limit.

    The driver builds the hash table on the ``key`` column, or on all columns if none is given.
    Spark's own estimate is unreliable: far too high after a join, and far too low for highly
    compressed files. Always returns False if the session has disabled broadcast joins.
    """
    limit = _get_broadcast_limit(table.sparkSession)
    if limit < 0:
        return False
    overhead_sql = _hash_overhead_sql(
        [table.schema[key]] if key else table.schema.fields
    )
    row_size_sql = " + ".join(["8L", *map(_field_size_sql, table.schema), overhead_sql])
    [(size,)] = table.selectExpr(f"zeroifnull(sum({row_size_sql}))").collect()
    return size <= limit


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``table`` fits, otherwise a sort-merge join. Doesn't handle skew."""
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


def _identity(key: Column) -> Column:
    return key


def _hot_key_fraction(df: DataFrame) -> float:
    return 0.5 / get_shuffle_partitions(df.sparkSession)


@dataclass(frozen=True, eq=False)
class Lookup:
    """A size-checked lookup table, reusable across joins. Create one with :func:`lookup`."""

    table: DataFrame
    key: str
    small: bool
    condition: Column | None
    fold: KeyNormalizer

    @property
    def row_key(self) -> Column:
        """The normalized join key for the left side."""
        return self.fold(col(self.key))

    @cached_property
    def hot_keys(self) -> list:
        """The lookup's hot keys. They can only be salted if equal keys guarantee a match."""
        if self.condition is not None:
            return []
        heavy_hitters = find_heavy_hitters(
            self.table, self.key, _hot_key_fraction(self.table), HOT_KEY_MIN_ROWS
        )
        return [row.value for row in heavy_hitters.collect()]

    def narrowed(self, df: DataFrame) -> "Lookup":
        """Filter a large lookup to the keys of a small DataFrame, without shuffling the lookup."""
        if self.small:
            return self
        join_keys = checkpoint(df.select(self.row_key.alias(self.key)).distinct())
        if not fits_broadcast(join_keys):
            return self
        table = checkpoint(self.table.join(broadcast(join_keys), self.key, "left_semi"))
        return replace(self, table=table, small=fits_broadcast(table, self.key))


def lookup(
    table: DataFrame,
    key: str,
    condition: Column | None = None,
    fold: KeyNormalizer = _identity,
) -> Lookup:
    """Prepare ``table`` for joins on the ``key`` column and an optional extra condition.

    ``fold`` normalizes the join keys on both sides. The table is scanned here and again in each
    join, so checkpoint it first if it is expensive to compute.
    """
    table = table.filter(isnotnull(key)).withColumn(key, fold(col(key)))
    return Lookup(table, key, fits_broadcast(table, key), condition, fold)


def left_join(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join ``df`` to each lookup on its key column, adding the lookup's non-key columns.

    As in SQL, multiple matches fan out, unmatched rows get nulls, and null keys never match.
    Unless all lookups are small, the key columns of ``df`` are first scanned once for hot keys.
    Filter before calling this, because predicates can't be pushed down past the salting step.
    """
    hot_buckets = {}
    if large_lookups := [right for right in lookups if not right.small]:
        keys = [right.row_key for right in large_lookups]
        left_scan = partial(
            heavy_buckets, df, keys, _hot_key_fraction(df), HOT_KEY_MIN_ROWS
        )
        right_scans = (partial(getattr, right, "hot_keys") for right in large_lookups)
        hot_buckets = dict(
            zip(
                large_lookups,
                run_concurrently(df.sparkSession, [left_scan, *right_scans])[0],
            )
        )
    for right in lookups:
        table = right.table.withColumnRenamed(right.key, "_match")
        condition = right.row_key == col("_match")
        if right.condition is not None:
            condition &= right.condition
        if right.small:
            df = df.join(broadcast(table), condition, "left").drop("_match")
        else:
            df = _salted_join(df, table, right, condition, hot_buckets[right])
    return df


def _compute_salt_counts(
    df: DataFrame, key: Column, hot_buckets: dict[int, float]
) -> Column:
    """Return each key's salt count, sized to at most a quarter of an average partition per salt."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    buckets_by_salt_count = defaultdict(list)
    for bucket, share in hot_buckets.items():
        buckets_by_salt_count[
            min(2 ** ceil(log2(4 * share * num_partitions)), num_partitions)
        ].append(bucket)
    bucket = hash_bucket(key, _hot_key_fraction(df))
    salt_counts = (
        when(bucket.isin(buckets), count)
        for count, buckets in buckets_by_salt_count.items()
    )
    return coalesce(*salt_counts, lit(1))


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    right: Lookup,
    condition: Column,
    hot_buckets: dict[int, float],
) -> DataFrame:
    """Left join, salting each hot key on its skewed side and replicating the other side per salt.

    ``hot_buckets`` holds the skewed hash buckets of ``df``. Salts are derived from the partition
    id. Unlike a hash, this spreads out exact duplicates, and unlike a random number, it is
    deterministic across task retries.
    """

    def add_salt(side_df: DataFrame, salt_col: str, salt_count: Column) -> DataFrame:
        return side_df.withColumn(salt_col, pmod(spark_partition_id(), salt_count))

    def replicate(side_df: DataFrame, salt_col: str, salt_count: Column) -> DataFrame:
        return side_df.withColumn(salt_col, explode(sequence(lit(0), salt_count - 1)))

    def count_right_salts(key: Column) -> Column:
        return when(
            key.isin(right.hot_keys), get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)

    if hot_buckets:
        # Equal values only produce the same hash if they have the same type.
        right_key = col("_match").try_cast(df.schema[right.key].dataType)
        df = add_salt(
            df, "_row_salt", _compute_salt_counts(df, right.row_key, hot_buckets)
        )
        table = replicate(
            table, "_row_salt_copy", _compute_salt_counts(df, right_key, hot_buckets)
        )
        condition &= expr("_row_salt = _row_salt_copy")
    if right.hot_keys:
        table = add_salt(table, "_table_salt", count_right_salts(col("_match")))
        df = replicate(df, "_table_salt_copy", count_right_salts(right.row_key))
        condition &= expr("_table_salt = _table_salt_copy")
    joined = df.join(table.hint("merge"), condition, "left")
    if right.hot_keys:
        # A replicated row always matches under at least one salt, so drop its unmatched copies.
        joined = joined.filter(
            isnotnull("_match") | (count_right_salts(right.row_key) == 1)
        )
    return joined.drop(
        "_match", "_row_salt", "_row_salt_copy", "_table_salt", "_table_salt_copy"
    )


def membership(values: DataFrame, key: str, flag: str) -> Lookup:
    """Build a lookup that sets ``flag`` to true where ``key`` is in a single-column DataFrame.

    The values are deduplicated, so the join never fans out. The flag is null on unmatched rows.
    """
    return lookup(
        checkpoint(values.toDF(key).distinct().withColumn(flag, lit(True))), key
    )


def find_duplicate_rows(table: DataFrame, step: int = 10_000) -> DataFrame:
    """Return every occurrence of each duplicated row."""
    counts = (
        table.groupBy(*table.columns)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    # Explode in batches of ``step`` to limit the array size for heavily duplicated rows.
    batches = counts.withColumn(
        "_left", explode(expr(f"sequence(_copies, 1, -{step})"))
    )
    duplicates = batches.withColumn(
        "_copy", explode(expr(f"sequence(1, least(_left, {step}))"))
    )
    return duplicates.select(*table.columns)


def find_orphan_rows(
    child: DataFrame,
    parent: DataFrame,
    foreign_key: str,
    primary_key: str,
    null_aware: bool = True,
) -> DataFrame:
    """Return the child rows whose foreign key has no match in the parent.

    With ``null_aware``, null is an unknown value, as in SQL's ``NOT IN``: a row is returned only
    if its key is known to differ from every parent key. Otherwise null keys simply never match.
    """
    if null_aware:
        [(parent_count, non_null_count)] = parent.agg(
            F.count("*"), F.count(primary_key)
        ).collect()
        if non_null_count < parent_count:
            return child.filter("false")
        if parent_count:
            child = child.filter(isnotnull(foreign_key))
    parent_keys = membership(parent.select(primary_key), foreign_key, "_known")
    return left_join(child, parent_keys).filter("_known IS NULL").drop("_known")
