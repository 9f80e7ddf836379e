"""Merge a small set of changes into a large target table without shuffling the target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, struct

from smeltery.operators.joins import broadcast_if_small, left_join, lookup
from smeltery.operators.shape import union_all
from smeltery.operators.versions import get_latest_per_key
from smeltery.scratch import checkpoint


def upsert(
    target: DataFrame, changes: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Upsert ``changes`` into ``target``. Both must have one row per key.

    On a key conflict, the row that sorts first by ``order_by`` is kept, ignoring stale changes.
    """
    changes = checkpoint(changes.select(*target.columns))
    changed_keys = broadcast_if_small(changes.select(key))
    candidates = target.join(changed_keys, key, "left_semi").unionByName(changes)
    # Wrap the key to force a shuffle. Spark 4.1 skips it when both sides of a union are
    # partitioned by the key, but may still process them separately, leaving duplicate keys.
    latest = get_latest_per_key(
        candidates.withColumn("_key", struct(key)), ["_key"], order_by
    )
    return target.join(changed_keys, key, "left_anti").unionByName(latest.drop("_key"))


class GroupUpsert:
    """Replaces whole groups of rows in a partitioned table with newer versions.

    Rows in a group share the same ``version`` and ``group_key``; the key is never null in
    ``changes``. A null version is older than any other. Groups listed in the single-column
    DataFrame ``deletes`` are deleted. The constructor scans only the target's group key, version
    and partition columns, and lists the partitions that need rewriting in ``parts``. Changes that
    are no newer than the stored version trigger no rewrite.
    """

    def __init__(
        self,
        target: DataFrame,
        changes: DataFrame,
        group_key: str,
        version: str,
        partition: Column,
        deletes: DataFrame | None = None,
    ):
        self._part = partition
        self._is_current = expr(f"(`{version}` >= _offered) IS TRUE")
        changes = checkpoint(changes)
        incoming = union_all(
            [changes] if deletes is None else [changes, deletes.toDF(group_key)]
        )
        latest = incoming.groupBy(group_key).agg(F.max(version).alias("_offered"))
        self._offered = lookup(
            checkpoint(latest.withColumn("_named", lit(True))), group_key
        )

        matched = left_join(target, self._offered).filter("_named")
        existing = matched.select(
            group_key, partition.alias("_part"), self._is_current.alias("_holds")
        )
        existing = checkpoint(existing.distinct())
        up_to_date = lookup(
            existing.filter("_holds").select(group_key, "_holds").distinct(), group_key
        )
        flagged_changes = left_join(changes, self._offered, up_to_date)
        self._added = checkpoint(
            flagged_changes.filter(self._is_current & isnull("_holds"))
        )
        partitions = (
            existing.filter("NOT _holds")
            .select("_part")
            .union(self._added.select(partition))
        )
        self.parts = sorted(str(name) for (name,) in partitions.distinct().collect())

    def apply(self, target_partitions: DataFrame) -> DataFrame:
        """Apply the changes to the affected partitions and return their new contents."""
        retained = left_join(target_partitions, self._offered).filter(
            isnull("_named") | self._is_current
        )
        columns = target_partitions.columns
        return retained.select(*columns).union(
            cluster_by_partition(self._added.select(*columns), self._part)
        )


def cluster_by_partition(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance rows by output partition to avoid small files. Spark splits large partitions."""
    return df.withColumn("_part", partition).hint("rebalance", "_part").drop("_part")
