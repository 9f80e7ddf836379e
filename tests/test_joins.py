"""Test that broadcast and salted lookup joins match SQL semantics and mitigate key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from smeltery.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    left_join,
    lookup,
    find_orphan_rows,
    find_duplicate_rows,
)
from smeltery.operators.skew import (
    heavy_buckets,
    find_heavy_hitters,
    add_group_aggregate,
)
from smeltery.session import create_child_session
from tests.support import bag, get_largest_partition_share


def create_skewed_df(spark, hot_key: str, value_col: str):
    """Create a DataFrame in which every other row has the hot key."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 5000) AS k", f"id AS {value_col}"
    )


def test_broadcast_depends_on_measured_size(spark):
    session = create_child_session(spark, {BROADCAST_LIMIT_SETTING: "100000"})
    assert fits_broadcast(session.range(100).selectExpr("'short' AS text"))
    assert not fits_broadcast(
        session.range(100).selectExpr("repeat('long', 1000) AS text")
    )
    assert not fits_broadcast(session.range(100_000))


def test_fits_broadcast_is_false_when_broadcast_is_disabled(spark_at_scale):
    assert not fits_broadcast(spark_at_scale.range(1))


@pytest.mark.parametrize("hot_key", ["7", "NULL", "-1"])
def test_left_join_mitigates_left_side_skew(spark_at_scale, hot_key):
    df = create_skewed_df(spark_at_scale, hot_key, "line")
    lookup_df = spark_at_scale.range(4010).selectExpr("id % 4000 AS k", "id AS found")
    joined_df = left_join(df, lookup(lookup_df, "k"))
    baseline_df = df.join(lookup_df, "k", "left")
    assert bag(joined_df) == bag(baseline_df)
    assert (
        get_largest_partition_share(joined_df) < 0.35
        and get_largest_partition_share(baseline_df) > 0.5
    )


def test_left_join_mitigates_lookup_side_skew(spark_at_scale):
    df = spark_at_scale.range(6000).selectExpr("nullif(id, 0) AS k", "id AS line")
    lookup_df = create_skewed_df(spark_at_scale, "7", "found")
    joined_df = left_join(df, lookup(lookup_df, "k"))
    assert bag(joined_df) == bag(df.join(lookup_df, "k", "left"))
    assert get_largest_partition_share(joined_df) < 0.35


def test_hot_lookup_key_with_few_salts_adds_no_unmatched_rows(spark_at_scale):
    df = create_skewed_df(spark_at_scale, "9", "line")
    lookup_df = spark_at_scale.range(12_000, numPartitions=2).selectExpr(
        "7L AS k", "id AS found"
    )
    assert bag(left_join(df, lookup(lookup_df, "k"))) == bag(
        df.join(lookup_df, "k", "left")
    )


def test_heavy_hitters_are_exact_and_include_null(spark):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 3000 THEN NULL WHEN id < 3100 THEN 1 WHEN id < 3199 THEN 2 ELSE id END AS k"
    )
    assert bag(find_heavy_hitters(df, "k", 0.01)) == bag(
        [(None, 3000, 10_000), (1, 100, 10_000)]
    )
    assert find_heavy_hitters(df.filter("false"), "k", 0.01).count() == 0


def test_group_aggregate_matches_window_without_partition_skew(spark_at_scale):
    df = create_skewed_df(spark_at_scale, "7", "line")
    actual_df = add_group_aggregate(df, ["k"], "least", F.min, "line", spread_by="line")
    assert bag(actual_df) == bag(df.selectExpr("*", "min(line) OVER (PARTITION BY k)"))
    assert get_largest_partition_share(actual_df) < 0.35


def test_find_duplicate_rows_preserves_duplicate_counts(spark):
    df = spark.tvf.explode(lit([1, 2, 2, *[3] * 7, *[4] * 6]))
    assert bag(find_duplicate_rows(df, step=3)) == {(2,): 2, (3,): 7, (4,): 6}


@pytest.mark.parametrize(
    ("parents", "null_aware", "orphans"),
    [
        (["a", "a"], True, ["b"]),
        (["a", None], True, []),
        ([], True, ["a", "b", None]),
        (["a", None], False, ["b", None]),
    ],
)
def test_finds_orphan_rows(spark, parents, null_aware, orphans):
    child_df = spark.createDataFrame([("a",), ("b",), (None,)], "fk string")
    parent_df = spark.createDataFrame([(key,) for key in parents], "pk string")
    assert bag(find_orphan_rows(child_df, parent_df, "fk", "pk", null_aware)) == bag(
        zip(orphans)
    )


def test_explicit_auto_broadcast_threshold_lowers_broadcast_limit(spark):
    session = create_child_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    assert fits_broadcast(session.range(10)) and not fits_broadcast(session.range(100))


def test_hot_key_threshold_decreases_with_task_count(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 300, 0, id) AS a", "if(id < 50000, '', string(id)) AS b"
    )
    for num_tasks, expected in ((8, []), (8000, [0.003])):
        actual = heavy_buckets(df, [col("a"), col("b")], 0.5 / num_tasks, min_rows=100)
        assert [
            [round(share, 3) for share in buckets.values()] for buckets in actual
        ] == [expected, [0.5]]


def test_large_lookup_is_broadcastable_after_filtering_by_join_keys(spark):
    session = create_child_session(spark, {BROADCAST_LIMIT_SETTING: "1000"})
    large_lookup = lookup(
        session.range(10_000).selectExpr("id % 5000 AS k", "id AS found"), "k"
    )
    df = session.range(4999, 5001).toDF("k")
    filtered_lookup = large_lookup.narrowed(df)
    assert filtered_lookup.small and not large_lookup.small
    assert bag(left_join(df, filtered_lookup)) == bag(
        [(4999, 4999), (4999, 9999), (5000, None)]
    )


def test_hash_table_overhead_counts_towards_broadcast_limit(spark):
    session = create_child_session(spark, {BROADCAST_LIMIT_SETTING: "100000"})
    lookup_df = session.range(1000).selectExpr(
        "id", "concat('KD', id + 1000000000) AS number"
    )
    assert lookup(lookup_df, "id").small and not lookup(lookup_df, "number").small


def test_millions_of_string_keys_are_not_broadcast(spark):
    lookup_df = spark.range(2_000_000).selectExpr(
        "concat('KD', id + 1000000000) AS number"
    )
    assert not lookup(lookup_df, "number").small
