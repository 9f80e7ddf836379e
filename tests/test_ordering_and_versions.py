"""Test that distributed row numbering and version histories match standard window functions."""

from datetime import date, timedelta
from math import ceil

import pytest
from pyspark.sql.functions import col, desc, lit

from smeltery.operators.ordering import (
    compute_quantile_bounds,
    add_running_totals,
    add_surrogate_key,
)
from smeltery.operators.versions import (
    PAGE_SIZE,
    as_of_join,
    rebuild_validity_intervals,
)
from tests.support import bag, get_largest_partition_share

START = date(2020, 1, 1)


@pytest.mark.parametrize("tasks", [1, 13])
def test_surrogate_keys_are_gapless_and_ordered(spark_at_scale, tasks):
    df = spark_at_scale.range(5000, numPartitions=tasks).selectExpr(
        "nullif(hash(id) % 5, 0) AS a", "string(hash(id, 1) % 100) AS b"
    )
    expected_df = df.selectExpr("9L + row_number() OVER (ORDER BY a, b)", "*")
    assert bag(add_surrogate_key(df, ["a", "b"], "key", start=10)) == bag(expected_df)


def test_add_surrogate_key_distributes_duplicates_across_partitions(spark_at_scale):
    df = spark_at_scale.range(20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS a"
    )
    assert get_largest_partition_share(add_surrogate_key(df, ["a"], "key")) < 0.25


def test_running_totals_match_global_window(spark_at_scale):
    df = spark_at_scale.range(3000).selectExpr(
        "id", "nullif(hash(id) % 4, 0) AS amount"
    )
    totals_df = add_running_totals(
        df, [desc("id")], {"so_far": col("amount"), "rank": lit(1)}
    )
    window = "OVER (ORDER BY id DESC)"
    expected_df = df.selectExpr(
        "*", f"zeroifnull(sum(amount) {window})", f"count(*) {window}"
    )
    assert bag(totals_df) == bag(expected_df)


@pytest.mark.parametrize("values", [[4], [1, 2], [1] * 9 + [2], list(range(-50, 53))])
def test_quantile_bounds_are_order_statistics(spark_at_scale, values):
    df = spark_at_scale.tvf.explode(lit(values))
    expected = [
        [sorted(measure)[ceil(k * len(values) / 5) - 1] for k in range(1, 5)]
        for measure in (values, [-value for value in values])
    ]
    assert compute_quantile_bounds(df, [col("col"), -col("col")], 5) == expected


def test_rebuild_validity_intervals_distributes_hot_key_across_partitions(
    spark_at_scale,
):
    df = spark_at_scale.range(20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, NULL, id % 3000) AS k",
        f"DATE '{START}' + int(nullif(pmod(hash(id), 4), 0)) * 10 AS start",
        "pmod(hash(id, 1), 3) AS tie",
    )
    actual_df = rebuild_validity_intervals(df, ["k"], "start", "end", ["tie"])
    expected_df = df.selectExpr(
        "*", "lead(start) OVER (PARTITION BY k ORDER BY start, tie) - 1"
    )
    assert bag(actual_df) == bag(expected_df)
    assert get_largest_partition_share(actual_df) < 0.3


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_as_of_join_handles_history_longer_than_page_size(request, session):
    spark = request.getfixturevalue(session)
    lengths = {"short": 2, "full_page": PAGE_SIZE, "long": 3 * PAGE_SIZE + 1}
    versions = [
        (key, START + timedelta(2 * n)) for key in lengths for n in range(lengths[key])
    ]
    days = [None, *(START + timedelta(n) for n in range(-1, 7 * PAGE_SIZE))]
    events = [(key, day) for key in (*lengths, "unknown", None) for day in days]
    joined_df = as_of_join(
        spark.createDataFrame(events, "k string, day date"),
        spark.createDataFrame(versions, "k string, start date"),
        key="k",
        day="day",
        start="start",
    )
    assert bag(joined_df) == bag(
        (
            key,
            day,
            max(
                (s for k, s in versions if k == key and day and s <= day), default=None
            ),
        )
        for key, day in events
    )
