"""Test that salted operators return the same rows when lost shuffle outputs are recomputed."""

import pytest

from smeltery.operators.joins import left_join, lookup
from smeltery.operators.ordering import add_surrogate_key
from smeltery.operators.versions import rebuild_validity_intervals
from tests.support import bag, drop_every_third_map_output, get_shuffle_ids

OPERATORS = {
    "join": lambda df: left_join(df, lookup(df.groupBy("k").count(), "k")),
    "validity": lambda df: rebuild_validity_intervals(
        df, ["k"], "start", "end", ["tie"]
    ),
    "numbering": lambda df: add_surrogate_key(df, df.columns, "key"),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_result_is_unchanged_after_shuffle_output_loss(spark_at_scale, operator):
    existing_shuffle_ids = get_shuffle_ids(spark_at_scale)
    shuffled_df = spark_at_scale.range(30_000).repartition("id")
    result_df = operator(
        shuffled_df.selectExpr(
            "if(id % 2 = 0, 7, id) AS k",
            "DATE '2020-01-01' + int(id % 3) AS start",
            "id % 5 AS tie",
        )
    )
    baseline = bag(result_df.collect())
    for shuffle_id in get_shuffle_ids(spark_at_scale) - existing_shuffle_ids:
        drop_every_third_map_output(spark_at_scale, shuffle_id)
    assert bag(result_df.collect()) == baseline and baseline.total() == 30_000
