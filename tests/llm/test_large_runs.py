"""Test that results on skewed data are unchanged without broadcasts and after shuffle data loss."""

import pytest
from pyspark.sql.functions import struct, to_json

from smeltery.llm.decontamination import find_contamination
from smeltery.llm.mixing import MixConfig, plan_mix
from smeltery.llm.sharding import assign_shards
from smeltery.llm.simhash import near_duplicate_groups
from smeltery.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import documents, generate_text
from tests.support import bag, drop_every_third_map_output, get_shuffle_ids

PASSAGES = [generate_text(1000 + n, 60) for n in range(4)]
# A third of the rows are duplicates, the rest share passages, and one source has half the rows.
SKEWED_ROWS = [
    (
        n,
        f"{generate_text(n, 30)} {PASSAGES[n % 4]}" if n % 3 else PASSAGES[0],
        "hhhhabcd"[n % 8],
    )
    for n in range(240)
]


def overlap_in_blocks(rows):
    benchmark_df = rows.sparkSession.createDataFrame(
        enumerate(PASSAGES), "item_id bigint, text string"
    )
    return find_contamination(rows, benchmark_df, block_bytes=600)


OPERATORS = {
    "decontamination": overlap_in_blocks,
    "simhash": near_duplicate_groups,
    "sharding": lambda rows: assign_shards(rows, 7),
    "repeats": remove_repeats,
    "mixing": lambda rows: plan_mix(rows, MixConfig(weights=(3, 1, 2), scale=1.5)),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_large_input_plan_matches_default_and_recovers_from_shuffle_loss(
    spark, spark_at_scale, operator
):
    def apply_operator(session):
        return operator(documents(session, SKEWED_ROWS)).select(to_json(struct("*")))

    expected = bag(apply_operator(spark).collect())
    existing_shuffle_ids = get_shuffle_ids(spark)
    at_scale_df = apply_operator(spark_at_scale)
    assert bag(at_scale_df.collect()) == expected and expected.total() == len(
        SKEWED_ROWS
    )
    for shuffle_id in get_shuffle_ids(spark) - existing_shuffle_ids:
        drop_every_third_map_output(spark, shuffle_id)
    assert bag(at_scale_df.collect()) == expected
