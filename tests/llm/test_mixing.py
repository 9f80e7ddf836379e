"""Tests for data mixing: hand-computed targets and sampling properties."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from smeltery.llm.mixing import MixConfig, mix_documents, plan_mix, prose_ratio
from tests.llm.corpus import assert_extra_columns_preserved, documents

RECIPE = MixConfig(weights=(3, 1, 2), scale=1.5)
# In code point order the weights are Z 3, a 1, é 2 and null 3. Every document has ten words.
SOURCES = ["Z"] * 10 + ["a"] * 200 + ["é"] * 50 + [None] * 140
ROWS = [(n, "word " * 10, source) for n, source in enumerate(SOURCES)]


def test_redistributes_shortfall_from_capped_sources(spark_at_scale):
    plan = plan_mix(documents(spark_at_scale, ROWS), RECIPE).collect()
    assert {row.source: row.target for row in plan} == {
        "Z": 200,
        "a": 2000,
        "é": 1000,
        None: 2800,
    }
    assert {(row.source, row.copies) for row in plan} == {
        ("Z", 2),
        ("a", 1),
        ("é", 2),
        (None, 2),
    }


def test_full_epochs_are_allocated_first_and_mix_matches_plan(spark, spark_at_scale):
    rows = [(n, "word " * (n % 30), source) for n, source in enumerate(SOURCES)]
    config = MixConfig({"a": 1, None: 3}, scale=0.8, max_epochs=4)
    plan = plan_mix(documents(spark_at_scale, rows), config, prose_ratio()).collect()
    for source, copies in {"a": {0, 1}, None: {1, 2}, "Z": {0}}.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.copies for row in source_rows} == copies
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=14.5
        )

    mixed = mix_documents(documents(spark, rows[::-1]), config, prose_ratio()).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        {r.doc_id: r.copies for r in plan}
    )
    assert_extra_columns_preserved(mixed)


def test_sampling_is_weighted_by_quality(spark):
    df = documents(spark, [(n, "word", "a") for n in range(30_000)])
    quality = expr("array(1.0, 4.0, NULL)[doc_id % 3]")
    counts = Counter(
        row.doc_id % 3
        for row in mix_documents(df, MixConfig([1], 0.03), quality).collect()
    )
    assert counts.total() == 900 and not counts[2] and 3 < counts[1] / counts[0] < 5


def test_edge_case_documents(spark):
    rows = [
        (1, None, "blank"),
        (2, "", "blank"),
        (None, "a\xa0b\x0bc", "x"),
        (4, "w " * 10**5, "x"),
    ]
    plan = plan_mix(
        documents(spark, [*rows, rows[3]]), MixConfig([1]), prose_ratio()
    ).collect()
    assert Counter((row.doc_id, row.size, row.target, row.copies) for row in plan) == {
        (1, 0, 0, 0): 1,
        (2, 0, 0, 0): 1,
        (None, 2, 200_002, 1): 1,
        (4, 100_000, 200_002, 1): 2,
    }


def test_empty_input(spark):
    assert mix_documents(documents(spark, []), RECIPE).isEmpty()
