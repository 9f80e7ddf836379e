"""Tests for benchmark decontamination and its suffix automaton."""

from random import Random

import pytest
from pyspark import SparkContext, TaskContext

from smeltery.llm import decontamination, plain_sql
from smeltery.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from smeltery.llm.queries import benchmark_overlap
from smeltery.llm.suffix_automaton import build, find_occurrences
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    run_duckdb_sql,
)
from tests.support import assert_same_table, bag

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (2, NUMBER_WORDS),
    (10, "Straße 42"),
    (10, "Straße 42"),
    (None, "no id"),
    (4, None),
    (5, "?"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


def test_automaton_matches_brute_force():
    rng = Random(1)
    for _ in range(1500):
        texts = [rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 9)) for _ in range(5)]
        stream = rng.choices([b"a", b"b", b"c", b"x"], [4, 4, 4, 1], k=40)
        items = [
            (str(n), words, rng.randint(1, len(words) or 1))
            for n, words in enumerate(texts)
        ]
        expected = {
            (pos, pos + width, item_id)
            for item_id, words, width in items
            for start in range(len(words) - width + 1)
            for pos in range(len(stream))
            if stream[pos : pos + width] == words[start : start + width]
        }
        matches = find_occurrences(build(items), stream)
        assert {
            (start, end, item_id)
            for start, end, item_ids in matches
            for item_id in item_ids
        } == expected


@pytest.mark.parametrize("block_bytes", [2**20, 30])
def test_edge_case_results_are_independent_of_block_size(spark, benchmark, block_bytes):
    rows = [
        (1, f"So: {NUMBER_WORDS.upper().replace(' ', ', ')}! STRAße_42"),
        (2, NUMBER_WORDS.removesuffix(" ten eleven twelve")),
        (3, None),
        (3, None),
        (4, ""),
        (None, "it has no id"),
        (6, f"{generate_text(1, 200_000)} straße 42"),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark, block_bytes=block_bytes
    )
    actual = [
        (r.doc_id, r.n_words, str(r.spans), *r.item_ids, r.n_hit)
        for r in result_df.collect()
    ]
    assert bag(actual) == bag(
        [
            (1, 15, "[[1, 15]]", "10", "2", 14),
            (2, 9, "[]", 0),
            (3, 0, "[]", 0),
            (3, 0, "[]", 0),
            (4, 0, "[]", 0),
            (None, 4, "[[2, 4]]", "", 2),
            (6, 200_002, "[[200000, 200002]]", "10", 2),
        ]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 10])
def test_automata_are_built_in_tasks_and_not_broadcast(
    spark, benchmark, block_bytes, monkeypatch
):
    def build_in_task(items):
        if TaskContext.get() is None:
            raise AssertionError("An automaton was built outside a task")
        return build(items)

    monkeypatch.setattr(decontamination, "build", build_in_task)
    monkeypatch.delattr(SparkContext, "broadcast")
    df = documents(spark, [(1, f"{NUMBER_WORDS}, straße 42, no id")])
    [result] = find_contamination(df, benchmark, block_bytes=block_bytes).collect()
    assert (result.item_ids, result.n_hit) == (["", "10", "2"], 16)


def test_coverage_threshold_detects_partial_matches(spark, benchmark):
    rows = [(1, "four five six seven eight nine"), (2, "four five six seven eight")]
    result_df = find_contamination(
        documents(spark, rows), benchmark, MatchThresholds(coverage=0.5)
    )
    assert dict(result_df.select("doc_id", "n_hit").collect()) == {1: 6, 2: 0}


@pytest.mark.parametrize("block_bytes", [2**20, 30])
def test_removes_contaminated_spans_and_leaves_no_matches(
    spark, benchmark, block_bytes
):
    filler = generate_text(2, 40)
    rows = [
        (1, f"Über {filler} <{NUMBER_WORDS}> end"),
        (2, filler),
        (3, None),
        (4, ""),
        (5, f"mostly {NUMBER_WORDS}"),
        (6, f"{filler} no (straße 42) id"),
    ]
    cleaned = decontaminate(
        documents(spark, rows), benchmark, block_bytes=block_bytes
    ).collect()
    assert dict(r[:2] for r in cleaned) == {
        1: f"Über {filler} <> end",
        2: filler,
        3: None,
        4: "",
    }
    assert_extra_columns_preserved(cleaned)


def test_updates_n_chars_after_span_removal(spark, benchmark):
    rows = [(1, "é a b c no id", 13), (2, "clean", 99)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    assert bag(decontaminate(df, benchmark)) == bag(
        [(1, "é a b c ", 8), (2, "clean", 99)]
    )


def test_empty_tables(spark, benchmark):
    assert decontaminate(documents(spark, []), benchmark).isEmpty()
    assert (
        decontaminate(documents(spark, [(1, NUMBER_WORDS)]), benchmark.limit(0)).count()
        == 1
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    expected = run_duckdb_sql(data_dir, plain_sql.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, str(data_dir)), expected)
