"""Test tie ranking and substring deduplication against brute-force references."""

import re
from collections import Counter
from itertools import compress
from random import Random

import pytest

from smeltery.llm import suffix_dedup
from smeltery.llm.queries import read_table
from smeltery.llm.ranking import rank_ties
from smeltery.llm.suffix_dedup import HOT_RANK_THRESHOLD, remove_repeats
from smeltery.session import create_child_session
from tests.llm.corpus import documents, generate_text
from tests.support import bag


def assert_matches_brute_force(spark, rows, length, crowd=HOT_RANK_THRESHOLD):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        t[pos : pos + length] for _, t in texts for pos in range(len(t) - length + 1)
    )
    expected = []
    for doc_id, text in texts:
        keep_mask = bytearray([1] * len(text))
        for pos in range(len(text) - length + 1):
            if substring_counts[text[pos : pos + length]] > 1:
                keep_mask[pos : pos + length] = bytes(length)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        expected.append((doc_id, len(text), bytes(compress(text, keep_mask)), *spans))

    result = remove_repeats(documents(spark, rows), length, crowd).collect()
    actual = [
        (r.doc_id, r.n_bytes, bytes(r.kept), *map(tuple, r.spans)) for r in result
    ]
    assert bag(actual) == bag(expected)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_ties_are_ranked_across_batches_and_tasks(spark_at_scale, batch_rows):
    spark = create_child_session(
        spark_at_scale, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    keys = [40] * 50 + Random(batch_rows).choices(range(90), k=100)
    df = spark.createDataFrame(list(enumerate(keys)), "id bigint, key bigint")
    ranks = dict(rank_ties(df, ["key"], ["id"]).collect())
    assert sorted(ranks) == [n for n, key in enumerate(keys) if keys.count(key) > 1]
    distinct_keys, ranks_in_key_order = zip(
        *sorted({(keys[n], rank) for n, rank in ranks.items()})
    )
    assert len(set(distinct_keys)) == len(distinct_keys)
    assert list(ranks_in_key_order) == sorted(set(ranks_in_key_order))


@pytest.mark.parametrize(
    ("length", "crowd"),
    [
        (2, HOT_RANK_THRESHOLD),
        (6, HOT_RANK_THRESHOLD),
        (17, 4),
        (50, HOT_RANK_THRESHOLD),
    ],
)
def test_random_documents_with_shared_substrings(spark_at_scale, length, crowd):
    rng = Random(length)
    base_text = "".join(rng.choices("abc", k=600))

    def sample_fragment() -> str:
        start = rng.randrange(len(base_text))
        return base_text[start : start + rng.randint(1, 3 * length)] + chr(
            rng.randint(33, 300)
        )

    rows = [
        (n, "".join(sample_fragment() for _ in range(rng.randint(0, 5))))
        for n in range(60)
    ]
    assert_matches_brute_force(spark_at_scale, rows, length, crowd)


def test_edge_case_documents_and_length_boundaries(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    rows = [
        *((1, f"<{a[:200]}>"), (2, a[:200]), (3, f"<{b[:199]}>"), (4, f"[{b[:199]}]")),
        *((5, c[:150]), (6, c[150:300]), (7, c[:300])),
        *((8, "x" * 201), (9, "y" * 200), (10, "é€" * 300)),
        *(
            (11, None),
            (12, ""),
            (None, d),
            (None, f"{generate_text(5, 50)}{d[100:400]}"),
        ),
        *(
            (13, generate_text(6, 90)),
            (13, generate_text(6, 90)),
            (13, generate_text(7, 90)),
        ),
        (
            14,
            f"{generate_text(8, 50_000)}{generate_text(9, 70)}|{generate_text(9, 70)}",
        ),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_positions_in_repeated_word_runs_are_compared_once(spark, monkeypatch):
    comparison_counts = Counter()
    original_unmatched = suffix_dedup._unmatched

    def count_comparisons(texts, length):
        for row in texts.selectExpr("doc", "inline(ranges)").collect():
            comparison_counts.update(
                (row.doc, pos) for pos in range(row.first, row.last + 1)
            )
        return original_unmatched(texts, length)

    monkeypatch.setattr(suffix_dedup, "_unmatched", count_comparisons)
    # The repeated-word run is synthetic test data with an anchor in every word.
    rows = [
        (n, f"{generate_text(n, 9)} {'the ' * (25 + 2 * n)}{generate_text(50 + n, 30)}")
        for n in range(20)
    ]
    assert_matches_brute_force(spark, rows, 200, crowd=8)
    assert set(comparison_counts.values()) == {1}


def test_sample_data_matches_brute_force(spark, sample_data):
    sample_df = read_table(spark, str(sample_data / "sf0.001"), "documents")
    assert_matches_brute_force(spark, sample_df.select("doc_id", "text").collect(), 200)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
