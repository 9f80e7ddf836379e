"""Test the string kernel against its definition and the toxicity classifier on unseen text."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from smeltery.llm.queries import read_table, toxicity_scores
from smeltery.llm.string_kernel import DECAY, compute_kernel_matrix
from smeltery.llm.toxicity import TrainingConfig, drop_toxic, score, train
from tests.llm.corpus import assert_extra_columns_preserved, documents, generate_text

# The insults and their surrounding sentences are synthetic test data.
INSULTS = ["nincompoop", "blockhead", "numbskull"]
SMALL_TRAINING_CONFIG = TrainingConfig(landmarks=64, iterations=2)


@pytest.fixture(scope="module")
def machine(spark):
    sentences = [
        (n, f"{generate_text(n, 6)} {INSULTS[n % 3] if n < 45 else 'fine'}.")
        for n in range(300)
    ]
    labels = [(n, int(n < 45)) for n in range(300)] + [
        (0, 0),
        (300, None),
        (None, 1),
        (301, 1),
    ]
    rows = [*sentences, (300, "unlabelled"), (301, None)]
    return train(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        SMALL_TRAINING_CONFIG,
    )


def test_kernel_counts_gap_weighted_common_subsequences():
    def compute_features(word: bytes) -> Counter:
        weights = Counter()
        for (i, a), (_, b), (k, c) in combinations(enumerate(b" " + word + b" "), 3):
            weights[a, b, c] += DECAY ** (k - i - 2)
        return weights

    words = [b"a", b"cat", b"cart", b"banana", b"aaaaaaa", "née".encode()]
    features = list(map(compute_features, words))
    gram = np.array([[sum(a[s] * b[s] for s in a) for b in features] for a in features])
    expected = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    assert compute_kernel_matrix(words, words[1:4]) == pytest.approx(
        expected[:, 1:4], abs=1e-5
    )


def test_flags_obfuscated_insults_but_not_clean_text(spark, machine):
    toxic = [
        "You NINCOMPOOP!",
        "b.l.o.c.k.h.e.a.d",
        "such n u m b s k u l l talk",
        "nincoompoop",
        "blocxkhead",
        "numskull",
        f"{generate_text(900, 100_000)} blockhead",
    ]
    clean = [
        generate_text(901, 500),
        "fine",
        "wholly unknown words",
        "漢字" * 5000,
        "x" * 100_000,
    ]
    scored_df = score(documents(spark, enumerate(toxic + clean)), machine)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert [scores[n] >= 0.5 for n in sorted(scores)] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert all(0 <= value <= 1 for value in scores.values())


def test_edge_case_documents(spark, machine):
    df = documents(
        spark, [(1, None), (1, None), (2, ""), (None, "?!"), (3, "a blockhead")]
    )
    score_counts = Counter(row[1:] for row in score(df, machine).collect())
    assert score_counts.pop((0.0, None)) == 4 and [
        word for _, word in score_counts
    ] == ["blockhead"]
    non_toxic = drop_toxic(df, machine).collect()
    assert Counter(row.doc_id for row in non_toxic) == {1: 2, 2: 1, None: 1}
    assert_extra_columns_preserved(non_toxic)
    assert score(documents(spark, []), machine).isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    df = documents(spark, [(1, "blockhead")])
    untrained_model = train(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score(df, untrained_model).first().score < 0.5


def test_accuracy_on_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, scored_df.filter("held_out").select("toxic", "predicted").collect())
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.03
    )
