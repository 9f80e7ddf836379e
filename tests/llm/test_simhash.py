"""Test SimHash fingerprints, bit-sliced search and clustering against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from smeltery.llm.bit_planes import find_hamming_pairs
from smeltery.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import assert_extra_columns_preserved, documents, generate_text
from tests.support import bag

LONG_TEXT = generate_text(1, 3000)
ROWS = [
    *(
        (5, LONG_TEXT),
        (3, LONG_TEXT.upper()),
        (9, f"{LONG_TEXT} and more"),
        (None, LONG_TEXT),
    ),
    *((6, None), (7, ""), (8, " \t\n")),
    *((10, "two words"), (10, "two words"), (10, "same id but another text")),
    (None, "nothing names this one"),
    (11, generate_text(2, 100_000)),
]


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(
    rng: Random, count: int, max_flips: int
) -> list[int]:
    """Generate fingerprints that are each within ``max_flips`` bits of one of three centres."""
    centres = [rng.getrandbits(64) for _ in range(3)]
    flipped_bits = (
        rng.sample(range(0, 64, 3), rng.randint(0, max_flips)) for _ in range(count)
    )
    return [rng.choice(centres) ^ sum(2**bit for bit in bits) for bits in flipped_bits]


@pytest.mark.parametrize(
    "text", ["", "a", "A b", "a b c d", "É\xa0é\x0bx y", "ha " * 40_000, LONG_TEXT]
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) == signed(compute_reference_fingerprint(text))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 40])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    values = generate_clustered_fingerprints(Random(radius), 400, 5)
    bucket_sizes = np.array([1, 63, 64, 2, 270])
    bucket_ends = bucket_sizes.cumsum().repeat(bucket_sizes)
    pairs = np.hstack(
        list(find_hamming_pairs(np.array(values, np.uint64), bucket_ends, radius))
    )
    assert sorted(zip(*pairs.tolist())) == [
        (i, j)
        for i, j in combinations(range(400), 2)
        if j < bucket_ends[i] and (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("bucket_limit", [10_000, 12])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, bucket_limit
):
    values = sorted(set(generate_clustered_fingerprints(Random(3), 500, 7)))
    components = {value: {value} for value in values}
    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 3 and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    expected = {
        signed(value): min(map(signed, members))
        for value, members in components.items()
    }

    df = spark.createDataFrame(
        [(signed(value),) for value in values], "fingerprint bigint"
    )
    roots = dict(
        cluster_fingerprints(df, 3, bucket_limit).select("node", "root").collect()
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_groups_edge_case_documents(spark_at_scale):
    components = [3, 3, 3, 3, 6, 6, 6, 10, 10, 10, None, 11]
    assert bag(near_duplicate_groups(documents(spark_at_scale, ROWS))) == bag(
        (doc_id, signed(compute_reference_fingerprint(text)), component)
        for (doc_id, text), component in zip(ROWS, components)
    )


def test_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(documents(spark, ROWS)).collect()
    assert bag(row[:2] for row in deduplicated) == bag(
        ROWS[n] for n in (1, 4, 7, 9, 10, 11)
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
