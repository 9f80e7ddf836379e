"""Test connected components, fuzzy matching and itemsets against brute force on synthetic data."""

from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise, product
from random import Random

import pytest

from smeltery.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from smeltery.operators.components import connected_components
from smeltery.operators.near_matches import find_fuzzy_pairs
from smeltery.quality.identity import customer_duplicate_candidates
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS
from tests.support import bag, write_extract


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("tasks", [1, 8])
def test_connected_components_on_path_and_star_graphs(spark, tasks):
    shuffled = Random(1).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(-20, 80)),
        *pairwise(shuffled),
        *((2**40, n) for n in range(500, 700)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (9000, 9000)], "a long, b long"
    )
    components = [range(-20, 80), shuffled, [2**40, *range(500, 700)]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert bag(connected_components(edges_df.repartition(tasks))) == bag(expected)


def test_fuzzy_pairs_include_single_edits_at_any_position(spark):
    rng = Random(2)
    short = [
        "".join(letters)
        for length in range(4)
        for letters in product("a😀", repeat=length)
    ]
    base = "abcdefghijk"
    edits = product(range(len(base) + 1), ("", "é"), (0, 1))
    edited = [
        base[:pos] + inserted + base[pos + deleted :]
        for pos, inserted, deleted in edits
    ]
    texts = [(a, "same") for a in short + edited] + [("same", b) for b in edited]
    texts += [(rng.choice(short), rng.choice(short)) for _ in range(60)]
    records = [(id, id % 7 == 0, *pair) for id, pair in enumerate(texts)]
    candidate_pairs = (
        (a[0], b[0], a[1], edit_distance(a[2], b[2]), edit_distance(a[3], b[3]))
        for a, b in combinations(records, 2)
        if a[1] == b[1]
    )
    df = spark.createDataFrame(records, "id long, block boolean, x string, y string")
    actual_df = find_fuzzy_pairs(df, "id", "block", ["x", "y"])
    assert bag(actual_df) == bag(pair for pair in candidate_pairs if max(pair[3:]) <= 1)


def test_finds_duplicate_customer_candidates(spark, tmp_path):
    early = date(1970, 1, 1)
    late = date(1980, 1, 1)
    too_old = date(1900, 1, 1)
    long_text = "pasted note " * 200
    customers = {
        1: (" Ann", "Lee", [early, late, late]),
        2: ("ANNE", "lee ", [late, early]),
        3: ("Ann", "Lee", [too_old, None]),
        4: ("Ann", "Lee", [too_old, None]),
        5: ("ÉÉ", "Lee", [late]),
        6: ("éé", "Lee", [late]),
        7: ("", "Lee", [late]),
        8: ("X", "Lee", [late]),
        9: (None, "Lee", [late]),
        10: (long_text + "a", "Roe", [late]),
        11: (long_text + "b", "Ro", [late]),
        12: (long_text + "cc", "Roe", [late]),
    }
    tables = {CUSTOMERS: [], DEMOGRAPHICS: []}
    for id, (first_name, last_name, birthdates) in customers.items():
        tables[CUSTOMERS] += [
            (id, f"KD{id}", first_name, last_name, "M", "F", None)
        ] * 2
        tables[DEMOGRAPHICS] += [
            (f"NASKD{id}", birthdate, "F") for birthdate in birthdates
        ]
    actual_df = customer_duplicate_candidates(spark, write_extract(tmp_path, tables))
    assert bag(actual_df) == bag([(1, 2, early, 1, 0), (10, 11, late, 1, 1)])


def generate_baskets(seed: int, sizes: list[int], items: int) -> list[list[str]]:
    rng = Random(seed)
    return [[f"item{rng.randrange(items)}" for _ in range(size)] for size in sizes]


def create_basket_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return spark.createDataFrame(rows, "basket string, item string")


def count_itemsets(baskets, size: int) -> Counter:
    return Counter(
        itemset
        for items in baskets
        for itemset in combinations(sorted(set(items)), size)
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_with_oversized_baskets(spark, min_baskets):
    baskets = generate_baskets(
        3, [1, 2, 3, 5] * 15 + [6, 12, 12, 25, 60, 300], items=30
    )
    item_counts = count_itemsets(baskets, 1)
    expected = [
        (a, b, pair_count, item_counts[(a,)], item_counts[(b,)], len(baskets))
        for (a, b), pair_count in count_itemsets(baskets, 2).items()
        if pair_count >= min_baskets
    ]
    assert bag(
        find_frequent_pairs(create_basket_df(spark, baskets), min_baskets, chunk_size=5)
    ) == bag(expected)


def test_oversized_basket_is_counted_without_generating_all_pairs(spark):
    oversized_df = spark.range(200_000).selectExpr(
        "'giant' AS basket", "concat('item', id) AS item"
    )
    df = oversized_df.union(
        create_basket_df(spark, [["item1", "item2"]] * 2 + [["item1", "item3"]])
    )
    assert bag(find_frequent_pairs(df, 3)) == bag([("item1", "item2", 3, 4, 3, 4)])


def test_finds_frequent_itemsets_of_all_sizes(spark):
    baskets = generate_baskets(4, [1, 3, 6, 12] * 25, items=7)
    actual = find_frequent_itemsets(
        create_basket_df(spark, baskets), 2, Fraction(1, 10)
    ).collect()
    counts = sum((count_itemsets(baskets, size) for size in range(1, 8)), Counter())
    expected = [(items, count, 100) for items, count in counts.items() if count >= 10]
    assert max(len(items) for items, *_ in expected) >= 5
    assert bag((tuple(items), *rest) for items, *rest in actual) == bag(expected)
