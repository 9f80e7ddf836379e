"""Recommendations stay exact even though a best seller's votes are not joined to every buyer."""

from collections import Counter
from random import Random

from smeltery.models import recommendations
from tests.support import bag


def test_recommendations_are_exact_and_few_customers_need_full_scoring(
    spark_at_scale, monkeypatch
):
    rng = Random(1)
    products = range(1, 301)
    total_purchases = 10**6
    top_k = 3
    buyer_counts = {product: 3000 // product for product in products}
    similarities = {
        p: {q: rng.randint(1, 10**6) for q in products if q != p} for p in (1, 2)
    }
    similarities |= {
        p: dict.fromkeys(rng.sample(products, 8), 10**8) for p in products[2:]
    }
    purchases = {
        n: {1, 1 + n % 2, *rng.sample(products[2:], n % 3)} for n in range(120)
    }
    purchases[999] = set(products[:200])

    expected = []
    for customer_id, purchased in purchases.items():
        votes = sum(
            (Counter(similarities[product]) for product in purchased), Counter()
        )
        weight = recommendations.POPULARITY_WEIGHT * len(purchased)
        scores = {
            q: votes[q] / 1e9 + weight * buyer_counts[q] / total_purchases
            for q in set(products) - purchased
        }
        top_products = sorted(scores, key=lambda q: (-scores[q], q))[:top_k]
        expected += [
            (customer_id, rank, str(q), scores[q])
            for rank, q in enumerate(top_products, 1)
        ]

    fully_scored_ids = set()
    original_candidates = recommendations._candidates

    def candidates_spy(df, *args):
        fully_scored_ids.update(row.customer_id for row in df.collect())
        return original_candidates(df, *args)

    monkeypatch.setattr(recommendations, "_candidates", candidates_spy)
    create_df = spark_at_scale.createDataFrame
    purchases_df = create_df(
        [(c, p) for c in purchases for p in purchases[c]], ["customer_id", "product"]
    )
    similarity_rows = [
        (p, q, vote) for p in similarities for q, vote in similarities[p].items()
    ]
    result_df = recommendations._recommend(
        purchases_df.filter("customer_id != 999"),
        purchases_df.filter("customer_id = 999"),
        create_df(similarity_rows, ["product", "neighbour", "vote"]),
        create_df(
            [(p, str(p), buyer_counts[p]) for p in products],
            ["product", "product_number", "buyers"],
        ),
        total_purchases,
        top_k,
    )
    assert bag(result_df) == bag(expected)
    # Among customers who bought only best sellers, 0 and 3 are the first with each product set.
    assert {3, 999} <= fully_scored_ids <= {0, 3, 999}
