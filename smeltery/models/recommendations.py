"""Recommend products by item-to-item collaborative filtering.

Two products are similar if customers first buy them consecutively more often than their popularity
would predict. Counting only consecutive pairs keeps the cost linear in the number of purchases,
regardless of the length of a customer's history. A product's score is its popularity plus the
votes (similarity weights) from all similar products that the customer owns.

A best seller's buyers and neighbours both grow with the dataset, so their cross product is avoided.
The strongest votes prune each customer's candidates to a shortlist, whose remaining votes are then
looked up. If the shortlist cannot be proven to contain the top products, all votes are aggregated
instead. Both paths produce exact rankings and scores.
"""

from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    lead,
    length,
    map_from_entries,
    row_number,
    sqrt,
    struct,
    zeroifnull,
)

from smeltery.models.shortlists import SHORTLIST_SCHEMA, PopularityHistogram, shortlist
from smeltery.operators.batches import rebatch_by_group
from smeltery.operators.joins import left_join, lookup, membership
from smeltery.operators.ordering import add_surrogate_key
from smeltery.operators.shape import union_all
from smeltery.operators.versions import get_top_n_per_key
from smeltery.plans.layers import Layers
from smeltery.reports.customers import get_dated_customer_sales
from smeltery.schemas import PRODUCTS
from smeltery.scratch import checkpoint, scratch_table
from smeltery.session import (
    run_concurrently,
    get_shuffle_partitions,
    create_small_task_session,
)

# Weight of a product's share of all purchases, relative to its similarity to owned products.
POPULARITY_WEIGHT = 0.25

# Number of popular candidates generated per customer in one chunk. Does not affect results.
PIECE = 1000

# Number of a product's neighbours joined to each of its buyers, and the maximum product count for
# a customer to be processed in a single task. Neither affects results.
TOP_K_NEIGHBOURS = 16
LARGE_ACCOUNT_THRESHOLD = 1000


def _history(layers: Layers, cutoff: date) -> DataFrame:
    """Return the first purchase date (``first_day``) per known customer and known product."""
    sales = get_dated_customer_sales(layers).filter(col("sls_order_dt") < cutoff)
    product_numbers = layers.silver(PRODUCTS).select("prd_key")
    key_lookups = run_concurrently(
        layers.spark,
        [
            partial(membership, layers.customer_ids(), "customer_id", "has_customer"),
            partial(membership, product_numbers, "sls_prd_key", "has_product"),
        ],
    )
    return (
        left_join(sales, *key_lookups)
        .filter("has_customer AND has_product")
        .groupBy("customer_id", col("sls_prd_key").alias("product_number"))
        .agg(F.min("sls_order_dt").alias("first_day"))
    )


def _find_consecutive_purchases(
    regular_accounts: DataFrame, large_accounts: DataFrame
) -> DataFrame:
    """Return product pairs, with ``a <= b``, that a customer first bought consecutively."""
    item = struct("product", "buyers")
    window = Window.partitionBy("customer_id").orderBy("first_day", "product")
    with_previous = regular_accounts.select(
        item.alias("item"), lag(item).over(window).alias("before")
    )
    # A range-partitioned global sort distributes even the longest history across many tasks.
    timeline = add_surrogate_key(
        large_accounts, ["customer_id", "first_day", "product"], "number"
    )
    exploded = timeline.withColumn("step", expr("explode(array(number, number + 1))"))
    pairs = exploded.groupBy("customer_id", "step").agg(
        F.min(item).alias("a"), F.max(item).alias("b")
    )
    return pairs.select("a", "b").unionByName(
        with_previous.selectExpr(
            "least(item, before) AS a", "greatest(item, before) AS b"
        )
    )


def _compute_product_similarity(pairs: DataFrame, num_purchases: int) -> DataFrame:
    """Return each ``product``, similar ``neighbour`` and similarity ``vote``, scaled by 1e9.

    Votes are integers so that sums are order-independent and ties break deterministically.
    """
    flat = (
        pairs.filter("a.product != b.product")
        .select("a.*", "b.*")
        .toDF("a", "of_a", "b", "of_b")
    )
    item_exprs = (
        f"({side} AS product, of_{side} AS buyers) AS {side}" for side in "ab"
    )
    pair_counts = flat.groupBy(*flat.columns).count().selectExpr(*item_exprs, "count")
    # Expected count for independent products; its square root approximates the standard deviation.
    # One more co-occurrence is discounted because any pair may occur once by chance.
    expected_count = expr(f"2D * a.buyers * b.buyers / {num_purchases}")
    excess_count = col("count") - 1 - expected_count - 2 * sqrt(expected_count)
    return (
        pair_counts.withColumn("evidence", excess_count)
        .filter("evidence > 0")
        .selectExpr("stack(2, a, b, b, a) AS (voter, other)", "evidence")
        .withColumn("vote", expr("bigint(evidence / (2 * voter.buyers) * 1e9)"))
        .selectExpr("voter.product", "other.product AS neighbour", "vote")
    )


def _get_popular_candidates(owned: DataFrame, count: int) -> DataFrame:
    """Return enough of the most popular products to include ``count`` unowned ones per customer.

    A less popular product cannot reach the top ``count`` without a similarity vote.
    """
    # Count owned products in rank buckets that double in width: up to 1, 3, 7 and so on.
    buckets = owned.groupBy(
        "customer_id", length(F.bin("product")).alias("band")
    ).count()
    window = Window.partitionBy("customer_id").orderBy("band")
    bucket_depths = buckets.withColumns(
        {
            "depth": count + F.sum("count").over(window),
            "next_band": lead("band").over(window),
        }
    )
    valid_depths = bucket_depths.filter(
        "next_band IS NULL OR depth < shiftleft(1L, next_band - 1)"
    )
    min_depths = valid_depths.groupBy("customer_id").agg(F.min("depth").alias("depth"))
    chunks = min_depths.withColumn(
        "first", explode(expr(f"sequence(1, depth, {PIECE})"))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(owned.sparkSession), "customer_id", "first"
    )
    product_ranks = expr(f"sequence(first, least(depth, first + {PIECE - 1}))")
    return repartitioned.select("customer_id", explode(product_ranks).alias("product"))


def _candidates(owned: DataFrame, similar: DataFrame, count: int) -> DataFrame:
    """Return all unowned products that could reach a customer's top ``count``, with total votes."""
    with_neighbours = left_join(owned, lookup(similar, "product"))
    votes = with_neighbours.selectExpr("customer_id", "neighbour AS product", "vote")
    exclusions = owned.selectExpr("customer_id", "product", "true AS owned")
    return (
        union_all([votes.dropna(), _get_popular_candidates(owned, count), exclusions])
        .groupBy("customer_id", "product")
        .agg(zeroifnull(F.sum("vote")).alias("votes"), F.max("owned").alias("owned"))
        .filter("owned IS NULL")
        .drop("owned")
    )


def _build_shortlists(
    owned: DataFrame,
    ranked_votes: DataFrame,
    catalog: DataFrame,
    num_purchases: int,
    count: int,
) -> DataFrame:
    """Build each customer's :func:`shortlist` from votes ranked by strength in ``place``."""
    top_neighbours = ranked_votes.groupBy("product").agg(
        expr(
            f"collect_list((neighbour, vote)) FILTER (WHERE place <= {TOP_K_NEIGHBOURS}) AS links"
        ),
        expr(f"max(vote) FILTER (WHERE place > {TOP_K_NEIGHBOURS}) AS unread"),
    )
    neighbour_arrays = top_neighbours.selectExpr(
        "product",
        "links.neighbour::array<int> AS neighbours",
        "links.vote::array<int> AS votes",
        "unread",
    )
    # Safe to collect: there are fewer than sqrt(2 * num_purchases) distinct buyer counts.
    histogram_rows = sorted(
        catalog.groupBy("buyers").agg(F.max("product")).collect(), reverse=True
    )
    buyer_counts, last_ranks = np.array(histogram_rows, np.int64).reshape(-1, 2).T
    popularity = PopularityHistogram(
        last_ranks, buyer_counts, num_purchases, POPULARITY_WEIGHT
    )
    with_neighbours = left_join(
        owned, lookup(scratch_table(neighbour_arrays), "product")
    ).repartition("customer_id")
    build_shortlist = partial(shortlist, popularity=popularity, count=count)
    return with_neighbours.sortWithinPartitions("customer_id").mapInArrow(
        lambda batches: map(build_shortlist, rebatch_by_group(batches, "customer_id")),
        SHORTLIST_SCHEMA,
    )


def _select_top_candidates(
    candidates: DataFrame, num_purchases: int, count: int
) -> DataFrame:
    """Score candidates and return the top ``count`` per customer.

    ``candidates`` must include complete vote totals and the catalog columns.
    """
    popularity = POPULARITY_WEIGHT * col("owns") * col("buyers") / num_purchases
    score = col("votes") / 1e9 + popularity
    scored = candidates.filter("buyers IS NOT NULL").withColumn("score", score)
    order_by = [desc("score"), "product"]
    top_candidates = get_top_n_per_key(
        scored, ["customer_id"], order_by, count, "position_no"
    )
    return top_candidates.select(
        "customer_id", "position_no", "product_number", "score"
    )


def _complete_candidate_scores(
    shortlists: DataFrame, ranked_votes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join shortlisted candidates to the catalog and add the votes from outside the top K."""
    tail_votes = ranked_votes.filter(col("place") > TOP_K_NEIGHBOURS).selectExpr(
        "neighbour AS product", "(product, vote) AS link"
    )
    tail_votes = tail_votes.groupBy("product").agg(
        map_from_entries(collect_list("link")).alias("weak")
    )
    products = lookup(
        scratch_table(catalog.join(tail_votes.hint("merge"), "product", "left")),
        "product",
    )
    candidates = shortlists.selectExpr(
        "customer_id", "size(owned) AS owns", "partly_read", "inline(candidates)"
    )
    votes = "aggregate(partly_read, votes, (so_far, voter) -> so_far + zeroifnull(weak[voter]))"
    return left_join(candidates, products).withColumn("votes", expr(votes))


def _recommend(
    regular_accounts: DataFrame,
    large_accounts: DataFrame,
    similar: DataFrame,
    catalog: DataFrame,
    num_purchases: int,
    count: int,
) -> DataFrame:
    """Recommend products for regular and large accounts, given ``(customer_id, product)`` rows."""
    window = Window.partitionBy("product").orderBy(desc("vote"), "neighbour")
    ranked_votes = scratch_table(similar.withColumn("place", row_number().over(window)))
    shortlists = scratch_table(
        _build_shortlists(regular_accounts, ranked_votes, catalog, num_purchases, count)
    )
    shortlist_recs = _select_top_candidates(
        _complete_candidate_scores(shortlists, ranked_votes, catalog),
        num_purchases,
        count,
    )

    # Customers who own the same products get the same recommendations, so score only one of them.
    unproven = shortlists.filter("NOT proven").selectExpr(
        "customer_id", "array_join(sort_array(owned)::array<string>, ' ') AS owned"
    )
    representatives = checkpoint(
        unproven.groupBy("owned").agg(F.min("customer_id").alias("customer_id"))
    )
    exploded = representatives.selectExpr(
        "customer_id", "explode(split(owned, ' ')::array<bigint>)"
    )
    owned = scratch_table(large_accounts.union(exploded))
    owned_counts = owned.groupBy("customer_id").agg(F.count("*").alias("owns"))
    candidates = scratch_table(_candidates(owned, ranked_votes.drop("place"), count))
    enriched = left_join(
        candidates, lookup(catalog, "product"), lookup(owned_counts, "customer_id")
    )
    top_candidates = checkpoint(
        _select_top_candidates(enriched, num_purchases, count).join(
            representatives, "customer_id", "left"
        )
    )
    shared_recs = left_join(
        unproven, lookup(top_candidates.drop("customer_id"), "owned")
    )
    fallback_recs = shared_recs.filter("position_no IS NOT NULL").unionByName(
        top_candidates.filter("owned IS NULL")
    )
    return shortlist_recs.unionByName(fallback_recs.drop("owned"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1), count: int = 10
) -> DataFrame:
    """Return the top ``count`` unpurchased products per buyer, based on sales before the cutoff."""
    history = scratch_table(
        _history(Layers(create_small_task_session(spark), data_dir), cutoff)
    )
    # From here on, products are identified by their popularity rank.
    buyer_counts = history.groupBy("product_number").agg(F.count("*").alias("buyers"))
    catalog = add_surrogate_key(
        buyer_counts, [desc("buyers"), "product_number"], "product"
    )
    large_account_sizes = (
        history.groupBy("customer_id")
        .count()
        .filter(col("count") > LARGE_ACCOUNT_THRESHOLD)
    )
    is_large = membership(
        large_account_sizes.select("customer_id"), "customer_id", "is_large"
    )
    ranked = left_join(history, lookup(catalog, "product_number"), is_large)
    owned = scratch_table(ranked.drop("product_number"))
    num_purchases = max(history.count(), 1)

    account_groups = owned.filter("is_large IS NULL"), owned.filter("is_large")
    similar = _compute_product_similarity(
        _find_consecutive_purchases(*account_groups), num_purchases
    )
    regular_accounts, large_accounts = (
        df.select("customer_id", "product") for df in account_groups
    )
    return _recommend(
        regular_accounts, large_accounts, similar, catalog, num_purchases, count
    )
