"""Exact co-occurrence counts for market basket analysis over ``(basket, item)`` rows."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
)

from smeltery.functions.amounts import total
from smeltery.operators.joins import broadcast_if_small, left_join, lookup
from smeltery.operators.shape import union_all
from smeltery.operators.versions import get_top_n_per_key
from smeltery.scratch import checkpoint, scratch_table
from smeltery.session import get_shuffle_partitions

# Baskets up to this many lines are collected into one row; larger ones are chunked to this size.
CHUNK_SIZE = 256


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return item pairs, with ``a < b``, that co-occur in at least ``min_baskets`` baskets.

    Includes basket counts for the pair (``together``), for each item (``baskets_a`` and
    ``baskets_b``) and overall (``all_baskets``).
    """
    sizes = df.groupBy("basket").agg(count("*").alias("size"))
    [(num_baskets, max_size)] = sizes.agg(count("*"), F.max("size")).collect()
    if (max_size or 0) <= chunk_size:
        counts = _count_pairs(_generate_small_basket_pairs(df))
    else:
        with_sizes = left_join(
            df, lookup(checkpoint(sizes.filter(f"size > {chunk_size}")), "basket")
        )
        counts = _count_with_large_baskets(with_sizes, min_baskets, chunk_size)

    # A self-pair (a = b) holds the basket count of that single item.
    frequent = checkpoint(counts.filter(col("together") >= min_baskets))
    item_counts = lookup(
        frequent.filter("a = b").selectExpr("a AS item", "together AS baskets"), "item"
    )
    pairs = frequent.filter("a < b")
    for side in ("a", "b"):
        with_counts = left_join(pairs.withColumn("item", col(side)), item_counts)
        pairs = with_counts.withColumnRenamed("baskets", f"baskets_{side}").drop("item")
    return pairs.withColumn("all_baskets", lit(num_baskets).cast("bigint"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))


def _generate_small_basket_pairs(df: DataFrame) -> DataFrame:
    """Generate item pairs, with ``a <= b``, from baskets known to fit in one chunk."""
    baskets = df.groupBy("basket").agg(sort_array(collect_set("item")).alias("items"))
    exploded = baskets.selectExpr("items", "posexplode(items) AS (position, a)")
    return exploded.selectExpr(
        "a", "explode(slice(items, position + 1, size(items))) AS b"
    )


def _count_with_large_baskets(
    df: DataFrame, min_baskets: int, chunk_size: int
) -> DataFrame:
    """Count all potentially frequent pairs without exploding the largest baskets into pairs.

    Each item's ``min_baskets - 1`` largest baskets are deferred during candidate generation. A
    frequent pair shares more baskets than that, so its smallest shared basket is deferred for
    neither item and still generates the pair. Its count is then completed by probing the few
    deferred baskets.
    """
    large_baskets = checkpoint(df.filter("size IS NOT NULL").distinct())
    order_by = [desc("size"), "basket"]
    deferred = get_top_n_per_key(
        large_baskets, ["item"], order_by, min_baskets - 1, "rank"
    )
    deferred_lookup = lookup(
        checkpoint(deferred.groupBy("item").agg(collect_list("basket").alias("held"))),
        "item",
    )
    remaining_lines = left_join(large_baskets, deferred_lookup).filter(
        "array_contains(held, basket) IS NOT TRUE"
    )
    partial_counts = checkpoint(
        _count_pairs(
            _generate_small_basket_pairs(df.filter("size IS NULL"))
            .union(_generate_chunked_pairs(remaining_lines, chunk_size))
            .union(large_baskets.select("item", "item"))
        )
    )

    probes = partial_counts.filter("a < b")
    for side in ("a", "b"):
        probes = left_join(probes.withColumn("item", col(side)), deferred_lookup)
        probes = probes.withColumn(f"held_{side}", coalesce("held", array())).drop(
            "held"
        )
    probes = probes.selectExpr(
        "a", "b", "explode(array_union(held_a, held_b)) AS basket"
    )
    basket_items = broadcast_if_small(large_baskets.select("basket", "item"))
    for side in ("a", "b"):
        probes = probes.join(
            basket_items.withColumnRenamed("item", side), ["basket", side], "left_semi"
        )
    counts = partial_counts.unionByName(probes.selectExpr("a", "b", "1L AS together"))
    return counts.groupBy("a", "b").agg(F.sum("together").alias("together"))


def _generate_chunked_pairs(df: DataFrame, chunk_size: int) -> DataFrame:
    """Generate item pairs from large baskets by distributing pairs of chunks across partitions."""
    with_chunk_counts = df.selectExpr(
        "basket", "item", f"ceil(size / {chunk_size}) AS chunks"
    )
    chunk_id = expr("pmod(xxhash64(item), chunks) AS chunk")
    chunks = with_chunk_counts.groupBy("basket", "chunks", chunk_id).agg(
        collect_list("item").alias("items")
    )
    other_chunks = chunks.selectExpr(
        "basket", "chunk AS other_chunk", "items AS other_items"
    )
    chunk_pairs = (
        chunks.withColumn("other_chunk", explode(expr("sequence(chunk, chunks - 1)")))
        .join(other_chunks, ["basket", "other_chunk"])
        .repartition(
            get_shuffle_partitions(df.sparkSession), "basket", "chunk", "other_chunk"
        )
    )
    return (
        chunk_pairs.selectExpr(
            "chunk < other_chunk AS apart", "explode(items) AS x", "other_items"
        )
        .selectExpr("apart", "x", "explode(other_items) AS y")
        .filter("apart OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def find_frequent_itemsets(
    df: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return frequent itemsets as sorted ``items``, with ``together`` and ``all_baskets`` counts.

    Intended for low-cardinality items such as categories, where the cardinality bounds basket size.
    Most baskets are then duplicates and are mined as a single weighted row. Each pass extends only
    the frequent itemsets by one item (Agrawal and Srikant's Apriori, 1994).
    """
    baskets = df.groupBy("basket").agg(sort_array(collect_set("item")).alias("rest"))
    prefixes = checkpoint(baskets.groupBy("rest").count()).withColumn(
        "items", F.slice("rest", 1, 0)
    )
    [(num_baskets,)] = prefixes.agg(total("count")).collect()
    min_count = max(min_baskets, ceil(min_support * num_baskets))

    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        candidates = prefixes.selectExpr(
            "*", "posexplode(rest) AS (position, item)"
        ).selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, position + 2, size(rest)) AS rest",
            "count",
        )
        counts = candidates.groupBy("items").agg(F.sum("count").alias("together"))
        levels.append(scratch_table(counts.filter(col("together") >= min_count)))
        frequent = lookup(levels[-1], "items")
        prefixes = left_join(candidates.filter("size(rest) > 0"), frequent).filter(
            "together IS NOT NULL"
        )
    return union_all(levels).withColumn("all_baskets", lit(num_baskets).cast("bigint"))
