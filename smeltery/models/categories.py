"""Suggest a product's category using a decision list over the words in its name.

Each word maps to its most frequent category with a confidence score, and a product is assigned the
category of its highest-confidence word. Product numbers are hashed into folds and predictions are
made out of fold, so a miscategorized product's label cannot leak into its own suggestion.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, struct

from smeltery.operators.joins import left_join, lookup, membership
from smeltery.operators.versions import get_top_n_per_key
from smeltery.plans.layers import Layers
from smeltery.schemas import CATEGORIES
from smeltery.scratch import checkpoint

NUM_FOLDS = 10

# Pseudocount added to the confidence denominator to avoid overconfidence in rare words.
_CONFIDENCE_SMOOTHING = 2


def _build_decision_list(words: DataFrame) -> DataFrame:
    """Return the out-of-fold category and confidence for each ``clue``, a (fold, word) key."""
    word_counts = words.filter("known").groupBy("word", "category_id", "fold").count()
    other_folds = explode(expr(f"array_remove(sequence(0L, {NUM_FOLDS - 1}), fold)"))
    support = (
        word_counts.withColumn("taught_fold", other_folds)
        .groupBy(expr("concat(taught_fold, ' ', word) AS clue"), "category_id")
        .agg(F.sum("count").alias("support"))
    )
    return support.groupBy("clue").agg(
        F.max(struct("support", "category_id"))["category_id"].alias(
            "suggested_category_id"
        ),
        (F.max("support") / (F.sum("support") + _CONFIDENCE_SMOOTHING)).alias(
            "confidence"
        ),
    )


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each current product that has a name.

    ``known`` indicates whether the product's existing category is present in the ERP.
    """
    layers = Layers(spark, data_dir)
    named_products = (
        layers.current_products()
        .filter("prd_key IS NOT NULL AND trim(prd_nm) != ''")
        .selectExpr(
            "prd_key AS product_number",
            "cat_id AS category_id",
            "prd_nm AS product_name",
        )
        .distinct()
    )
    known_categories = membership(
        layers.bronze(CATEGORIES).select("id"), "category_id", "known"
    )
    products = checkpoint(
        left_join(named_products, known_categories).fillna(False, ["known"])
    )
    # Add an empty token to every name as a fallback that maps to the most frequent category.
    words = products.selectExpr(
        "*",
        f"pmod(xxhash64(product_number), {NUM_FOLDS}) AS fold",
        r"explode(array_union(split(lower(product_name), r'[^\p{L}\p{N}]+'), array(''))) AS word",
    )
    rules = lookup(checkpoint(_build_decision_list(words)), "clue")
    matches = left_join(
        words.withColumn("clue", expr("concat(fold, ' ', word)")), rules
    )
    best_matches = get_top_n_per_key(
        matches, products.columns, [desc("confidence"), "word"], 1, "rank"
    )
    return best_matches.select(*products.columns, "suggested_category_id")
