"""Market basket analysis. A basket is the set of items with the same order number."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from smeltery.operators.joins import left_join, lookup
from smeltery.plans.layers import Layers
from smeltery.schemas import SALES
from smeltery.scratch import checkpoint


def _get_basket_items(layers: Layers) -> DataFrame:
    sales_df = layers.silver(SALES).filter(
        "sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL"
    )
    return sales_df.selectExpr("sls_ord_num AS basket", "sls_prd_key AS prd_key")


def basket_product_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift."""
    items_df = _get_basket_items(Layers(spark, data_dir)).withColumnRenamed(
        "prd_key", "item"
    )
    return find_frequent_pairs(items_df, min_orders).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "together AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "together / baskets_a AS confidence_a_b",
        "together / baskets_b AS confidence_b_a",
        "double(together) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 10,
    min_share: Fraction = Fraction("0.001"),
) -> DataFrame:
    """Return category itemsets with at least ``min_orders`` orders and ``min_share`` support."""
    layers = Layers(spark, data_dir)
    product_categories_df = (
        layers.current_products().selectExpr("prd_key", "cat_id AS item").distinct()
    )
    items_df = left_join(
        _get_basket_items(layers), lookup(checkpoint(product_categories_df), "prd_key")
    )
    itemsets_df = find_frequent_itemsets(
        items_df.filter("item IS NOT NULL"), min_orders, min_share
    )
    return itemsets_df.filter("size(items) > 1").selectExpr(
        "array_join(items, '|') AS category_set",
        "size(items) AS set_size",
        "together AS order_count",
        "together / all_baskets AS support",
    )
