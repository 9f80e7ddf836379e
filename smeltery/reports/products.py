"""Product reports: sales summaries, top sellers and ABC classification."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide, when, year

from smeltery.functions.amounts import total
from smeltery.operators.cube import aggregate_with_distinct
from smeltery.operators.ordering import add_running_totals
from smeltery.operators.versions import get_top_n_per_key
from smeltery.plans.gold import PRODUCT_DIMENSION
from smeltery.plans.layers import Layers
from smeltery.scratch import checkpoint

# A product qualifies for a class if higher-ranked products total under this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, revenue and average price per current product, even if unsold."""
    layers = Layers(spark, data_dir)
    fact_df = layers.star(
        "product_key",
        "order_number",
        "customer_key",
        "order_date",
        "quantity",
        "sales_amount",
    )
    product_sales_df = aggregate_with_distinct(
        fact_df.filter("product_key IS NOT NULL"),
        "product_key",
        {"order_count": "order_number", "customer_count": "customer_key"},
        quantity=(F.sum, "quantity"),
        sales_amount=(F.sum, "sales_amount"),
        last_order_date=(F.max, "order_date"),
    )
    return (
        layers.dimension(PRODUCT_DIMENSION)
        .select("product_key", "product_number", "category", "cost")
        .join(product_sales_df, "product_key", "left")
        .fillna(0, ["order_count", "customer_count", "quantity", "sales_amount"])
        .withColumn(
            "avg_selling_price", expr("if(quantity > 0, sales_amount / quantity, NULL)")
        )
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue for each category and year."""
    layers = Layers(spark, data_dir)
    yearly_sales_df = (
        layers.star("product_key", "order_date", "sales_amount")
        .filter("product_key IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("product_key", year("order_date").alias("order_year"))
        .agg(total("sales_amount").alias("sales_amount"))
        .join(layers.dimension(PRODUCT_DIMENSION), "product_key")
    )
    group_cols = ["order_year", "category"]
    order_by = [desc("sales_amount"), "product_key"]
    ranked_df = get_top_n_per_key(
        yearly_sales_df, group_cols, order_by, count, "sales_rank"
    )
    return ranked_df.select(
        *group_cols, "sales_rank", "product_key", "product_number", "sales_amount"
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    layers = Layers(spark, data_dir)
    products_df = checkpoint(
        layers.star("product_key", "sales_amount")
        .groupBy("product_key")
        .agg(F.sum("sales_amount").alias("sales_amount"))
        .filter("sales_amount > 0")
        .join(layers.dimension(PRODUCT_DIMENSION), "product_key")
        .select("product_key", "product_number", "sales_amount")
    )
    [(total_revenue,)] = products_df.agg(total("sales_amount")).collect()
    amount = col("sales_amount")
    ranked_df = add_running_totals(
        products_df,
        [amount.desc(), "product_key"],
        {"sales_rank": lit(1), "so_far": amount},
    )
    # Use decimals so the comparison with the class thresholds is exact at any magnitude.
    preceding_revenue = (col("so_far") - amount).cast("decimal(22)")
    total_revenue_col = lit(Decimal(total_revenue))
    abc_class = (
        when(preceding_revenue * 100 < total_revenue_col * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue_col * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    cumulative_share = try_divide("so_far", lit(total_revenue))
    return ranked_df.withColumns(
        {"cumulative_share": cumulative_share, "abc_class": abc_class}
    ).drop("so_far")
