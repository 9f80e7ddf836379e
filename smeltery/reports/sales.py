"""Sales reports: monthly trends, a sales cube and category margins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    trunc,
    try_divide,
    year,
)

from smeltery.functions.amounts import total
from smeltery.functions.dates import month_index
from smeltery.operators.cube import cube_with_distinct, aggregate_with_distinct
from smeltery.plans.layers import Layers
from smeltery.plans.point_in_time import fact_sales_point_in_time
from smeltery.session import create_small_task_session


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, customers, units and revenue, with a running total and YoY growth."""
    fact_df = Layers(create_small_task_session(spark), data_dir).star(
        "order_date", "order_number", "customer_key", "quantity", "sales_amount"
    )
    dated_sales_df = fact_df.filter("order_date IS NOT NULL")
    monthly_df = aggregate_with_distinct(
        dated_sales_df.withColumn("order_month", trunc("order_date", "month")),
        "order_month",
        {"order_count": "order_number", "customer_count": "customer_key"},
        quantity=(total, "quantity"),
        sales_amount=(total, "sales_amount"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(month_index(col("order_month")))
    trend_df = monthly_df.select(
        "*",
        F.sum("sales_amount").over(month_window).alias("running_amount"),
        F.sum("sales_amount")
        .over(month_window.rangeBetween(-12, -12))
        .alias("prior_year_amount"),
    )
    yoy_growth = expr("try_divide(sales_amount - prior_year_amount, prior_year_amount)")
    return trend_df.withColumn("growth", yoy_growth)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of lines, orders, units and revenue by year, country, gender and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: year 8, country 4, gender 2, category 1.
    """
    attributes = ["country", "gender", "category"]
    fact_df = Layers(create_small_task_session(spark), data_dir).star(
        "order_number", "order_date", "quantity", "sales_amount", *attributes
    )
    dimensions = ["order_year", *attributes]
    cube_df = cube_with_distinct(
        fact_df.withColumns({"order_year": year("order_date"), "line_count": lit(1)}),
        dimensions,
        sums=["line_count", "quantity", "sales_amount"],
        entity="order_number",
        name="order_count",
    )
    measures = ["line_count", "order_count", "quantity", "sales_amount"]
    return cube_df.select("rolled_up", *dimensions, *measures)


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly margin per category, using the unit cost as of each order date."""
    sales_with_cost_df = fact_sales_point_in_time(spark, data_dir).filter(
        "version_start IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL"
    )
    totals_df = sales_with_cost_df.groupBy(
        year("order_date").alias("order_year"), "category_id"
    ).agg(
        count("*").alias("line_count"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum(col("quantity") * col("unit_cost").cast("bigint")).alias("cost_amount"),
        count_if(col("unit_cost") == 0).alias("zero_cost_lines"),
    )
    margins_df = totals_df.withColumn(
        "margin", col("sales_amount") - col("cost_amount")
    )
    return margins_df.withColumn("margin_rate", try_divide("margin", "sales_amount"))
