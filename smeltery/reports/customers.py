"""Customer reports: purchase summaries, RFM scores and cohort retention."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lit,
    trunc,
    try_divide,
)

from smeltery.functions.amounts import total
from smeltery.functions.dates import age_on, month_index
from smeltery.operators.cube import aggregate_with_distinct
from smeltery.operators.joins import fits_broadcast
from smeltery.operators.ordering import compute_quantile_bounds
from smeltery.plans.gold import CUSTOMER_DIMENSION
from smeltery.plans.layers import Layers
from smeltery.schemas import DEFAULT_RUN_TIME, SALES
from smeltery.scratch import checkpoint
from smeltery.session import create_small_task_session

SCORE_LEVELS = 5


def customer_report(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return age, orders and spend for each customer dimension row, even those with no sales."""
    layers = Layers(spark, data_dir, run_time)
    fact_df = layers.star(
        "customer_key",
        "order_number",
        "product_key",
        "order_date",
        "quantity",
        "sales_amount",
    )
    customer_sales_df = aggregate_with_distinct(
        fact_df.filter("customer_key IS NOT NULL"),
        "customer_key",
        {"order_count": "order_number", "product_count": "product_key"},
        quantity=(F.sum, "quantity"),
        sales_amount=(F.sum, "sales_amount"),
        first_order_date=(F.min, "order_date"),
        last_order_date=(F.max, "order_date"),
    )
    age = age_on(col("birthdate"), run_time.date()).alias("age")
    return (
        layers.dimension(CUSTOMER_DIMENSION)
        .select("customer_key", "customer_id", "country", age)
        .join(customer_sales_df, "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "quantity", "sales_amount"])
        .withColumn("avg_order_value", try_divide("sales_amount", "order_count"))
    )


def get_dated_customer_sales(layers: Layers) -> DataFrame:
    """Return silver sales with a non-null order date and customer ID (renamed ``customer_id``)."""
    sales_df = layers.silver(SALES).filter(
        "sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL"
    )
    return sales_df.withColumnRenamed("sls_cust_id", "customer_id")


def filter_known_customers(customer_agg_df: DataFrame, layers: Layers) -> DataFrame:
    """Keep customers that exist in the CRM. Filtering after aggregation avoids a skewed join.

    Spark pushes a semi join below the aggregate, which is only safe if the IDs are broadcast.
    An inner join is not pushed down, and returns the same rows because the IDs are distinct.
    """
    customer_ids_df = layers.customer_ids()
    if fits_broadcast(customer_ids_df):
        return customer_agg_df.join(
            broadcast(customer_ids_df), "customer_id", "left_semi"
        )
    return customer_agg_df.join(customer_ids_df.hint("merge"), "customer_id")


def compute_rfm_metrics(layers: Layers, today: date) -> DataFrame:
    """Compute recency, order count and spend per known customer from orders before ``today``."""
    past_sales_df = get_dated_customer_sales(layers).filter(col("sls_order_dt") < today)
    rfm_df = past_sales_df.groupBy("customer_id").agg(
        datediff(lit(today), F.max("sls_order_dt")).alias("recency_days"),
        count_distinct("sls_ord_num").alias("order_count"),
        total("sls_sales").alias("sales_amount"),
    )
    return filter_known_customers(rfm_df, layers)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Score customers from 1 (worst) to 5 (best) by recency, frequency and monetary quintile.

    Ties get the same score. Exact quintile boundaries are computed first, so customers are
    scored by comparison without a global sort.
    """
    rfm_df = checkpoint(
        compute_rfm_metrics(
            Layers(create_small_task_session(spark), data_dir), run_time.date()
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("sales_amount"),
    }
    quantile_bounds = compute_quantile_bounds(
        rfm_df, list(metrics.values()), SCORE_LEVELS
    )
    return rfm_df.withColumns(
        {
            name: sum(((metric > bound).cast("int") for bound in bounds), lit(1))
            for (name, metric), bounds in zip(metrics.items(), quantile_bounds)
        }
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    layers = Layers(spark, data_dir)
    # The collected set is bounded by the number of months, regardless of a customer's row count.
    active_months = collect_set(trunc("sls_order_dt", "month")).alias("months")
    customers_df = filter_known_customers(
        get_dated_customer_sales(layers).groupBy("customer_id").agg(active_months),
        layers,
    )
    activity_df = customers_df.withColumn("cohort_month", array_min("months")).select(
        "cohort_month", explode("months").alias("month")
    )
    months_since = month_index(col("month")) - month_index(col("cohort_month"))
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity_df.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_customers / cohort_size"))
    )
