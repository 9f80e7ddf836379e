"""Restatements of previously reported revenue caused by nightly incremental batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, trunc

from smeltery.functions.amounts import total
from smeltery.incremental.sales import delivered_orders
from smeltery.operators.joins import left_join, lookup
from smeltery.operators.shape import union_all
from smeltery.plans.layers import Layers
from smeltery.schemas import DELIVERED_AT, SALES, SALES_DELIVERIES
from smeltery.scratch import checkpoint


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales removed and added, and the restated total, per batch and order month.

    Batches are not replayed. Each order version is added by its own batch and removed by the
    order's next batch, so a single pass over the stored sales covers all batches.
    """
    layers = Layers(spark, data_dir)
    order_month = trunc("sls_order_dt", "month").alias("order_month")
    agg_exprs = count("*").alias("lines"), total("sls_sales").alias("amount")

    delivered_df = delivered_orders(layers.arrivals(SALES_DELIVERIES))
    versions_df = checkpoint(
        delivered_df.groupBy("sls_ord_num", DELIVERED_AT, order_month).agg(*agg_exprs)
    )
    next_delivered_at = lead(DELIVERED_AT).over(
        Window.partitionBy("sls_ord_num").orderBy(DELIVERED_AT)
    )
    order_batches_df = versions_df.select("sls_ord_num", DELIVERED_AT).distinct()
    history_df = versions_df.join(
        order_batches_df.withColumn("removed_at", next_delivered_at),
        order_batches_df.columns,
    )

    first_batches_df = versions_df.groupBy("sls_ord_num").agg(
        F.min(DELIVERED_AT).alias("removed_at")
    )
    baseline_df = left_join(
        layers.silver(SALES), lookup(first_batches_df, "sls_ord_num")
    )

    # Baseline rows have a null delivered_at, so they sort first and seed each month's running total.
    changes_df = union_all(
        [history_df, baseline_df.groupBy("removed_at", order_month).agg(*agg_exprs)]
    ).selectExpr(
        "order_month",
        "stack(2, delivered_at, 0L, lines, 0L, amount, removed_at, lines, 0L, amount, 0L)"
        " AS (delivered_at, lines_removed, lines_added, amount_removed, amount_added)",
    )
    batch_totals_df = (
        changes_df.filter("delivered_at IS NOT NULL OR lines_added > 0")
        .groupBy(DELIVERED_AT, "order_month")
        .agg(*(F.sum(name).alias(name) for name in changes_df.columns[2:]))
    )
    running_window = Window.partitionBy("order_month").orderBy(DELIVERED_AT)
    running_total = F.sum(col("amount_added") - col("amount_removed")).over(
        running_window
    )
    return batch_totals_df.withColumn("amount_after", running_total).filter(
        "delivered_at IS NOT NULL"
    )
