"""Incrementally refreshed sales summary, so that dashboards do not have to scan sales lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, trunc

from smeltery.functions.amounts import total
from smeltery.incremental.sales import merge_sales, prepare_sales
from smeltery.plans.layers import Layers
from smeltery.schemas import DEFAULT_RUN_TIME, SALES, SALES_DELIVERIES
from smeltery.sources.warehouse import Warehouse


def _aggregate_monthly_sales(sales_df: DataFrame) -> DataFrame:
    ship_month = trunc("sls_ship_dt", "month").alias("ship_month")
    return sales_df.groupBy(ship_month, col("sls_prd_key").alias("product_number")).agg(
        count("*").alias("line_count"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("sales_amount"),
    )


def refresh_product_months(warehouse: Warehouse) -> DataFrame:
    """Refresh the summary from the month-partitioned silver sales and return it.

    The summary records the source directory of each monthly partition. These directories are
    immutable, so only months whose directory has changed are recomputed.
    """
    sales = warehouse.table("silver", SALES)
    summary = warehouse.table("gold", "product_months")
    source = sales.contents()
    if source.by_month != "sls_ship_dt":
        raise ValueError(
            "The silver sales aren't stored by month yet; run prepare_sales first"
        )
    processed_partitions = (
        summary.contents().labels["source_parts"] if summary.exists() else {}
    )
    stale_months = {
        month for month, _ in source.parts.items() ^ processed_partitions.items()
    }
    staged = summary.stage_months(
        _aggregate_monthly_sales(warehouse.read(source.only(stale_months))),
        "ship_month",
    )
    summary.replace_parts(stale_months, staged, source_parts=source.parts)
    return summary.read()


def monthly_product_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge sales deliveries from ``data_dir`` and update the totals per ship month and product."""
    layers = Layers(spark, data_dir, run_time)
    warehouse = warehouse or Warehouse.scratch(spark)
    prepare_sales(warehouse, layers)
    merge_sales(warehouse, layers.arrivals(SALES_DELIVERIES), run_time)
    return refresh_product_months(warehouse)
