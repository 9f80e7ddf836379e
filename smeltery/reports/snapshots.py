"""Periodic snapshot fact table with one row per customer per month end."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    trunc,
    zeroifnull,
)

from smeltery.functions.amounts import total
from smeltery.functions.dates import month_index
from smeltery.plans.layers import Layers
from smeltery.reports.customers import get_dated_customer_sales, filter_known_customers
from smeltery.schemas import DEFAULT_RUN_TIME
from smeltery.scratch import scratch_table
from smeltery.session import create_small_task_session
from smeltery.sources.warehouse import Warehouse

TRAILING_MONTHS = 12


def customer_monthly_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write and return monthly orders, trailing and lifetime revenue and inactivity per customer.

    Each customer has a row for every month from their first order to the latest order overall.
    Inactive months are gap-filled last, so only active months are shuffled or sorted.
    """
    layers = Layers(create_small_task_session(spark), data_dir, run_time)
    past_sales_df = get_dated_customer_sales(layers).filter(
        col("sls_order_dt") < run_time.date()
    )
    monthly_sales_df = past_sales_df.groupBy(
        "customer_id", month_index(col("sls_order_dt")).alias("month")
    ).agg(
        trunc(F.min("sls_order_dt"), "month").alias("first_day"),
        count_distinct("sls_ord_num").alias("orders"),
        total("sls_sales").alias("amount"),
    )
    active_months_df = scratch_table(filter_known_customers(monthly_sales_df, layers))
    [(last_month,)] = active_months_df.agg(zeroifnull(F.max("month"))).collect()

    customer_window = Window.partitionBy("customer_id").orderBy("month")
    lag_cols = {
        f"{name}_{offset}": lag(name, offset).over(customer_window)
        for offset in range(1, TRAILING_MONTHS)
        for name in ("month", "amount")
    }
    all_months_df = active_months_df.withColumns(
        {
            "next_active": lead("month", default=last_month + 1).over(customer_window),
            "lifetime_amount": F.sum("amount").over(customer_window),
            **lag_cols,
        }
    ).withColumn("months_idle", explode(expr("sequence(0, next_active - month - 1)")))

    def get_amount_in_window(month_col: str, amount_col: str) -> Column:
        return expr(
            f"if(month + months_idle - {month_col} < {TRAILING_MONTHS}, {amount_col}, 0)"
        )

    lagged_amounts = (
        get_amount_in_window(f"month_{offset}", f"amount_{offset}")
        for offset in range(1, TRAILING_MONTHS)
    )
    snapshot_df = all_months_df.select(
        "customer_id",
        add_months("first_day", "months_idle").alias("snapshot_month"),
        expr("if(months_idle = 0, orders, 0)").alias("order_count"),
        expr("if(months_idle = 0, amount, 0)").alias("sales_amount"),
        sum(lagged_amounts, get_amount_in_window("month", "amount")).alias(
            "trailing_amount"
        ),
        "lifetime_amount",
        "months_idle",
    )
    table = (warehouse or Warehouse.scratch(spark)).table("gold", "customer_months")
    return table.replace(snapshot_df)
