"""Placeholders for late-arriving customers, whose sales arrive before their customer record.

Placeholders are derived from an arrivals table with one row per customer missing from the full
extract. Each row holds the line count per sales delivery, the time the first customer record
arrived and the latest customer record. Merging these rows is order-independent and idempotent,
so late and duplicate deliveries are safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, collect_list, flatten

from smeltery.incremental.customers import newest_record
from smeltery.operators.shape import add_audit_column, create_empty_df, union_all
from smeltery.plans.bronze import get_dated_sales
from smeltery.plans.layers import Layers
from smeltery.plans.silver import standardize_customers
from smeltery.schemas import (
    INCREMENTAL_SCHEMAS,
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    DELIVERED_AT,
    SALES,
    SALES_DELIVERIES,
)
from smeltery.sources.warehouse import Table, Warehouse


def get_placeholders_table(warehouse: Warehouse) -> Table:
    """Return the customer placeholders table."""
    return warehouse.table("silver", "customer_placeholders")


def _get_arrivals_table(warehouse: Warehouse) -> Table:
    return warehouse.table("silver", "customer_arrivals")


def _build_arrival_records(
    sales_df: DataFrame, customers_df: DataFrame
) -> list[DataFrame]:
    """Build arrivals table rows from typed sales and delivered customer records."""
    counts_df = sales_df.groupBy(
        col("sls_cust_id").alias("customer_id"), DELIVERED_AT
    ).count()
    return [
        counts_df.selectExpr("customer_id", "array((delivered_at, count)) AS lines"),
        customers_df.groupBy(col("cst_id").alias("customer_id")).agg(
            F.min(DELIVERED_AT).alias("resolved_at"), newest_record().alias("record")
        ),
    ]


def _write_arrivals_and_placeholders(
    warehouse: Warehouse, arrival_dfs: list[DataFrame], known_ids_df: DataFrame
) -> DataFrame:
    """Merge arrival records and atomically commit the arrivals and placeholders tables."""
    by_customer = (
        union_all(arrival_dfs).filter("customer_id IS NOT NULL").groupBy("customer_id")
    )
    merged_df = by_customer.agg(
        array_distinct(flatten(collect_list("lines"))).alias("lines"),
        F.min("resolved_at").alias("resolved_at"),
        F.min("record").alias("record"),
    )
    staged_arrivals = _get_arrivals_table(warehouse).stage(
        merged_df.join(known_ids_df, "customer_id", "left_anti")
    )

    early_sales_df = warehouse.read(staged_arrivals).selectExpr(
        "customer_id",
        "aggregate(lines, 0L, (n, l) -> n + if(l.delivered_at >= resolved_at, 0, l.count))"
        " AS waiting",
        "resolved_at",
        "record.*",
    )
    placeholders_df = standardize_customers(
        early_sales_df.filter("waiting > 0")
    ).selectExpr(
        "customer_id",
        "waiting AS waiting_lines",
        "resolved_at",
        "if(resolved_at IS NULL, 'placeholder', 'resolved') AS status",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
    )
    table = get_placeholders_table(warehouse)
    warehouse.commit(
        {
            _get_arrivals_table(warehouse): staged_arrivals,
            table: table.stage(placeholders_df),
        }
    )
    return table.read()


def store_placeholders(
    warehouse: Warehouse, sales_df: DataFrame, known_ids_df: DataFrame
) -> None:
    """Initialize placeholders for customers in the extract's sales but not in ``known_ids_df``."""
    empty_df = create_empty_df(
        warehouse.spark, INCREMENTAL_SCHEMAS[CUSTOMER_DELIVERIES]
    )
    _write_arrivals_and_placeholders(
        warehouse,
        _build_arrival_records(
            add_audit_column(sales_df, DELIVERED_AT, None), empty_df
        ),
        known_ids_df,
    )


def merge_placeholders(
    warehouse: Warehouse,
    known_ids_df: DataFrame,
    customer_deliveries_df: DataFrame,
    sales_deliveries_df: DataFrame,
) -> DataFrame:
    """Count early-arriving sales lines, resolve delivered customers and return the placeholders.

    ``known_ids_df`` contains the customer ids in the full extract.
    """
    incoming_dfs = _build_arrival_records(
        get_dated_sales(sales_deliveries_df), customer_deliveries_df
    )
    return _write_arrivals_and_placeholders(
        warehouse, [_get_arrivals_table(warehouse).read(), *incoming_dfs], known_ids_df
    )


def late_customer_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create placeholders for unknown customers in ``data_dir``, then backfill from deliveries."""
    layers = Layers(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    known_ids_df = (
        layers.bronze(CUSTOMERS).selectExpr("cst_id AS customer_id").distinct()
    )
    if not _get_arrivals_table(warehouse).exists():
        store_placeholders(warehouse, layers.bronze(SALES), known_ids_df)
    delivery_dfs = layers.arrivals(CUSTOMER_DELIVERIES), layers.arrivals(
        SALES_DELIVERIES
    )
    return merge_placeholders(warehouse, known_ids_df, *delivery_dfs)
