"""Streaming jobs for staged sales: fact loads, deduplication, daily totals and quality metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lit

from smeltery.functions.amounts import is_inconsistent_sale, total
from smeltery.incremental.sales import delivered_orders
from smeltery.operators.joins import broadcast_if_small, left_join, membership
from smeltery.operators.shape import create_empty_df
from smeltery.plans.bronze import convert_sales, get_dated_sales
from smeltery.plans.gold import fact_rows
from smeltery.plans.layers import Layers
from smeltery.plans.silver import SALES_MEASURES, cleanse_sales
from smeltery.schemas import (
    BRONZE,
    DELIVERED_AT,
    FACT_SALES,
    GOLD,
    PRODUCTS,
    SALES,
    SALES_DELIVERIES,
)
from smeltery.scratch import checkpoint
from smeltery.sources.extract import stream_extract
from smeltery.sources.warehouse import Table, Warehouse
from smeltery.streaming.runner import (
    append_idempotent,
    is_batch_committed,
    run_stream,
    create_rocksdb_session,
)

# A line is late if it reaches the warehouse more than this many days after it was shipped.
LATE_AFTER_DAYS = 7

_DAILY_MEASURES = ("order_count", "line_count", "quantity", "sales_amount")


def _append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    interval: str | None,
) -> DataFrame:
    """Transform each micro-batch, append it to the table, and return the table's rows."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(table, table.stage(transform(batch_df)), batch_id)

    run_stream(df, table, append_batch, interval)
    if not table.exists():
        return transform(create_empty_df(table.warehouse.spark, df.schema))
    return table.read()


def stream_fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming sales to a fact table, using the dimension keys as of stream start."""
    table = (warehouse or Warehouse.scratch(spark)).table("gold", "streamed_fact_sales")
    columns = [*GOLD[FACT_SALES].names, DELIVERED_AT]
    lookups = Layers(spark, data_dir).sales_lookups(columns)

    def build_facts(batch_df: DataFrame) -> DataFrame:
        lines_df = cleanse_sales(get_dated_sales(batch_df))
        return fact_rows(
            lines_df, [lookup.narrowed(lines_df) for lookup in lookups], columns
        )

    stream_df = stream_extract(spark, data_dir, SALES_DELIVERIES)
    return _append_batches(stream_df, build_facts, table, interval)


def stream_sales_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate and append converted sales lines, however often or late duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a line to one task, whereas an aggregation
    combines them map-side. A line is new if its count in the batch equals its count in the state.
    """
    table = (warehouse or Warehouse.scratch(spark)).table("bronze", "distinct_sales")
    stream_df = stream_extract(
        create_rocksdb_session(spark), data_dir, SALES_DELIVERIES
    )
    lines_df = get_dated_sales(stream_df).select(*BRONZE[SALES].names)
    running_counts_df = lines_df.groupBy(*lines_df.columns).count()

    def filter_new_lines(batch_df: DataFrame) -> DataFrame:
        prior_df = batch_df.groupBy(*lines_df.columns).agg(
            F.sum("count").alias("earlier_copies")
        )
        return prior_df.filter("earlier_copies = 0").drop("earlier_copies")

    signed_counts_df = running_counts_df.union(lines_df.withColumn("count", lit(-1)))
    return _append_batches(signed_counts_df, filter_new_lines, table, interval)


def _aggregate_by_order_date(staged_df: DataFrame) -> DataFrame:
    """Aggregate each delivered version of an order by order date."""
    return (
        delivered_orders(staged_df)
        .groupBy("sls_ord_num", DELIVERED_AT, col("sls_order_dt").alias("order_date"))
        .agg(
            count("*").alias("line_count"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
    )


def _get_latest_order_totals(order_totals_df: DataFrame, sign: int) -> DataFrame:
    """Return daily totals for the latest version of each order, negated if ``sign`` is -1."""
    latest_delivery = F.max(DELIVERED_AT).over(Window.partitionBy("sls_ord_num"))
    latest_df = order_totals_df.withColumn("latest", latest_delivery).filter(
        "delivered_at = latest"
    )
    signed_sums = ((sign * F.sum(name)).alias(name) for name in _DAILY_MEASURES[1:])
    grouped = latest_df.groupBy("sls_ord_num", "order_date")
    return grouped.agg(lit(sign).alias("order_count"), *signed_sums).drop("sls_ord_num")


def _aggregate_daily_totals(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy("order_date").agg(
        *(total(n).alias(n) for n in _DAILY_MEASURES)
    )
    return totals_df.filter("line_count > 0")


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily sales totals based on the latest delivered version of each order.

    A correction must retract the order's previous contribution, so per-order totals are appended to
    a ledger. Each batch looks up its orders there and applies the deltas to the daily totals.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ledger = warehouse.table("silver", "order_days")
    daily = warehouse.table("gold", "daily_sales")
    stream_df = stream_extract(spark, data_dir, SALES_DELIVERIES)
    empty_df = _aggregate_by_order_date(create_empty_df(spark, stream_df.schema))
    ledger.create(empty_df.schema)
    daily.create(_aggregate_daily_totals(_get_latest_order_totals(empty_df, 1)).schema)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(daily, batch_id):
            return
        # Sorting by order number enables data skipping in the range lookup below.
        staged = ledger.stage(
            _aggregate_by_order_date(batch_df).sortWithinPartitions("sls_ord_num")
        )
        new_df = warehouse.read(staged)
        [bounds] = new_df.agg(F.min("sls_ord_num"), F.max("sls_ord_num")).collect()
        in_range_df = ledger.read().filter(col("sls_ord_num").between(*bounds))
        order_keys_df = broadcast_if_small(new_df.select("sls_ord_num"))
        old_df = checkpoint(in_range_df.join(order_keys_df, "sls_ord_num", "left_semi"))
        deltas_df = _get_latest_order_totals(old_df, -1).union(
            _get_latest_order_totals(old_df.union(new_df), 1)
        )
        totals = daily.stage(_aggregate_daily_totals(daily.read().union(deltas_df)))
        warehouse.commit(
            {ledger: ledger.extended(staged), daily: totals.labelled(batch=batch_id)}
        )

    run_stream(stream_df, daily, update_totals, interval)
    return daily.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the lines and data quality defects in each sales delivery as it arrives."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "quarantine", "delivery_defects"
    )
    products_df = Layers(spark, data_dir).silver(PRODUCTS)
    product_lookup = membership(
        products_df.select("prd_key"), "sls_prd_key", "known_product"
    )
    metrics = {
        "line_count": lit(True),
        "bad_order_dates": isnull("sls_order_dt"),
        "bad_customer_ids": isnull("sls_cust_id"),
        "bad_amounts": is_inconsistent_sale(*map(col, SALES_MEASURES)),
        "unknown_products": isnull("known_product"),
        "late_lines": datediff(DELIVERED_AT, "sls_ship_dt") > LATE_AFTER_DAYS,
    }

    def count_defects(df: DataFrame) -> DataFrame:
        grouped = left_join(convert_sales(df), product_lookup.narrowed(df)).groupBy(
            DELIVERED_AT
        )
        return grouped.agg(
            *(count_if(cond).alias(name) for name, cond in metrics.items())
        )

    stream_df = stream_extract(spark, data_dir, SALES_DELIVERIES)
    batch_counts_df = _append_batches(stream_df, count_defects, table, interval)
    return batch_counts_df.groupBy(DELIVERED_AT).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
