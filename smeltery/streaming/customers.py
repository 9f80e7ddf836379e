"""Maintain each customer's latest record from changes that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from smeltery.incremental.customers import newest_record
from smeltery.operators.versions import get_latest_per_key
from smeltery.plans.silver import standardize_customers
from smeltery.schemas import CUSTOMER_DELIVERIES
from smeltery.sources.extract import stream_extract
from smeltery.sources.warehouse import Table, Warehouse
from smeltery.streaming.runner import (
    is_batch_committed,
    run_stream,
    create_rocksdb_session,
)


def aggregate_latest_customers(changes_df: DataFrame) -> DataFrame:
    """Return each customer's latest record, standardized, and the number of records seen.

    The state stores the raw record, since ties are broken on raw values and may span batches.
    """
    grouped = changes_df.filter("cst_id IS NOT NULL").groupBy("cst_id")
    latest_df = grouped.agg(
        newest_record().alias("record"), count("*").alias("records_seen")
    )
    flattened_df = latest_df.select("cst_id", "record.*", "records_seen")
    return standardize_customers(
        flattened_df.select(*changes_df.columns, "records_seen")
    )


def read_current_customers(table: Table) -> DataFrame:
    """Read the latest row per customer from the sink table, which may contain superseded rows."""
    return get_latest_per_key(table.read(), ["cst_id"], [desc("records_seen")])


def _store_changes(table: Table, changed: DataFrame, batch_id: int) -> None:
    """Append a batch's changed customers, and compact the table whenever it has doubled in size.

    This keeps write volume proportional to the number of changes, regardless of table size.
    """
    staged = table.stage(changed)
    if is_batch_committed(table, batch_id):
        return
    labels = table.contents().labels
    row_count = labels.get("rows", 0) + table.warehouse.read(staged).count()
    compacted_row_count = labels.get("compact_rows") or row_count
    table.append(
        staged, batch=batch_id, rows=row_count, compact_rows=compacted_row_count
    )
    if row_count > 2 * compacted_row_count:
        compacted = table.stage(read_current_customers(table))
        row_count = table.warehouse.read(compacted).count()
        table.commit(compacted, batch=batch_id, rows=row_count, compact_rows=row_count)


def stream_customers_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of current customers. A stale record never replaces a newer one."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "silver", "streamed_customers"
    )
    latest_df = aggregate_latest_customers(
        stream_extract(create_rocksdb_session(spark), data_dir, CUSTOMER_DELIVERIES)
    )
    table.create(latest_df.schema)
    run_stream(latest_df, table, partial(_store_changes, table), interval)
    return read_current_customers(table)
