"""Streaming results are unaffected by arrival order, batch boundaries, restarts or crashes."""

import time
from datetime import datetime
from hashlib import md5
from itertools import count
from uuid import uuid4

import pytest

from smeltery.catalog import jobs
from smeltery.plain_sql import statement
from smeltery.schemas import (
    BRONZE,
    CUSTOMER_DELIVERIES,
    FEED_LINES,
    SALES,
    SALES_DELIVERIES,
)
from smeltery.session import create_child_session
from smeltery.sources.extract import BATCH_SIZE_SETTING
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.runner import append_idempotent
from smeltery.streaming.sales import stream_quality_monitor
from tests.support import write_extract

STREAMS = {
    "stream_feed_ingest": FEED_LINES,
    "stream_customers_latest": CUSTOMER_DELIVERIES,
    "stream_fact_sales": SALES_DELIVERIES,
    "stream_sales_dedup": SALES_DELIVERIES,
    "stream_daily_sales": SALES_DELIVERIES,
    "stream_quality_monitor": SALES_DELIVERIES,
}


def crash_after_one_commit(monkeypatch) -> None:
    """Let one table commit, then fail before the others commit or Spark checkpoints the batch."""
    original_commit = Warehouse.commit
    call_counter = count()

    def commit_and_crash(*args, **labels):
        if next(call_counter) == 0:
            original_commit(*args, **labels)
        raise OSError("crash made up for the test")

    monkeypatch.setattr(Warehouse, "commit", commit_and_crash)


def test_append_rejects_stale_batch_id_after_checkpoint_loss(spark, warehouse):
    table = warehouse.table("bronze", "numbers")
    for batch_id in (0, 1, 1):
        append_idempotent(table, table.stage(spark.range(1)), batch_id)
    with pytest.raises(RuntimeError, match="holds batch 1"):
        append_idempotent(table, table.stage(spark.range(1)), 0)
    assert table.read().count() == 2


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the application so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_customer_change(customer_id: int, delivery_day: int) -> tuple:
    return (
        customer_id,
        uuid4().hex,
        "A",
        "B",
        "M",
        "F",
        None,
        datetime(2024, 11, delivery_day),
    )


def make_order(customer_id: int, delivery_day: int) -> tuple:
    order_number = md5(str(customer_id).encode()).hexdigest()
    return (
        order_number,
        "P1",
        str(customer_id),
        *["20241008"] * 3,
        5,
        1,
        5,
        datetime(2024, 11, delivery_day),
    )


def test_compaction_removes_superseded_customer_records(spark, tmp_path, warehouse):
    data_dir = write_extract(
        tmp_path,
        {CUSTOMER_DELIVERIES: [make_customer_change(1, day) for day in (1, 2, 3)]},
    )
    session = create_child_session(
        spark, {BATCH_SIZE_SETTING: "1", "spark.sql.shuffle.partitions": "1"}
    )
    jobs()["stream_customers_latest"](session, data_dir, warehouse)
    [stored_row] = warehouse.table("silver", "streamed_customers").read().collect()
    assert (stored_row.delivered_at.day, stored_row.records_seen) == (3, 3)
