"""Append source lines to their bronze tables as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from smeltery.functions.amounts import total
from smeltery.jobs.bronze import StagedFeed
from smeltery.operators.shape import union_with_label, union_all
from smeltery.plans.bronze import DROPPED, LOADED, REJECTED, data_lines
from smeltery.schemas import FEED_LINES, FEEDS
from smeltery.session import run_concurrently
from smeltery.sources.extract import stream_extract
from smeltery.sources.warehouse import Table, Warehouse
from smeltery.streaming.runner import append_idempotent, run_stream

# A batch's line counts by file and outcome. A null outcome only records that the file was seen.
_LEDGER_SCHEMA = "file_name string, feed string, outcome string, count bigint"


def _append_feed(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, feed: str
) -> DataFrame:
    """Append one feed's lines to its tables, and return each line's file name and outcome."""
    staged = StagedFeed.write(warehouse, feed, data_lines(batch, feed))
    for layer, contents in staged.by_layer().items():
        append_idempotent(warehouse.table(layer, feed), contents, batch_id)
    return warehouse.read(staged.lines).select("file_name", "outcome")


def _ingest(ledger: Table, batch: DataFrame, batch_id: int) -> None:
    # Every feed scans the batch. Caching reads it once and lets each feed skip the others' blocks.
    batch.persist()
    try:
        tasks = [
            partial(_append_feed, ledger.warehouse, batch, batch_id, f) for f in FEEDS
        ]
        outcomes_by_feed = dict(zip(FEEDS, run_concurrently(batch.sparkSession, tasks)))
        files_df = batch.filter(col("feed").isin(*FEEDS)).select("file_name", "feed")
        lines_df = union_all([files_df, union_with_label("feed", outcomes_by_feed)])
        counts_df = lines_df.groupBy(*lines_df.columns).agg(
            count("outcome").alias("count")
        )
        append_idempotent(ledger, ledger.stage(counts_df), batch_id)
    finally:
        batch.unpersist()


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load, reject or drop incoming lines using the full-load rules, and return counts per file."""
    ledger = (warehouse or Warehouse.scratch(spark)).table("bronze", "feed_ledger")
    ledger.create(StructType.fromDDL(_LEDGER_SCHEMA))
    lines_df = stream_extract(spark, data_dir, FEED_LINES)
    run_stream(lines_df, ledger, partial(_ingest, ledger), interval)

    outcomes = {
        "rejected_lines": REJECTED,
        "dropped_lines": DROPPED,
        "loaded_rows": LOADED,
    }
    outcome_counts = [
        total(when(col("outcome") == outcome, col("count"))).alias(name)
        for name, outcome in outcomes.items()
    ]
    by_file = ledger.read().groupBy("file_name", "feed")
    return by_file.agg(total("count").alias("data_lines"), *outcome_counts)
