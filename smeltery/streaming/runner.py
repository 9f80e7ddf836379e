"""Write streams to warehouse tables with exactly-once semantics.

Spark replays a micro-batch if the query stopped before checkpointing it. To make writes idempotent,
the batch ID is committed as a label along with the rows, and already committed batches are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smeltery.session import create_child_session
from smeltery.sources.warehouse import Contents, Table

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def create_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Create a session that uses RocksDB to keep unbounded streaming state off the heap."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Each partition opens its own state store, which would otherwise preallocate disk space.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    return create_child_session(spark, settings)


def get_last_batch_id(table: Table) -> int:
    """Return the ID of the last micro-batch committed to the table, or -1 if there is none."""
    return table.contents().labels.get("batch", -1) if table.exists() else -1


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this micro-batch is already committed. Only the latest may be replayed."""
    last_batch_id = get_last_batch_id(table)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.layer}.{table.name} holds batch {last_batch_id} but is offered batch {batch_id}; "
            "the stream's record of its progress must have been lost"
        )
    return last_batch_id == batch_id


def append_idempotent(table: Table, staged: Contents, batch_id: int) -> None:
    """Append a micro-batch's staged rows to a table, unless the batch is already committed."""
    if not is_batch_committed(table, batch_id):
        table.append(staged, batch=batch_id)


def run_stream(
    df: DataFrame,
    table: Table,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> None:
    """Pass each micro-batch to ``handle_batch``, checkpointing in the folder of ``table``.

    The query runs in update mode, so an aggregation emits only the groups that the batch changed.
    """
    checkpoint_dir = f"{table.warehouse.folder.path}/{table.layer}/{table.name}/stream"
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(handle_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
