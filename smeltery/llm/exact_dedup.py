"""Exact deduplication of an append-only folder of documents, using stateful streaming.

State is stored in RocksDB and never expires. It maps each digest to the id and locator (file path
and row index) of the first document seen with it. A later document with the same digest is a
candidate duplicate. Both texts are then fetched by locator and compared byte for byte, so a hash
collision never produces a false duplicate. Source files must therefore not be moved or deleted.

Digests are aggregated before the shuffle and joins are salted, to handle skew when one text makes
up much of the corpus.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    expr,
    lit,
    raise_error,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from smeltery.llm.rows import encode_utf8
from smeltery.operators.joins import broadcast_if_small, left_join, lookup
from smeltery.scratch import create_scratch_dir, scratch_table
from smeltery.sources.extract import BATCH_SIZE_SETTING, DEFAULT_BATCH_SIZE
from smeltery.sources.warehouse import Table
from smeltery.streaming.runner import (
    append_idempotent,
    run_stream,
    create_rocksdb_session,
)

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_DIGEST_INDEX_SCHEMA = (
    "doc_id bigint, locator string, digest binary, first_id bigint, variant binary"
)


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 hash of ``text``. This is the default digest function."""
    return unhex(sha2(text, 256))


def update_digest_index(
    source: str,
    index_table: Table,
    digest: Callable[[Column], Column] = sha256,
    interval: str | None = None,
) -> None:
    """Append an index row, exactly once, for each document in the Parquet files at ``source``.

    Each row has ``doc_id``, ``locator``, ``digest``, and the ``first_id`` seen with that digest.
    ``variant`` holds the text if it differs from that first document's (a hash collision), and is
    null otherwise. The stream stops once it has caught up, unless a trigger ``interval`` is given.
    Later calls process only new files.
    """
    spark = index_table.warehouse.spark
    index_table.create(StructType.fromDDL(_DIGEST_INDEX_SCHEMA))
    parent, _, name = source.rstrip("/").rpartition("/")
    reader = create_rocksdb_session(spark).readStream.schema(_DOCUMENT_SCHEMA)
    batch_size = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_SIZE))
    # Use a glob pattern so that the source can be either a single file or a folder.
    stream_df = reader.option("maxBytesPerTrigger", batch_size).parquet(
        f"{parent or '.'}/{{{name}}}"
    )

    # Both branches reuse this shuffle, so the files are scanned once. Spark only reuses the
    # exchange if no column passes through it under its original name.
    locator = _build_row_locator(col("_metadata"))
    hashed_df = stream_df.select(
        col("doc_id").alias("id"), locator, digest(encode_utf8()).alias("digest")
    )
    incoming_df = hashed_df.repartition("locator").withColumnRenamed("id", "doc_id")
    timestamped_df = incoming_df.withColumn("batch_time", current_timestamp())
    state_df = timestamped_df.groupBy("digest").agg(
        expr("min(struct(batch_time, doc_id, locator)) AS head")
    )
    first_seen_df = state_df.selectExpr(
        "digest", "head.doc_id AS first_id", "head.locator AS first_locator"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{create_scratch_dir(spark)}/batch"
        batch_df.write.parquet(path)
        verified_df = _verify_digest_matches(
            spark.read.schema(batch_df.schema).parquet(path), source
        )
        append_idempotent(index_table, index_table.stage(verified_df), batch_id)

    run_stream(
        incoming_df.unionByName(first_seen_df, allowMissingColumns=True),
        index_table,
        write_batch,
        interval,
    )


def find_duplicate_groups(index_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each index row.

    In each group of identical texts, the row with the largest id is kept. Null and empty texts are
    treated as identical, and a null id is the smallest. If several rows share the largest id,
    exactly one is kept.
    """
    keyed_df = index_df.select("doc_id", "locator", "digest", _dedup_key())
    duplicate_groups_df = scratch_table(
        _aggregate_duplicates(index_df).filter("copies > 1")
    )
    return left_join(keyed_df, lookup(duplicate_groups_df, "class")).selectExpr(
        "doc_id",
        "if(copies IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "copies IS NULL OR locator = keeper.locator AS kept",
        "digest",
    )


def drop_exact_duplicates(source: str, index_df: DataFrame) -> DataFrame:
    """Return the documents at ``source`` that :func:`find_duplicate_groups` keeps.

    All columns are preserved. Files added since the digest index was last updated are excluded.
    """
    source_df = index_df.sparkSession.read.parquet(source)
    keyed_df = source_df.select(
        _build_row_locator(source_df.metadataColumn("_metadata")),
        struct("*").alias("row"),
    )
    retained_df = scratch_table(
        _aggregate_duplicates(index_df).select("keeper.locator")
    )
    return keyed_df.join(
        broadcast_if_small(retained_df), "locator", "left_semi"
    ).select("row.*")


def _dedup_key() -> Column:
    return expr("if(variant IS NULL, digest, concat(digest, X'00', variant))").alias(
        "class"
    )


def _aggregate_duplicates(index_df: DataFrame) -> DataFrame:
    """Return the retained row (``keeper``) and row count (``copies``) per dedup key (``class``)."""
    return index_df.groupBy(_dedup_key()).agg(
        F.max(struct("doc_id", "locator")).alias("keeper"), count("*").alias("copies")
    )


def _build_row_locator(metadata: Column) -> Column:
    return concat_ws("#", metadata["file_path"], metadata["row_index"]).alias("locator")


def _verify_digest_matches(batch_df: DataFrame, source: str) -> DataFrame:
    """Build index rows from a micro-batch's documents and state updates, detecting collisions."""
    first_seen_df = batch_df.filter("locator IS NULL").select(
        "digest", "first_id", "first_locator"
    )
    incoming_df = batch_df.filter("locator IS NOT NULL").select(
        "doc_id", "locator", "digest"
    )
    joined_df = scratch_table(left_join(incoming_df, lookup(first_seen_df, "digest")))

    candidates_df = joined_df.filter("locator != first_locator")
    first_locators_df = candidates_df.selectExpr(
        "first_locator AS locator", "digest"
    ).distinct()
    texts_df = _fetch_texts(
        batch_df.sparkSession,
        source,
        candidates_df.unionByName(first_locators_df, allowMissingColumns=True),
    )
    originals_df = texts_df.filter("first_locator IS NULL").selectExpr(
        "digest", "text AS original"
    )
    pairs_df = left_join(
        texts_df.filter("first_locator IS NOT NULL"), lookup(originals_df, "digest")
    )
    missing_doc_error = raise_error(
        concat(lit("The document at this locator is gone: "), "first_locator")
    )
    variant = when(col("text") != coalesce("original", missing_doc_error), col("text"))

    columns = ["doc_id", "locator", "digest", "first_id"]
    new_digests_df = joined_df.filter("locator = first_locator").select(*columns)
    verified_df = pairs_df.select(*columns, variant.alias("variant"))
    return verified_df.unionByName(new_digests_df, allowMissingColumns=True)


def _fetch_texts(spark: SparkSession, source: str, locators_df: DataFrame) -> DataFrame:
    """Add the ``text`` at each row's ``locator``, reading only the referenced files."""
    locators_df = scratch_table(locators_df)
    files = locators_df.select(substring_index("locator", "#", 1)).distinct().collect()
    source_df = spark.read.schema(_DOCUMENT_SCHEMA).parquet(source)
    pruned_df = source_df.filter(
        col("_metadata.file_path").isin([file for (file,) in files])
    )
    texts_df = pruned_df.select(
        _build_row_locator(col("_metadata")), encode_utf8().alias("text")
    )
    return scratch_table(texts_df.join(broadcast_if_small(locators_df), "locator"))
