"""Stratified sharding that preserves the corpus's source distribution in every shard.

Each source's rows are shuffled and assigned evenly spaced fractions between 0 and 1. Sorting by
that fraction interleaves the sources proportionally, so any contiguous range (including a shard or
part of one) matches each source's share to within a few rows. Both sorts are range-partitioned, so
there is no limit on the size of a source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, xxhash64

from smeltery.llm.rows import row_key, rows_by_key, source_key
from smeltery.operators.joins import left_join, lookup
from smeltery.operators.ordering import add_surrogate_key
from smeltery.scratch import scratch_table


def assign_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, carry: Sequence[Column] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``carry`` columns, ``shard`` and ``slot`` within that shard.

    Shards and slots are numbered consecutively from 0, and shard sizes differ by at most one row.
    The assignment depends only on IDs, sources and the seed. Null is treated as its own source.
    Rows with duplicate or null IDs each get their own slot, and identical texts aren't co-located.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    shuffle_key = xxhash64("doc_id", lit(seed)).alias("draw")
    payload = struct("doc_id", *carry).alias("carried")
    keyed_df = scratch_table(documents.select(source_key(), shuffle_key, payload))
    total_rows = max(keyed_df.count(), 1)

    shuffled_df = add_surrogate_key(
        keyed_df, ["source_key", "draw", "carried"], "number"
    )
    source_stats = shuffled_df.groupBy("source_key").agg(
        F.min("number").alias("first"), count("*").alias("source_rows")
    )
    fractions = left_join(
        shuffled_df, lookup(scratch_table(source_stats), "source_key")
    ).selectExpr(
        "(number - first + 0.5D) / source_rows AS fraction",
        "draw",
        "source_key",
        "carried",
    )
    interleaved_df = add_surrogate_key(
        fractions, ["fraction", "draw", "source_key"], "place", start=0
    )
    return interleaved_df.selectExpr(
        "carried.*",
        f"int(place * {num_shards} DIV {total_rows}) AS shard",
        f"place * {num_shards} % {total_rows} DIV {num_shards} AS slot",
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, seed: int = 0
) -> None:
    """Write the documents to a new directory, with one ``part-<shard>-*`` Parquet file per shard.

    Each file has the columns of ``documents`` and is sorted by slot.
    """
    assignments = assign_shards(documents, num_shards, seed, carry=[row_key(documents)])
    assigned_df = rows_by_key(documents).join(assignments.hint("merge"), "row_key")
    sorted_df = assigned_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "slot"
    )
    sorted_df.select("row.*").write.parquet(path)
