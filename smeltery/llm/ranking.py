"""Rank rows by integer keys in a single distributed sort, keeping only tied rows."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.types import StructField, StructType

from smeltery.llm.rows import Materializer
from smeltery.scratch import scratch_table


def rank_ties(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    materialize: Materializer = scratch_table,
) -> DataFrame:
    """Return rows whose non-null ``keys`` are duplicated, replacing the keys with ``rank``.

    Equal keys share a rank, and ranks increase with the keys. ``salt_cols`` spreads skewed keys
    across partitions. Each range partition is ranked independently, then its first and last rows
    are used to reconcile ties that cross partition boundaries.
    """
    sorted_df = df.repartitionByRange(*keys, *salt_cols).sortWithinPartitions(*keys)
    schema = StructType([StructField(c.name, c.dataType) for c in df.schema]).add(
        "rank", "long"
    )
    ranked_df = materialize(
        sorted_df.mapInArrow(partial(_rank_partition, keys), schema)
    )
    is_boundary = isnotnull(keys[0])

    singleton_ranks, rank_mapping = [], {}
    boundary_rows = sorted(
        ranked_df.filter(is_boundary).select(*keys, "rank").collect()
    )
    for _, group in groupby(boundary_rows, key=lambda row: row[:-1]):
        min_rank, *other_ranks = (row.rank for row in group)
        rank_mapping |= {rank: min_rank for rank in other_ranks if rank != min_rank}
        singleton_ranks += [] if other_ranks else [min_rank]

    rank_sql = "rank"
    if rank_mapping:
        mapping_sql = f"map_from_arrays(array({_format_long_literals(rank_mapping)}), array({_format_long_literals(rank_mapping.values())}))"
        rank_sql = f"if(rank IN ({_format_long_literals(rank_mapping)}), {mapping_sql}[rank], rank)"
    tied_df = ranked_df.filter(~(is_boundary & col("rank").isin(singleton_ranks)))
    return tied_df.withColumn("rank", expr(rank_sql)).drop(*keys)


def _format_long_literals(numbers: Iterable[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)


def _rank_partition(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank sorted rows by the first row number of their key group, dropping single-row groups.

    The first and last groups are always kept, since they may continue in another partition. At most
    two rows of each retain non-null keys, which is enough to mark the partition boundary and to
    distinguish a single row from a tie.
    """
    first_rank = offset = TaskContext.get().partitionId() << 33
    buffered: dict[str, np.ndarray] = {}
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        columns["rank"], offset = np.arange(offset, offset + len(batch)), offset + len(
            batch
        )
        columns |= {
            "border": columns["rank"] <= first_rank + 1,
            "tied": np.zeros(len(batch), bool),
        }
        if buffered:
            columns = {
                name: np.concatenate([buffered[name], columns[name]])
                for name in columns
            }

        equals_prev = np.logical_and.reduce(
            [columns[key][1:] == columns[key][:-1] for key in keys]
        )
        columns["rank"] = np.maximum.accumulate(
            np.where(np.append(False, equals_prev), 0, columns["rank"])
        )
        columns["tied"] |= np.append(False, equals_prev) | np.append(equals_prev, False)
        columns["border"] &= columns["rank"] == first_rank
        buffered = {name: column[-2:] for name, column in columns.items()}
        yield _filter_tied_or_boundary_rows(
            keys, **{name: column[:-2] for name, column in columns.items()}
        )
    if buffered:
        buffered["border"] |= buffered["rank"] == buffered["rank"][-1]
        yield _filter_tied_or_boundary_rows(keys, **buffered)


def _filter_tied_or_boundary_rows(
    keys: Sequence[str], tied: np.ndarray, border: np.ndarray, **columns
) -> pa.RecordBatch:
    keep_mask = tied | border
    null_masks = dict.fromkeys(keys, ~border[keep_mask])
    return pa.record_batch(
        {n: pa.array(c[keep_mask], mask=null_masks.get(n)) for n, c in columns.items()}
    )
