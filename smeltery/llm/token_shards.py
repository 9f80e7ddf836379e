"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are tokenized once, concatenated into one stream, and split into fixed-length sequences.
A keyed permutation assigns each sequence a *slot* (its position in training order), and each range
of slots is written to one file of fixed-size records. A trainer reads the files sequentially and
needs only a slot number to resume.

The output folder contains ``shard-<n>.bin``, a document ``index``, and ``layout.json``. The layout
is written last, so a folder without it is incomplete.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from smeltery.llm.feistel import permute
from smeltery.llm.rows import (
    freeing_shuffles,
    release_memory,
    split_batches,
    encode_utf8,
)
from smeltery.llm.task_files import create_file, create_output_folder, open_file
from smeltery.llm.tokenizer import Tokenizer, load_ranks
from smeltery.scratch import scratch_table
from smeltery.session import get_shuffle_partitions

# Duplicate rows are distributed round-robin over this many stream sections to keep them far apart.
_LAPS = 4
_TEXT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ShardLayout:
    """Metadata required to read a folder of shards."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots(self, sequence_ids: np.ndarray) -> np.ndarray:
        """Map sequence indices in the token stream to their shuffled slots."""
        return permute(sequence_ids, self.sequences, self.key)


def write_token_shards(
    documents: DataFrame,
    path: str,
    vocabulary_path: str | None = None,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    passes: int = 2,
) -> DataFrame:
    """Write shards to a new folder on shared storage and return the document index.

    The index contains each row's ``doc_id``, ``n_tokens``, ``token_start`` in the stream, and the
    ``slot`` and ``shard`` of its first token. Every document, even an empty one, ends with an
    end-of-text token, which also pads the last sequence. Duplicate rows are preserved.

    The files depend on the rows and arguments, but not on partitioning or ``passes``, which only
    splits the token shuffle across several jobs to reduce peak disk usage.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, path)
    ranks = load_ranks(vocabulary_path)
    tokenizer = Tokenizer(ranks)
    with freeing_shuffles(spark):
        stream, total_tokens = _build_token_stream(
            documents, spark.sparkContext.broadcast(ranks), key
        )
        token_format = tokenizer.dtype.str, tokenizer.end_of_text
        layout = ShardLayout(
            total_tokens, sequence_length, sequences_per_shard, *token_format, key
        )
        for shards in batched(range(layout.shards), ceil(layout.shards / passes) or 1):
            _write_shards(stream, layout, range(shards[0], shards[-1] + 1), folder.path)

    @arrow_udf("bigint")
    def get_slot(token_offsets: pa.Array) -> pa.Array:
        return pa.array(layout.slots(token_offsets.to_numpy() // sequence_length))

    index = stream.select(
        "doc_id", "n_tokens", "token_start", get_slot("token_start").alias("slot")
    )
    index = index.withColumn("shard", expr(f"int(slot DIV {sequences_per_shard})"))
    index.write.parquet(f"{folder.path}/index")
    folder.write_json("layout.json", asdict(layout))
    return spark.read.schema(index.schema).parquet(f"{folder.path}/index")


def read_layout(path: str) -> ShardLayout:
    """Read the layout of a fully written shard folder."""
    with open_file(f"{path}/layout.json") as file:
        return ShardLayout(**json.load(file))


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences in slot order from ``first_slot``. No SparkSession is required."""
    layout = read_layout(path)
    first_shard, slot_in_shard = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.shards):
        with open_file(_shard_path(path, shard)) as file:
            file.seek(slot_in_shard * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype, layout.sequence_length)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08}.bin"


def _build_token_stream(
    documents: DataFrame, ranks: Broadcast, key: int
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` and ``token_start`` offset, and the total token count.

    Documents are ordered and range-partitioned by hash. Each task computes its own local offsets,
    so global offsets only require a prefix sum over the per-range totals.
    """
    runs = get_shuffle_partitions(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("bigint"), encode_utf8().alias("text"))
    hashed = texts.withColumn("draw", shiftrightunsigned(xxhash64("*", lit(key)), 1))
    bucketed = hashed.withColumn(
        "run", expr(f"int(shiftright(shiftright(draw, 31) * {runs}, 32))")
    )
    sorted_docs = bucketed.repartitionById(runs, "run").sortWithinPartitions(
        "draw", "doc_id"
    )
    schema = (
        "doc_id bigint, stretch bigint, start bigint, n_tokens bigint, tokens binary"
    )
    tokenized = scratch_table(
        sorted_docs.mapInArrow(partial(_tokenize, ranks, runs), schema), "zstd"
    )

    segment_totals = dict(tokenized.groupBy("stretch").agg(F.sum("n_tokens")).collect())
    starts = list(
        accumulate((segment_totals.get(n, 0) for n in range(_LAPS * runs)), initial=0)
    )
    token_start = (
        f"array({', '.join(f'{start}L' for start in starts)})[stretch] + start"
    )
    return tokenized.withColumn("token_start", expr(token_start)), starts[-1]


def _tokenize(
    ranks: Broadcast, runs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    tokenizer = Tokenizer(ranks.value)
    segment_offsets = Counter()
    prev_key = None
    duplicate_idx = 0
    for batch in split_batches(batches, _TEXT_BATCH_SIZE):
        doc_ids, texts, hashes, partition_ids = (
            column.to_pylist() for column in batch.columns
        )
        results = []
        for doc_id, tokens, row_hash, partition_id in zip(
            doc_ids, tokenizer.encode(texts), hashes, partition_ids
        ):
            duplicate_idx = duplicate_idx + 1 if (row_hash, doc_id) == prev_key else 0
            prev_key = (row_hash, doc_id)
            segment_id = duplicate_idx % _LAPS * runs + partition_id
            n_tokens = len(tokens) // tokenizer.dtype.itemsize
            results.append((segment_id, segment_offsets[segment_id], n_tokens, tokens))
            segment_offsets[segment_id] += n_tokens
        columns = [batch["doc_id"], *map(pa.array, zip(*results))]
        yield pa.record_batch(
            columns, ["doc_id", "stretch", "start", "n_tokens", "tokens"]
        )
        release_memory()


def _write_shards(
    stream: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> None:
    chunks = stream.select("token_start", "n_tokens", "tokens").mapInArrow(
        partial(_split_at_sequence_boundaries, layout, shards),
        "shard bigint, offset bigint, tokens binary",
    )
    partitioned = chunks.repartitionById(
        len(shards), expr(f"int(shard - {shards.start})")
    )
    sorted_chunks = partitioned.sortWithinPartitions("shard", "offset")
    file_sizes = sorted_chunks.mapInArrow(partial(_write_files, folder), "size bigint")
    [(bytes_written,)] = file_sizes.agg(F.sum("size")).collect()
    start_slot, end_slot = (
        n * layout.sequences_per_shard for n in (shards.start, shards.stop)
    )
    if bytes_written != (min(end_slot, layout.sequences) - start_slot) * layout.stride:
        raise OSError(
            f"Shards {shards.start} to {shards.stop - 1} in {folder} are incomplete"
        )


def _split_at_sequence_boundaries(
    layout: ShardLayout, shards: range, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Split documents at sequence boundaries and yield chunks in ``shards`` with byte offsets."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    padding = np.full(
        -layout.tokens % seq_len, layout.end_of_text, layout.dtype
    ).tobytes()
    for batch in batches:
        start = batch["token_start"].to_numpy()
        end = start + batch["n_tokens"].to_numpy()
        chunk_counts = (end - 1) // seq_len - start // seq_len + 1
        row_ids = np.arange(len(batch)).repeat(chunk_counts)
        sequence_ids = (start // seq_len - chunk_counts.cumsum() + chunk_counts)[
            row_ids
        ] + np.arange(len(row_ids))
        shard, slot_in_shard = np.divmod(
            layout.slots(sequence_ids), layout.sequences_per_shard
        )
        chunk_starts = np.maximum(start[row_ids], sequence_ids * seq_len)
        chunk_ends = np.minimum(end[row_ids], (sequence_ids + 1) * seq_len)

        in_range = (shards.start <= shard) & (shard < shards.stop)
        doc_tokens, chunks = batch["tokens"], []
        for row_id, chunk_start, chunk_end in np.stack(
            [row_ids, chunk_starts, chunk_ends], axis=1
        )[in_range].tolist():
            tokens = doc_tokens[row_id].as_buffer()
            chunk = tokens.slice(
                (chunk_start - start[row_id]) * itemsize,
                (chunk_end - chunk_start) * itemsize,
            )
            chunks.append(
                chunk.to_pybytes() + (padding if chunk_end == layout.tokens else b"")
            )
        offset = slot_in_shard * layout.stride + chunk_starts % seq_len * itemsize
        columns = [shard[in_range], offset[in_range], pa.array(chunks, pa.binary())]
        yield pa.record_batch(columns, ["shard", "offset", "tokens"])


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        pair for b in batches for pair in zip(b["shard"].to_pylist(), b["tokens"])
    )
    for shard, shard_chunks in groupby(chunks, key=lambda pair: pair[0]):
        with create_file(_shard_path(folder, shard)) as file:
            size = sum(file.write(tokens.as_buffer()) for _, tokens in shard_chunks)
        yield pa.record_batch({"size": [size]})
