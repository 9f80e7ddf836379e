"""Exact substring deduplication using distributed prefix doubling.

A full suffix array would shuffle about 100 times the corpus size, so a sparse one is used instead:

1. Select *anchors* with minimizers (Roberts et al., 2004), so identical substrings get identical
   anchors. An anchor's *symbol*, a substring of about half the minimum repeat length, determines
   the position of the next anchor.
2. Rank the suffixes at the anchors by their first symbol. Then sort and re-rank pairs of ranks
   1, 2, 4, ... anchors apart, until each suffix is unique or matches another for the full repeat
   length (Manber and Myers, 1993; with discarding, Dementiev et al., 2008).
3. This confirms each repeat up to its outermost anchors. To get byte-exact boundaries, compare the
   unresolved positions at either end with the positions preceding other anchors of the same rank.
   Each position is compared only at its assigned anchor, even if other anchors are nearby.

Symbols and substrings are compared by 64-bit hash. Sorts are partitioned by range and position, and
comparisons are pre-aggregated, so a passage that occurs in most documents does not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    expr,
    flatten,
    lead,
    lit,
    struct,
    xxhash64,
)

from smeltery.llm.ranking import rank_ties
from smeltery.llm.rows import (
    Materializer,
    freeing_shuffles,
    make_document_udf,
    iter_rows,
    split_batches,
    temporary_tables,
    encode_utf8,
    remove_spans,
)
from smeltery.operators.batches import rebatch_by_group
from smeltery.operators.joins import left_join, lookup
from smeltery.scratch import scratch_table

# Target anchors per bucket. Larger ranks have their substrings hash-bucketed to limit skew.
HOT_RANK_THRESHOLD = 2**14

_POSITION_BATCH_SIZE = 2**18
_DOCUMENT_BATCH_SIZE = 128
_GROUP_BATCH_SIZE = 256
_SEGMENT_CACHE_SIZE = 2**18
# Sentinel rank for rows that represent a confirmed span rather than an anchor.
_CONFIRMED_MARKER = -1


@dataclass(frozen=True)
class _MinimizerConfig:
    """Minimizer sizes. A position's anchor is the smallest ``gram`` among the next ``window``.

    The sizes guarantee that a substring of ``length`` bytes contains its anchor's entire symbol.
    """

    length: int

    @property
    def gram(self) -> int:
        return min(8, self.length // 2)

    @property
    def window(self) -> int:
        return (self.length + 1 - self.gram) // 2

    @property
    def symbol(self) -> int:
        return self.window + self.gram


def remove_repeats(
    documents: DataFrame, length: int = 200, crowd: int = HOT_RANK_THRESHOLD
) -> DataFrame:
    """Remove repeated substrings of at least ``length`` bytes.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``length``-byte substring that also occurs elsewhere, in
    the same document or another. All occurrences are removed. Spans are maximal and sorted, have a
    ``start`` and an exclusive ``end``, and may split a multi-byte character. Substrings never cross
    document boundaries, so shorter texts are unchanged. Duplicate rows count as repeats.
    """
    if length < 2:
        raise ValueError("A repeat must be at least 2 bytes long")
    sampling = _MinimizerConfig(length)
    keyed = documents.select(
        "doc_id", _document_key(documents), encode_utf8().alias("text")
    )
    texts = keyed.drop("doc_id")
    with freeing_shuffles(documents.sparkSession):
        candidates = _find_repeat_candidates(texts, sampling)
        ranges = scratch_table(
            _find_unresolved_ranges(
                candidates.filter(f"rank != {_CONFIRMED_MARKER}"), crowd
            )
        )
        confirmed = candidates.filter(f"rank = {_CONFIRMED_MARKER}").selectExpr(
            "doc", "first", "last", "1 AS sign"
        )
        marks = confirmed.unionByName(
            _unmatched(texts.join(ranges.hint("merge"), "doc"), length)
        )
        marks = marks.groupBy("doc").agg(
            expr("collect_list(array(first, last, sign)) AS marks")
        )
        marks = scratch_table(marks)

    # An unresolved position starts a repeat unless it has been marked as unmatched.
    joined = keyed.join(ranges.hint("merge"), "doc", "left")
    joined = joined.join(marks.hint("merge"), "doc", "left")
    unresolved_marks = expr(
        "transform(ranges, range -> array(range.first, range.last, 1))"
    )
    all_marks = flatten(flatten(array_compact(array(unresolved_marks, "marks"))))
    remove_spans_udf = make_document_udf(
        partial(_remove_repeated_spans, length),
        "struct<spans: array<struct<start: int, end: int>>, kept: binary>",
    )
    text_if_marked = expr("if(ranges IS NULL AND marks IS NULL, NULL, text)")
    return joined.withColumn(
        "cut", remove_spans_udf(text_if_marked, all_marks)
    ).selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "coalesce(cut.spans, array()) AS spans",
        "coalesce(cut.kept, text) AS kept",
    )


def _document_key(documents: DataFrame) -> Column:
    """Return ``doc_id`` if it is unique and non-null, otherwise a hash of the id and text."""
    ids_are_unique = (
        documents.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .count()
        == 0
    )
    return (
        col("doc_id").cast("bigint")
        if ids_are_unique
        else xxhash64("doc_id", encode_utf8())
    ).alias("doc")


def _find_repeat_candidates(texts: DataFrame, sampling: _MinimizerConfig) -> DataFrame:
    """Rank anchors, run prefix doubling, and return confirmed and candidate position ranges."""
    with temporary_tables(texts.sparkSession) as materialize:
        anchors = texts.mapInArrow(
            partial(_iter_anchor_batches, sampling),
            "doc bigint, symbol bigint, pos int, next int, owned bigint",
        )
        shared_anchors = rank_ties(
            materialize(anchors), ["symbol"], ["doc", "pos"], materialize
        )
        spans = _run_prefix_doubling(
            shared_anchors.drop("owned"), sampling, materialize
        )
        matches = (
            shared_anchors.withColumnRenamed("next", "end")
            .unionByName(spans)
            .repartition("doc")
        )
        candidates = matches.sortWithinPartitions("doc").mapInArrow(
            lambda batches: (
                _to_position_ranges(batch, sampling)
                for batch in rebatch_by_group(batches, "doc")
            ),
            "doc bigint, rank bigint, pos int, first int, last int, low int, high int",
        )
        return scratch_table(candidates)


def _run_prefix_doubling(
    shared_anchors: DataFrame, sampling: _MinimizerConfig, materialize: Materializer
) -> DataFrame:
    """Return spans (``pos`` to ``end``) where suffixes match for at least the repeat length."""
    suffixes = shared_anchors.withColumn("end", col("pos") + sampling.symbol)
    meets_min_length = col("end") - col("pos") >= sampling.length
    doc_window = Window.partitionBy("doc").orderBy("pos")
    confirmed = [suffixes.filter(lit(sampling.symbol >= sampling.length))]
    offset = 1
    while not suffixes.filter(~meets_min_length).isEmpty():
        next_suffix = lead(struct("pos", "next", "end", "rank"), offset).over(
            doc_window
        )
        # Discard a suffix if its second half has already been discarded.
        pairs = (
            suffixes.withColumn("ahead", next_suffix)
            .filter(~meets_min_length & (col("ahead.pos") == col("next")))
            .selectExpr(
                "doc", "pos", "ahead.next", "ahead.end", "rank AS a", "ahead.rank AS b"
            )
        )
        suffixes = rank_ties(pairs, ["a", "b"], ["doc", "pos"], materialize)
        confirmed.append(suffixes.filter(meets_min_length))
        offset *= 2
    spans = reduce(DataFrame.unionByName, confirmed)
    return spans.selectExpr(
        "doc", "pos", "end", f"{_CONFIRMED_MARKER}L AS rank", "0L AS owned"
    )


def _to_position_ranges(
    matches: pa.RecordBatch, sampling: _MinimizerConfig
) -> pa.RecordBatch:
    """Convert confirmed spans and shared anchors to position ranges (``first`` to ``last``).

    For merged spans, every position in the range starts a repeat. For an anchor, the positions are
    candidates, and those at offsets ``low`` to ``high`` from the anchor are not yet confirmed.
    """
    # Put the document index in the high 32 bits to vectorize across all documents in the batch.
    docs, doc_idx = np.unique(matches["doc"].to_numpy(), return_inverse=True)
    pos, end = ((doc_idx << 32) + matches[name].to_numpy() for name in ("pos", "end"))
    order = pos.argsort()
    pos, end, rank = pos[order], end[order], matches["rank"].to_numpy()[order]

    is_span = rank == _CONFIRMED_MARKER
    starts = pos[is_span]
    max_end = np.maximum.accumulate(end[is_span])
    is_run_start = starts > np.append(-1, max_end)[:-1]
    run_first = starts[is_run_start]
    run_last = max_end[np.roll(is_run_start, -1)] - sampling.length

    # A substring that contains a unique symbol is itself unique.
    pos, next_pos, rank = pos[~is_span], end[~is_span], rank[~is_span]
    unique_pos = next_pos[pos.take(pos.searchsorted(next_pos), mode="clip") != next_pos]
    limit = (
        unique_pos[unique_pos.searchsorted(pos)] + sampling.symbol - sampling.length - 1
    )
    first_offset, last_offset = np.divmod(
        matches["owned"].to_numpy()[order][~is_span], sampling.window
    )
    first = pos - first_offset
    last = np.minimum(pos - last_offset, limit)

    run_idx = run_first.searchsorted(pos, "right")
    first_confirmed = np.append(0, run_first)[run_idx]
    last_confirmed = np.append(-1, run_last)[run_idx]
    low = (
        np.where(first_confirmed <= first, np.maximum(first, last_confirmed + 1), first)
        - pos
    )
    high = (
        np.where(last <= last_confirmed, np.minimum(last, first_confirmed - 1), last)
        - pos
    )

    runs = np.broadcast_arrays(_CONFIRMED_MARKER, run_first, run_first, run_last, 0, 0)
    anchors = np.stack([rank, pos, first, last, low, high])[:, first <= last]
    rank, pos, *range_columns = np.hstack([runs, anchors])
    columns = [
        docs[pos >> 32],
        rank,
        *(column.astype(np.int32) for column in (pos, *range_columns)),
    ]
    return pa.record_batch(
        columns, ["doc", "rank", "pos", "first", "last", "low", "high"]
    )


def _find_unresolved_ranges(anchors: DataFrame, crowd: int) -> DataFrame:
    """Return each document's ``ranges`` of unconfirmed positions and their potential matches.

    Identical substrings start at the same offset before anchors of the same rank.
    """
    rank_bounds = anchors.groupBy("rank").agg(
        expr("min(low) FILTER (WHERE low <= high) AS low"),
        expr("max(high) FILTER (WHERE low <= high) AS high"),
        ceil(F.count("*") / crowd).alias("pieces"),
    )
    rank_bounds = lookup(scratch_table(rank_bounds.filter("low IS NOT NULL")), "rank")
    return (
        left_join(anchors.drop("low", "high"), rank_bounds)
        .filter("first <= pos + high AND pos + low <= last")
        .withColumn("first", expr("greatest(first, pos + low)"))
        .withColumn("last", expr("least(last, pos + high)"))
        .repartition("doc")
        .groupBy("doc")
        .agg(expr("collect_set((rank, pos, first, last, pieces)) AS ranges"))
    )


def _unmatched(texts_with_ranges: DataFrame, length: int) -> DataFrame:
    """Return runs of unresolved positions whose substring is unique within its anchor's rank."""
    segments = texts_with_ranges.mapInArrow(
        partial(_iter_segment_batches, length),
        "group bigint, offset bigint, segment binary, steps binary, doc bigint, first bigint",
    )
    distinct_segments = segments.groupBy("group", "offset", "segment", "steps").agg(
        F.count("*").alias("copies"),
        F.min("doc").alias("doc"),
        F.min("first").alias("first"),
    )
    members = expr(
        "collect_list((offset, segment, steps, copies, doc, first)) AS members"
    )
    groups = (
        distinct_segments.groupBy("group")
        .agg(members)
        .filter("array_contains(members.copies, 1)")
    )
    runs = groups.mapInArrow(
        partial(_find_unique_runs, length), "doc bigint, first bigint, last bigint"
    )
    return runs.selectExpr("doc", "int(first)", "int(last)", "-1 AS sign")


def _find_minimizers(text: bytes, start: int, sampling: _MinimizerConfig) -> np.ndarray:
    """Return anchors for a batch of positions: the leftmost minimum-hash n-gram in each window."""
    count = min(
        _POSITION_BATCH_SIZE + sampling.window - 1,
        len(text) - sampling.gram + 1 - start,
    )
    ngrams = np.ndarray(
        count, "<u8", text[start : start + count + 7] + bytes(7), strides=(1,)
    )
    hashes = ((ngrams << 64 - 8 * sampling.gram) + 1) * np.uint64(0x9E3779B97F4A7C15)
    minima = hashes >> 32 << 32 | np.arange(start, start + count, dtype=np.uint64)
    width = 1
    while width < sampling.window:
        step = min(width, sampling.window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.int32)


def _extract_anchors(
    doc: int, text: bytes, sampling: _MinimizerConfig
) -> tuple[np.ndarray, ...]:
    """Extract the anchors whose symbols fit within the text.

    The columns are the document key, symbol hash, position, next anchor position, and the packed
    offsets from the anchor back to the first and last positions assigned to it.
    """
    symbol_size = sampling.symbol
    digest = xxhash.xxh3_64_digest
    starts = range(0, len(text) - symbol_size + 2, _POSITION_BATCH_SIZE)
    minimizers = np.concatenate(
        [_find_minimizers(text, start, sampling) for start in starts]
    )
    run_starts = np.concatenate([[True], minimizers[1:] != minimizers[:-1]]).nonzero()[
        0
    ]
    anchors = minimizers[run_starts]
    pos = anchors[anchors <= len(text) - symbol_size]
    symbols = np.frombuffer(
        b"".join([digest(text[p : p + symbol_size]) for p in pos.tolist()]), np.int64
    )
    next_slice = slice(1, len(pos) + 1)
    packed_offsets = (pos - run_starts[: len(pos)]) * sampling.window + (
        pos + 1 - run_starts[next_slice]
    )
    return np.full(len(pos), doc), symbols, pos, anchors[next_slice], packed_offsets


def _iter_anchor_batches(
    sampling: _MinimizerConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    names = ["doc", "symbol", "pos", "next", "owned"]
    eligible_rows = (
        row for row in iter_rows(batches) if len(row["text"]) >= sampling.length
    )
    for rows in batched(eligible_rows, _DOCUMENT_BATCH_SIZE):
        columns = zip(*(_extract_anchors(**row, sampling=sampling) for row in rows))
        yield pa.record_batch(list(map(np.concatenate, columns)), names)


def _hash_substrings(segment: bytes, length: int) -> bytes:
    """Return the concatenated 8-byte hashes of all ``length``-byte substrings in a segment."""
    digest = xxhash.xxh3_64_digest
    starts = range(len(segment) - length + 1)
    return b"".join([digest(segment[start : start + length]) for start in starts])


def _iter_segments(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the bytes of each unresolved range, keyed by rank.

    Two copies are enough to detect a duplicate, so further copies can be skipped.

    If a rank is split into buckets, each bucket gets its substring hashes instead of the bytes,
    along with their offsets (``steps``) from the first position. Ties leave gaps in the ranking, so
    ``rank + bucket`` does not collide with another group.
    """
    segment_counts: dict[tuple, int] = {}
    for batch in split_batches(batches, _DOCUMENT_BATCH_SIZE):
        if len(segment_counts) > _SEGMENT_CACHE_SIZE:
            segment_counts.clear()
        docs = batch["doc"].to_pylist()
        texts = batch["text"].to_pylist()
        ranges = batch["ranges"]
        columns = [ranges.value_parent_indices(), *ranges.flatten().flatten()]
        column_values = (
            column.to_numpy(zero_copy_only=False).tolist() for column in columns
        )
        for row_idx, rank, pos, first, last, num_buckets in zip(*column_values):
            key = _, offset, segment = (
                rank,
                pos - first,
                texts[row_idx][first : last + length],
            )
            segment_counts[key] = copies = segment_counts.get(key, 0) + 1
            if len(segment) < length or copies > 2:
                continue
            if num_buckets == 1:
                yield rank, offset, segment, b"", docs[row_idx], first
                continue
            hashes = np.frombuffer(_hash_substrings(segment, length), np.int64)
            for bucket in set((bucket_ids := hashes % num_buckets).tolist()):
                steps = np.flatnonzero(bucket_ids == bucket).astype(np.int32)
                bucket_hashes = hashes[steps].tobytes()
                yield rank + bucket, offset, bucket_hashes, steps.tobytes(), docs[
                    row_idx
                ], first


def _iter_segment_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = ["group", "offset", "segment", "steps", "doc", "first"]
    for rows in batched(_iter_segments(length, batches), 2**13):
        yield pa.record_batch(dict(zip(names, zip(*rows))))


def _find_unique_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    all_steps = np.arange(length, dtype=np.int32).tobytes()

    def unpack_segment(segment: bytes, steps: bytes) -> tuple[bytes, bytes]:
        hashes = segment if steps else _hash_substrings(segment, length)
        return hashes, steps or all_steps[: len(hashes) // 2]

    for groups in split_batches(batches, _GROUP_BATCH_SIZE):
        members = groups["members"].flatten().flatten()
        offset, *packed, copies, doc, first = (
            c.to_numpy(zero_copy_only=False) for c in members
        )
        hashes, steps = zip(*map(unpack_segment, *packed))
        member_idx = np.arange(len(hashes)).repeat(
            [len(member_hashes) // 8 for member_hashes in hashes]
        )
        step = np.frombuffer(b"".join(steps), np.int32)

        # Substrings match only within the same group and at the same offset from their anchors.
        group_offset = (
            groups["members"].value_parent_indices().to_numpy() << 32
        ) + offset
        match_keys = np.frombuffer(b"".join(hashes), np.int64) ^ (
            group_offset[member_idx] - step
        )
        key_ids = pa.array(match_keys).dictionary_encode().indices.to_numpy()
        is_unique = np.bincount(key_ids, copies[member_idx])[key_ids] == 1
        member_idx = member_idx[is_unique]
        pos = first[member_idx] + step[is_unique]
        is_run_start = np.diff((member_idx << 32) + pos, prepend=-2) != 1
        columns = [
            doc[member_idx[is_run_start]],
            pos[is_run_start],
            pos[np.roll(is_run_start, -1)],
        ]
        yield pa.record_batch(columns, ["doc", "first", "last"])


def _remove_repeated_spans(
    length: int, text: bytes | None, marks: list[int]
) -> tuple | None:
    """Return the removed spans and remaining text, given flattened (first, last, sign) ranges."""
    if text is None:
        return None
    first, last, sign = np.reshape(marks, (-1, 3)).T
    bounds = np.minimum(np.append(first, last + 1), len(text) - length + 1)
    order = bounds.argsort()
    bounds = bounds[order]
    coverage = np.append(sign, -sign)[order].cumsum()
    spans: list[tuple[int, int]] = []
    for i in np.flatnonzero((coverage[:-1] > 0) & (bounds[:-1] < bounds[1:])).tolist():
        start = int(bounds[i])
        end = int(bounds[i + 1]) + length - 1
        spans.append(
            (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
        )
    return spans, remove_spans(text, spans)
