"""Near-duplicate detection with SimHash (Charikar, 2002), exact for a given Hamming distance.

Fingerprints are deduplicated first. When the bits are split into ``radius + 1`` bands, any two
fingerprints within the radius agree on at least one band, so each band serves as a bucket key.
Oversized buckets are split recursively on their remaining bits. This misses no matching pair and
scales to both large corpora and large near-duplicate clusters. Fingerprints within a bucket are
then compared using bit slicing, and each task emits only a spanning forest of the matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, expr

from smeltery.llm.bit_planes import find_hamming_pairs
from smeltery.llm.rows import make_document_udf, row_key, rows_by_key, encode_utf8
from smeltery.operators.components import connected_components
from smeltery.operators.joins import left_join, lookup, membership
from smeltery.scratch import scratch_table

MAX_BUCKET_SIZE = 8192
_HASH_SEED = 42
_EDGES_PER_TASK = 1_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    for batch in batched(hashes, 2**13):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int16) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum ID in the connected component. Texts with no words are matched like any other, and
    duplicate rows are preserved. A row with a null ID connects its neighbors but never supplies
    the component ID.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = _select_representatives(fingerprints, radius, bucket_limit)
    components = representatives.selectExpr(
        "fingerprint", "leader.doc_id AS component_id"
    )
    doc_fingerprints = fingerprints.select("row_key.doc_id", "fingerprint")
    return left_join(doc_fingerprints, lookup(scratch_table(components), "fingerprint"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, choosing the minimum ID."""
    members = _assign_components(
        _compute_fingerprints(documents, shingle_words), radius, bucket_limit
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("row_key"))
    return (
        rows_by_key(documents)
        .join(representatives.hint("merge"), "row_key")
        .select("row.*")
    )


def cluster_fingerprints(
    distinct_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Cluster ``fingerprint`` values, returning each matched ``node`` and its component ``root``."""
    if not 0 <= radius < 64:
        raise ValueError("The radius must be between 0 and 63 bits")
    buckets = _assign_bounded_buckets(distinct_df, radius, bucket_limit)
    members = buckets.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    candidates = members.filter("size(members) > 1").select("members")
    forests = candidates.mapInArrow(
        partial(_find_spanning_edges, radius), "a bigint, b bigint"
    )
    edges = scratch_table(forests)
    # Larger partitions let each task compress more paths locally before the distributed passes.
    return connected_components(edges.coalesce(edges.count() // _EDGES_PER_TASK + 1))


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_udf = make_document_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    return scratch_table(
        documents.select(
            row_key(documents), fingerprint_udf(encode_utf8()).alias("fingerprint")
        )
    )


def _assign_components(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``first`` row key and its component ``root``."""
    distinct_df = scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min("row_key").alias("first"))
    )
    roots = cluster_fingerprints(distinct_df, radius, bucket_limit).hint("merge")
    joined_df = distinct_df.join(roots, expr("fingerprint = node"), "left")
    return joined_df.selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) AS root"
    )


def _select_representatives(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's minimum row key, as ``leader``."""
    members = scratch_table(_assign_components(fingerprints, radius, bucket_limit))
    representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
    return left_join(members, lookup(scratch_table(representatives), "root"))


def _refine_masks_sql(mask: int, radius: int) -> str:
    """Build a SQL array of ``mask`` extended by each of ``radius + 1`` bands of its unset bits."""
    unset_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    refined_masks = (
        mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)
    )
    return f"array({', '.join(f'{mask}L' for mask in refined_masks)})"


def _assign_bounded_buckets(
    distinct_df: DataFrame, radius: int, limit: int
) -> DataFrame:
    """Bucket fingerprints, at most ``limit`` per bucket, so any pair within ``radius`` shares one."""
    pending_df, masks, completed_dfs = (
        distinct_df.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        map_entries_sql = ", ".join(
            f"{mask}L, {_refine_masks_sql(mask, radius)}" for mask in masks
        )
        pending_df = pending_df.selectExpr(
            "fingerprint", f"explode(map({map_entries_sql})[mask]) AS mask"
        )
        pending_df = pending_df.withColumn(
            "bucket", expr("xxhash64(mask, fingerprint & mask)")
        )
        bucket_sizes = pending_df.groupBy("bucket", "mask").count()
        oversized_df = scratch_table(
            bucket_sizes.filter(f"count > {limit} AND bit_count(~mask) > {radius}")
        )
        [(masks,)] = oversized_df.agg(collect_set("mask")).collect()
        if masks:
            oversized_lookup = membership(
                oversized_df.select("bucket"), "bucket", "crowded"
            )
            flagged_df = scratch_table(left_join(pending_df, oversized_lookup))
            completed_dfs.append(flagged_df.filter("crowded IS NULL").drop("crowded"))
            pending_df = flagged_df.filter("crowded")
    return reduce(DataFrame.unionByName, completed_dfs, pending_df)


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's spanning forest as edges from fingerprints to their union-find parents."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        parent = np.arange(len(members))
        for pairs in find_hamming_pairs(
            members.view(np.uint64), sizes.cumsum().repeat(sizes), radius
        ):
            _union_pairs(parent, pairs)
        has_parent = members != members[parent]
        yield pa.record_batch(
            {"a": members[has_parent], "b": members[parent[has_parent]]}
        )


def _union_pairs(parent: np.ndarray, pairs: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, keeping parent indices below their children's."""
    while pairs.size:
        while ((ancestors := parent[parent[pairs]]) != parent[pairs]).any():
            parent[pairs] = ancestors
        pairs = ancestors[:, ancestors[0] != ancestors[1]]
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
