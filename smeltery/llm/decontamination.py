"""Find and remove benchmark passages in training documents.

Benchmark items are indexed in a suffix automaton, and each document's words are streamed through it
once, without a shuffle. A benchmark too large for one automaton is hash-partitioned into blocks,
with the same result: each block takes one pass that materializes only its matches, and a single
join attaches them to the documents. The automata are built in parallel and written to shared
storage for the scan tasks to load.

A word is a run of ASCII letters, digits and non-ASCII characters; A to Z are lower-cased.
"""

import pickle
import re
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.rows import make_document_udf, encode_utf8, replace_text, remove_spans
from smeltery.llm.suffix_automaton import SuffixAutomaton, build, find_occurrences
from smeltery.llm.task_files import create_file, create_output_folder, open_file
from smeltery.operators.joins import left_join, lookup
from smeltery.operators.shape import union_all
from smeltery.scratch import create_scratch_dir, scratch_table

# Bytes of benchmark text per automaton. An automaton uses about 200 times this in task memory.
BLOCK_BYTES = 2**20

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 32 for byte in range(256)
).lower()
_MATCH_SCHEMA = (
    "struct<n_words: bigint, spans: array<array<int>>, item_ids: array<string>>"
)
_MATCH_COLUMNS = ("spans", "item_ids")


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match size: either ``words`` words or the fraction ``coverage`` of an item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_word_count: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return max(1, min(self.words, ceil(self.coverage * item_word_count)))


@dataclass
class _LazyAutomaton:
    """A pickled automaton that a task loads on first use. Empty if ``path`` is None."""

    path: str | None = None

    @cached_property
    def value(self) -> SuffixAutomaton:
        if self.path is None:
            return build([])
        with open_file(self.path) as file:
            return SuffixAutomaton(*pickle.load(file))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``item_ids`` and ``n_hit`` for each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``spans`` holds the maximal [start, end)
    ranges of matched words, and ``n_hit`` is their total length. ``item_ids`` holds the matched
    items' ids as sorted, distinct strings, with a null id as an empty string. Items without words
    never match. Duplicate input rows each produce an output row.
    """
    *other_automata, last_automaton = _build_automata(
        benchmark, thresholds, block_bytes
    )
    match_udf = make_document_udf(
        partial(_accumulate_matches, last_automaton), _MATCH_SCHEMA
    )
    matches = match_udf(encode_utf8(), col("spans"), col("item_ids")).alias("found")
    scanned_df = _add_matches(
        documents.select("doc_id", "text"), encode_utf8(), other_automata
    ).select("doc_id", matches)
    n_hit_expr = "aggregate(found.spans, 0L, (total, span) -> total + span[1] - span[0]) AS n_hit"
    return scanned_df.selectExpr("doc_id", "found.*", n_hit_expr)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_share: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from the documents.

    Uncontaminated rows are returned unchanged. A document is dropped if more than ``max_share`` of
    its words match, or if the words around a removed span form a new match. The output therefore
    contains no matches.
    """
    *other_automata, last_automaton = _build_automata(
        benchmark, thresholds, block_bytes
    )
    scanned_df = _add_matches(
        documents.select(struct("*").alias("row")),
        encode_utf8("row.text"),
        other_automata,
    )
    clean_udf = make_document_udf(
        partial(_decontaminate_text, last_automaton, max_share),
        "struct<keep: boolean, rest: binary>",
    )
    outcome = clean_udf(encode_utf8("row.text"), col("spans")).alias("outcome")
    retained_df = scanned_df.select("row", outcome).filter("outcome.keep")
    if other_automata:
        # outcome.rest is null unless spans were removed, so only modified texts are rescanned.
        retained_df = _add_matches(
            scratch_table(retained_df), encode_utf8("outcome.rest"), other_automata
        ).filter("spans IS NULL")

    cleaned_row = replace_text(documents, col("outcome.rest").cast("string"))
    output_row = (
        when(isnull("outcome.rest"), col("row")).otherwise(cleaned_row).alias("row")
    )
    return retained_df.select(output_row).select("row.*")


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _build_automata(
    benchmark: DataFrame, thresholds: MatchThresholds, block_bytes: int
) -> list[_LazyAutomaton]:
    """Build and save an automaton for each block of benchmark items. Always return at least one."""
    spark = benchmark.sparkSession
    output_dir = create_output_folder(spark, create_scratch_dir(spark)).path

    def write_automaton(block: pa.Table) -> pa.Table:
        tokenized = [
            (item["item_id"], _split_words(item["text"])) for item in block.to_pylist()
        ]
        automaton = build(
            [(id_, words, thresholds.window(len(words))) for id_, words in tokenized]
        )
        with create_file(
            path := f"{output_dir}/automaton-{block['block'][0].as_py()}"
        ) as file:
            pickle.dump(tuple(automaton), file)
        return pa.table({"path": [path]})

    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark.select(
        item_id.alias("item_id"), encode_utf8().alias("text")
    ).distinct()
    [(total_bytes,)] = benchmark.agg(F.sum(octet_length("text"))).collect()
    n_blocks = ceil((total_bytes or 1) / block_bytes)
    blocks_df = items_df.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
    )
    paths_df = (
        blocks_df.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(write_automaton, "path string")
    )
    return [_LazyAutomaton(path) for (path,) in sorted(paths_df.collect())] or [
        _LazyAutomaton()
    ]


def _add_matches(
    rows: DataFrame, text: Column, automata: list[_LazyAutomaton]
) -> DataFrame:
    """Add the ``spans`` and ``item_ids`` that the automata match in ``text``, or nulls if none.

    Each task holds one automaton in memory at a time. Matches are deduplicated by text digest, so
    at most one row per automaton is collected for each distinct text.
    """
    if not automata:
        null_match = lit(None).cast(_MATCH_SCHEMA)
        return rows.withColumns({name: null_match[name] for name in _MATCH_COLUMNS})

    def find_matches(automaton: _LazyAutomaton) -> DataFrame:
        match_udf = make_document_udf(
            partial(_accumulate_matches, automaton), _MATCH_SCHEMA
        )
        texts_df = rows.select(text.alias("text")).filter("length(text) > 0")
        matched_df = texts_df.withColumn("found", match_udf("text")).filter(
            "size(found.spans) > 0"
        )
        return scratch_table(
            matched_df.selectExpr("sha2(text, 256) AS digest", "found.*").distinct()
        )

    agg_exprs = (flatten(collect_list(name)).alias(name) for name in _MATCH_COLUMNS)
    by_digest_df = (
        union_all(list(map(find_matches, automata))).groupBy("digest").agg(*agg_exprs)
    )
    keyed_df = rows.withColumn("digest", sha2(text, 256))
    return left_join(keyed_df, lookup(scratch_table(by_digest_df), "digest"))


def _accumulate_matches(
    automaton: _LazyAutomaton,
    text: bytes,
    spans: list | None = None,
    item_ids: list | None = None,
) -> tuple:
    """Merge one automaton's matches in ``text`` into the existing spans and item ids."""
    words = _split_words(text)
    spans = spans or []
    item_ids = set(item_ids or ())
    for start, end, matched_ids in find_occurrences(automaton.value, words):
        spans.append([start, end])
        item_ids |= matched_ids
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return len(words), merged, sorted(item_ids)


def _decontaminate_text(
    automaton: _LazyAutomaton, max_share: float, text: bytes, spans: list | None
) -> tuple:
    """Return whether to keep the document, and its cleaned text if any spans were removed."""
    n_words, spans, _ = _accumulate_matches(automaton, text, spans)
    if not spans:
        return True, None
    if sum(end - start for start, end in spans) > max_share * n_words:
        return False, None
    offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    cleaned = remove_spans(
        text, ((offsets[start][0], offsets[end - 1][1]) for start, end in spans)
    )
    return not any(find_occurrences(automaton.value, _split_words(cleaned))), cleaned
