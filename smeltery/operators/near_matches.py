"""Find all record pairs whose strings are within edit distance 1, without comparing all pairs.

Split the shorter of two such strings into segments. The edit falls in one segment, so the prefix
and suffix around that segment are the same in both. Each string therefore gets a signature per
omitted segment, once as the shorter string and once as the longer, and two strings within one edit
are guaranteed to share a signature. The number of signatures is independent of string length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, struct, xxhash64

from smeltery.operators.joins import left_join, lookup
from smeltery.scratch import checkpoint

NUM_SEGMENTS = 4


def _add_signatures(signatures: DataFrame, text_col: str) -> DataFrame:
    """Combine ``_signature`` with each signature of ``text_col``, producing one row per variant.

    Variants below ``NUM_SEGMENTS`` treat the string as the shorter of a pair, the rest as longer.
    """
    variants = signatures.withColumn(
        "_variant", explode(lit(list(range(2 * NUM_SEGMENTS))))
    )
    shorter_len = f"(length(`{text_col}`) - _variant DIV {NUM_SEGMENTS})"
    segment = f"(_variant % {NUM_SEGMENTS})"
    prefix = f"left(`{text_col}`, int({shorter_len} * {segment} DIV {NUM_SEGMENTS}))"
    suffix = f"right(`{text_col}`, int({shorter_len} - {shorter_len} * ({segment} + 1) DIV {NUM_SEGMENTS}))"
    signature = f"xxhash64(_signature, {shorter_len}, {segment}, {prefix}, {suffix})"
    return variants.withColumn("_signature", expr(signature))


def _refine_candidates(signatures: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Extend the signatures with ``text_col``, keeping only those needed to find a pair."""
    extended = _add_signatures(signatures, text_col)

    def has_multiple_values(column: Column | str) -> Column:
        return F.min(column) < F.max(column)

    # Equal strings share every signature, so the first variant is enough. Unequal strings need a
    # signature that at least one of them generated as the shorter string.
    min_variant = F.min("_variant")
    is_candidate = has_multiple_values(id_col) & (
        (min_variant == 0)
        | ((min_variant < NUM_SEGMENTS) & has_multiple_values(xxhash64(text_col)))
    )
    candidate_signatures = (
        extended.groupBy("_signature")
        .agg(is_candidate.alias("_useful"))
        .filter("_useful")
    )
    candidates = left_join(
        extended, lookup(checkpoint(candidate_signatures), "_signature")
    ).filter("_useful")
    return checkpoint(candidates.select(*signatures.columns))


def find_fuzzy_pairs(
    df: DataFrame, id_col: str, block_col: str, text_cols: Sequence[str]
) -> DataFrame:
    """Find record pairs with the same blocking key and at most one edit in each of ``text_cols``.

    Returns ``<id_col>_a`` (the smaller id), ``<id_col>_b``, ``block_col``, and ``<text_col>_edits``
    for each text column. Values must be non-null. Signatures are combined one column at a time
    and pruned after each to avoid a combinatorial explosion.
    """
    records = checkpoint(df.select(id_col, block_col, *text_cols))
    signatures = records.withColumn("_signature", xxhash64(block_col))
    for text_col in text_cols:
        signatures = _refine_candidates(signatures, id_col, text_col)

    right = signatures.select(
        "_signature", struct(id_col, block_col, *text_cols).alias("_other")
    )
    candidates = left_join(signatures, lookup(right, "_signature")).filter(
        f"`{id_col}` < _other.`{id_col}` AND `{block_col}` = _other.`{block_col}`"
    )
    pairs = candidates.selectExpr(
        f"`{id_col}` AS `{id_col}_a`",
        f"_other.`{id_col}` AS `{id_col}_b`",
        f"`{block_col}`",
        *(
            f"levenshtein(`{text_col}`, _other.`{text_col}`, 1) AS `{text_col}_edits`"
            for text_col in text_cols
        ),
    )
    # levenshtein returns -1 when the distance exceeds the threshold.
    return pairs.filter(
        " AND ".join(f"`{text_col}_edits` >= 0" for text_col in text_cols)
    ).distinct()
