"""Mix sources to target weights using Efraimidis-Spirakis sampling without replacement.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the
remainder, each document is assigned an exponential sampling key divided by its quality, and
documents are selected in key order while the running word count stays within the budget.

This produces one cutoff key per source. Only keys and sizes need sorting, with range partitioning
spreading a large source over many tasks; the texts themselves are only filtered.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from smeltery.llm.rows import source_key
from smeltery.operators.joins import Lookup, left_join, lookup
from smeltery.operators.ordering import add_running_totals, add_surrogate_key
from smeltery.scratch import scratch_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights, and unlisted sources get zero. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. The mix has ``scale`` times
    the corpus word count. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def prose_ratio() -> Column:
    """Return the fraction of non-digit, non-punctuation characters, as a cheap quality weight."""
    prose = regexp_replace("text", r"[\p{Punct}0-9]+", "")
    return try_divide(length(prose), length("text"))


def plan_mix(
    documents: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return each document's ``size`` in words and its number of ``copies`` in the mix.

    The other columns are ``doc_id``, ``source``, and the source's ``source_size`` and ``target``.
    Documents are never split, so a source misses its target by at most half a document. Sampling
    probability is proportional to ``quality``; documents with null or non-positive quality are
    sampled last. Null is treated as a regular source. Duplicate rows share a sampling key and are
    selected together.
    """
    keyed_df = _assign_sampling_keys(documents, config, quality)
    planned_df = left_join(keyed_df, _build_source_plans(keyed_df, config))
    return planned_df.select(
        "doc_id", "source", "size", "source_size", "target", _copies()
    )


def mix_documents(
    documents: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the documents, each repeated as many times as :func:`plan_mix` specifies."""
    source_plans = _build_source_plans(
        _assign_sampling_keys(documents, config, quality), config
    )
    keyed_df = documents.select(
        source_key(), _key(config, quality), struct("*").alias("row")
    )
    repeats = explode(array_repeat(lit(True), _copies()))
    return left_join(keyed_df, source_plans).select("row", repeats).select("row.*")


def _key(config: MixConfig, quality: Column | None) -> Column:
    hash_bits = shiftrightunsigned(xxhash64("doc_id", "text", lit(config.seed)), 12)
    uniform = (hash_bits + 0.5) / 2.0**52
    weight = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    return (-log(uniform) / greatest(weight, lit(1e-100))).alias("key")


def _copies() -> Column:
    return expr("epochs + if(key <= cutoff, 1, 0)").alias("copies")


def _assign_sampling_keys(
    documents: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    word_count = (
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    return scratch_table(
        documents.select(
            "doc_id", "source", source_key(), word_count, _key(config, quality)
        )
    )


def _build_source_plans(keyed_df: DataFrame, config: MixConfig) -> Lookup:
    """Build a lookup of each source's size, target, full ``epochs`` and ``cutoff`` sampling key."""
    sizes_df = keyed_df.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = _allocate_budget(
        _add_source_weights(sizes_df, config.weights), config
    ).selectExpr(
        "source_key",
        "source_size",
        "target",
        "int(zeroifnull(floor(try_divide(target, source_size)))) AS epochs",
    )
    key_sizes_df = keyed_df.select("source_key", "key", "size")
    cumulative_df = add_running_totals(
        key_sizes_df, ["source_key", "key"], {"through": col("size")}
    )
    offsets_df = cumulative_df.groupBy("source_key").agg(
        expr("min(through - size) AS start")
    )
    budgets_df = scratch_table(targets_df.join(offsets_df, "source_key"))
    sampled_df = left_join(cumulative_df, lookup(budgets_df, "source_key")).filter(
        "through - start - size / 2 < target - epochs * source_size"
    )
    cutoffs_df = sampled_df.groupBy("source_key").agg(F.max("key").alias("cutoff"))
    return lookup(
        scratch_table(budgets_df.join(cutoffs_df, "source_key", "left")), "source_key"
    )


def _add_source_weights(
    sources_df: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return scratch_table(
            sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
        )
    numbered_df = add_surrogate_key(sources_df, ["source_key"], "number", start=0)
    weight_array = lit([float(weight) for weight in weights])
    return numbered_df.withColumn("weight", weight_array[col("number") % len(weights)])


def _allocate_budget(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's ``target`` word count by water-filling.

    The level, in words per unit of weight, is raised until the uncapped sources fill the budget.
    """
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        budget = F.sum("source_size") * config.scale - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        [(next_level,)] = sources_df.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).collect()
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", least(weight * level, cap))
        level = next_level
