"""Pipeline that converts raw documents into token shards in training order.

Each stage reads the previous stage's output and is materialized to shared storage before the next
one starts, so losing an executor only requires recomputing part of one stage. ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm import (
    decontamination,
    mixing,
    queries,
    simhash,
    token_shards,
    toxicity,
)
from smeltery.scratch import create_scratch_dir, scratch_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Empty documents are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Empty texts form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Empty ones are kept."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(docs, benchmark_df, queries.MATCH_THRESHOLDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    return mixing.mix_documents(docs, queries.MIX_CONFIG, mixing.prose_ratio())


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token shards and return their index. Empty text yields only the end-of-text token."""
    return token_shards.write_token_shards(docs, path or create_scratch_dir(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the shard index.

    Shards are written to the new directory ``path``, or by default to a temporary directory that
    is deleted when the application exits.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, path)
