"""Jobs that run each corpus operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length

from smeltery.llm import (
    decontamination,
    exact_dedup,
    licenses,
    mixing,
    sharding,
    simhash,
    suffix_dedup,
    token_shards,
    toxicity,
    warc,
)
from smeltery.llm.rows import encode_utf8
from smeltery.llm.string_kernel import SvmModel
from smeltery.schemas import DEFAULT_RUN_TIME
from smeltery.scratch import create_scratch_dir
from smeltery.sources.warehouse import Warehouse

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MATCH_THRESHOLDS = decontamination.MatchThresholds(words=10, coverage=1.0)
MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
NUM_SHARDS = 8
MIN_REPEAT_BYTES = 200


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: ``documents``, ``benchmark``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SvmModel:
    """Train the toxicity classifier, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and with which items."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        documents, benchmark, MATCH_THRESHOLDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the member to keep."""
    digest_index = Warehouse.scratch(spark).table("corpus", "sightings")
    exact_dedup.update_digest_index(f"{data_dir}/documents.parquet", digest_index)
    groups = exact_dedup.find_duplicate_groups(digest_index.read())
    return groups.selectExpr("* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the word that determined it."""
    model = train_toxicity_model(spark, data_dir)
    scores = toxicity.score(read_table(spark, data_dir, "documents"), model)
    predicted = expr("int(score >= 0.5) AS predicted")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "worst_word"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and stratifying by source."""
    size = (octet_length(encode_utf8()) + 1).cast("bigint").alias("size")
    extra_cols = [size, crc32(encode_utf8()).alias("text_crc32")]
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, carry=extra_cols
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses.add_license_summary(scanned).selectExpr(
        "doc_id",
        "license",
        "coverage",
        "array_join(licenses, ',') AS licenses",
        "size(notices) AS n_notices",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicated byte count and a digest of the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeats(documents, MIN_REPEAT_BYTES).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def training_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all documents as token shards and return each document's start position."""
    documents = read_table(spark, data_dir, "documents")
    return token_shards.write_token_shards(documents, path or create_scratch_dir(spark))


def archived_pages(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read the records back, resolving revisits."""
    path = path or create_scratch_dir(spark)
    warc.write_pages(
        read_table(spark, data_dir, "pages"), path, captured=DEFAULT_RUN_TIME
    )
    return warc.resolve_revisits(warc.read_records(spark, path, strict=True))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), MIX_CONFIG, mixing.prose_ratio()
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


# Jobs exposed through the CLI.
JOBS = (
    benchmark_overlap,
    simhash_groups,
    exact_copies,
    toxicity_scores,
    stratified_shards,
    license_notices,
    repeated_spans,
    training_shards,
    archived_pages,
    source_mix,
)
