"""Column expressions and row-level helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from smeltery.files import Folder
from smeltery.scratch import create_scratch_dir

# Writes a DataFrame to shared storage and returns the materialized copy.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def source_key() -> Column:
    """Build a non-null key from ``source`` that sorts by code point, with null sources last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def row_key(documents: DataFrame) -> Column:
    """Build a key that distinguishes rows with duplicate or null IDs. Sorts by ID, nulls last."""
    values = [
        col(f"`{name.replace('`', '``')}`").cast("string") for name in documents.columns
    ]
    content_hash = xxhash64(*values, *map(isnull, values)).alias("content")
    return struct(isnull("doc_id").alias("no_id"), "doc_id", content_hash).alias(
        "row_key"
    )


def rows_by_key(documents: DataFrame) -> DataFrame:
    """Return one full ``row`` struct per ``row_key``, for joining results back to documents."""
    keyed_df = documents.select(row_key(documents), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return keyed_df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def replace_text(documents: DataFrame, text: Column) -> Column:
    """Return the ``row`` struct with its text replaced and ``n_chars`` updated, if present."""
    row = col("row").withField("text", text)
    if "n_chars" not in documents.columns:
        return row
    return row.withField(
        "n_chars", length(text).cast(documents.schema["n_chars"].dataType)
    )


def release_memory() -> None:
    """Release unused memory to the OS, since an idle Python worker would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_document_udf(func: Callable, return_ddl: str) -> Callable[..., Column]:
    """Wrap a per-document Python function in an Arrow UDF."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        release_memory()
        return pa.array(results, arrow_type)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it in every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of at most ``max_rows`` rows."""
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting them in small chunks."""
    for batch in split_batches(batches, 64):
        yield from batch.to_pylist()


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove (start, end) byte ranges from ``text``. The ranges must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each job's shuffle files as soon as its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer backed by a new scratch directory that is deleted on exit."""
    folder = Folder(spark, create_scratch_dir(spark))

    def materialize(df: DataFrame) -> DataFrame:
        df.write.parquet(path := f"{folder.path}/{uuid4().hex}")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        folder.delete()
