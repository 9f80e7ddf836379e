"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that collide with the operators' internal columns or need special handling.
CONFLICTING_COLUMNS = (
    "row row_key found rest verdict score key size copies copy draw shard slot run rank spans doc "
    "fingerprint source_key tokens notices digest _run _match a.b"
).split()


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    result = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        result = result.append_column(name, pa.repeat(f"own {name}", len(result)))
    return result


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Return the output of :func:`table` as a DataFrame with multiple partitions."""
    return spark.createDataFrame(table(rows)).repartition(3, "doc_id")


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text made of random pseudo-words grouped into sentences."""
    rng = Random(seed)
    syllables = "ba be bi da de fo ga gu ha ka ke la li ma me na ne po ra re sa te va zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + "." * (n % 9 == 8)
        for n in range(num_words)
    )


def assert_extra_columns_preserved(rows: Iterable) -> None:
    """Assert that an operator's output retains the extra input columns and their values."""
    for row in rows:
        assert list(row.asDict().items())[3:] == [
            (name, f"own {name}") for name in CONFLICTING_COLUMNS
        ]


def run_duckdb_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the documents and benchmark tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))
