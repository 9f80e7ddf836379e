"""Helpers for building test data and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from smeltery.schemas import INCREMENTAL_SCHEMAS, BRONZE, FEEDS

RAW_TABLES = {**BRONZE, **INCREMENTAL_SCHEMAS}


def add_rows(data_dir: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to an extract table as a new Parquet file."""
    schema = to_arrow_schema(RAW_TABLES[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    file_name = f"{uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_extract(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], files: int = 3
) -> str:
    """Write an extract, splitting each table round-robin across files. Omitted tables are empty."""
    for table in RAW_TABLES:
        rows = tables.get(table, [])
        for file_index in range(files if rows else 1):
            add_rows(data_dir, table, rows[file_index::files])
    return str(data_dir)


def write_sources(source_dir: Path, files: Mapping[str, str]) -> str:
    """Write source files from a map of ``<feed>/<file name>`` to text. Omitted feeds are empty."""
    for feed in FEEDS:
        (source_dir / feed).mkdir(parents=True, exist_ok=True)
    for relative_path, text in files.items():
        (source_dir / relative_path).write_bytes(text.encode())
    return str(source_dir)


def run_duckdb_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables of an extract."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def bag(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    surplus = bag(actual) - bag(expected)
    missing = bag(expected) - bag(actual)
    assert (
        not surplus and not missing
    ), f"surplus {list(surplus)[:3]}, missing {list(missing)[:3]}"


def get_largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = Counter(
        rows.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(counts.values()) / counts.total()


def get_shuffle_ids(spark) -> set[int]:
    shuffle_ids = (
        spark.sparkContext._jsc.env().mapOutputTracker().shuffleStatuses().keySet()
    )
    return set(map(int, shuffle_ids.mkString(" ").split()))


def drop_every_third_map_output(spark, shuffle_id: int) -> None:
    """Unregister every third map output of a shuffle to simulate executor loss."""
    tracker = spark.sparkContext._jsc.env().mapOutputTracker()
    shuffle_status = tracker.shuffleStatuses().get(shuffle_id)
    map_statuses = (
        list(shuffle_status.get().mapStatuses()) if shuffle_status.isDefined() else []
    )
    for index in range(0, len(map_statuses), 3):
        tracker.unregisterMapOutput(shuffle_id, index, map_statuses[index].location())
