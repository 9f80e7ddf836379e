"""Tests for streaming exact deduplication: edge cases, incremental input and hash collisions."""

from hashlib import sha256
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import length, unhex

from smeltery.llm import plain_sql
from smeltery.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    update_digest_index,
)
from smeltery.llm.queries import exact_copies
from smeltery.sources.warehouse import Warehouse
from tests.llm.corpus import assert_extra_columns_preserved, run_duckdb_sql, table
from tests.support import assert_same_table, bag


def write_input_file(input_dir, rows) -> None:
    pq.write_table(table(rows), input_dir / f"{uuid4().hex}.parquet")


def test_edge_case_documents_across_incremental_runs(warehouse, tmp_path):
    digest_index = warehouse.table("corpus", "sightings")
    long_text = "x" * 3_000_000
    write_input_file(tmp_path, [])
    update_digest_index(str(tmp_path), digest_index)
    assert find_duplicate_groups(digest_index.read()).isEmpty()

    write_input_file(
        tmp_path,
        [
            (1, "a"),
            (2, None),
            (3, "A"),
            (4, long_text),
            (7, "b"),
            (7, "b"),
            (None, "c"),
        ],
    )
    update_digest_index(str(tmp_path), digest_index)
    write_input_file(
        tmp_path, [(9, "a"), (0, "a"), (None, "a"), (5, ""), (6, long_text), (8, "a ")]
    )
    for _ in range(2):
        update_digest_index(str(tmp_path), digest_index)

    groups = find_duplicate_groups(digest_index.read()).collect()
    assert bag(row[:4] for row in groups) == bag(
        [
            *((1, 9, 4, False), (9, 9, 4, True), (0, 9, 4, False), (None, 9, 4, False)),
            *((2, 5, 2, False), (5, 5, 2, True), (4, 6, 2, False), (6, 6, 2, True)),
            *((7, 7, 2, True), (7, 7, 2, False)),
            *((3, 3, 1, True), (8, 8, 1, True), (None, None, 1, True)),
        ]
    )
    assert {row.digest for row in groups if row.keep_id == 5} == {sha256().digest()}
    assert digest_index.read().filter("doc_id = 0").first().first_id == 1


def test_deduplication_preserves_all_columns(warehouse, tmp_path):
    digest_index = warehouse.table("corpus", "sightings")
    write_input_file(
        tmp_path,
        [(1, "a", "x"), (2, None, "x"), (7, "b", None), (7, "b", None), (None, "c")],
    )
    write_input_file(tmp_path, [(9, "a", "y"), (0, "", "y")])
    update_digest_index(str(tmp_path), digest_index)
    write_input_file(tmp_path, [(10, "a", "z"), (11, "not yet seen", "z")])

    deduplicated = drop_exact_duplicates(str(tmp_path), digest_index.read()).collect()
    expected = [(9, "a", "y"), (2, None, "x"), (7, "b", None), (None, "c", None)]
    assert bag(row[:3] for row in deduplicated) == bag(expected)
    assert_extra_columns_preserved(deduplicated)
    assert drop_exact_duplicates(str(tmp_path), digest_index.read().limit(0)).isEmpty()


def test_hash_collisions_are_not_treated_as_duplicates(spark_at_scale, tmp_path):
    digest_index = Warehouse.scratch(spark_at_scale).table("corpus", "sightings")
    input_dir = tmp_path / "new files"
    input_dir.mkdir()
    for rows in [(1, "ab"), (2, "cd"), (3, "ab")], [
        (4, "cd"),
        (5, "ef"),
        (6, "ab"),
        (7, None),
    ]:
        write_input_file(input_dir, rows)
        update_digest_index(
            str(input_dir), digest_index, lambda text: unhex(F.hex(length(text) % 2))
        )
    keep_ids = (
        find_duplicate_groups(digest_index.read()).select("doc_id", "keep_id").collect()
    )
    assert dict(keep_ids) == {1: 6, 3: 6, 6: 6, 2: 4, 4: 4, 5: 5, 7: 7}


def test_exact_duplicates_match_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_same_table(
        exact_copies(spark, str(data_dir)),
        run_duckdb_sql(data_dir, plain_sql.EXACT_DUPLICATES_SQL),
    )
