"""Tests for delimited files, warehouse tables and scratch space. Malformed lines are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from smeltery.files import Folder
from smeltery.schemas import BRONZE, DEMOGRAPHICS
from smeltery.scratch import CHECKPOINT_SETTING, create_scratch_dir
from smeltery.session import create_child_session
from smeltery.sources.delimited import LineReader, parse_lines, read_strict
from smeltery.sources.warehouse import Warehouse
from tests.support import bag

SCHEMA = BRONZE[DEMOGRAPHICS]


def test_line_reader_skips_exactly_the_first_line_of_each_file(spark, tmp_path):
    files = {f"small +{n}.csv": ["head", f"line {n}", "head"] for n in range(30)}
    files["large.csv"] = ["\ufeffhead\r", *(f"line {n}\r" for n in range(2000))]
    files["blank_header.csv"] = ["", " ", "", "a\rb"]
    files["header_only.csv"] = ["head"]
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    lines_df = LineReader(spark, piece_bytes=1000).read(str(tmp_path))
    assert bag(lines_df) == bag(
        (name, line) for name, lines in files.items() for line in lines[1:]
    )


def test_parse_lines_reports_first_matching_rejection_reason(spark):
    long_value = "x" * 51
    expected_reasons = {
        "a, 2024-02-29 ,M\r": None,
        ",,": None,
        "😀" * 50 + ",,": None,
        " ": "field_count",
        "\r\r": "field_count",
        f'"{long_value},b",bad,M': "field_count",
        f"{long_value},bad,M": "bad_type",
        "a, ,M": "bad_type",
        f"a,,{' ' * 51}": "too_long",
    }
    lines_df = spark.tvf.explode(lit([*expected_reasons, "", "\r"])).selectExpr(
        "col", "col AS line_text"
    )
    assert (
        dict(parse_lines(lines_df, SCHEMA).select("col", "reason").collect())
        == expected_reasons
    )


def test_parse_lines_treats_separator_as_literal(spark):
    lines_df = spark.range(1).selectExpr("' a,b|2024-01-02|' AS line_text")
    parsed_df = parse_lines(lines_df, SCHEMA, separator="|").drop("line_text")
    assert parsed_df.collect() == [(" a,b", date(2024, 1, 2), None, None)]


def test_strict_reader_maps_columns_by_position_and_preserves_nulls(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'X;Y;Z\r\n"a ;2024-01-02;\r\n;;M\r\n')
    df = read_strict(spark, str(tmp_path), SCHEMA, separator=";")
    assert df.collect() == [('"a ', date(2024, 1, 2), None), (None, None, "M")]


@pytest.mark.parametrize("line", ["a,never,M", "a,,M,surplus", "x" * 51 + ",,M"])
def test_strict_reader_raises_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"cid,bdate,gen\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED|more than 50 characters"):
        read_strict(spark, str(tmp_path), SCHEMA).collect()


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("bronze", "numbers")
    snapshot_df = table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert (snapshot_df.count(), table.read().count()) == (3, 2)
    assert [
        spark.read.parquet(folder).count() for folder in warehouse.unused_folders()
    ] == [3]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("bronze", "numbers")
    failing_df = spark.range(100, numPartitions=4).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    with pytest.raises(LookupError, match="bronze.numbers"):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    partition_expr = col("id") % 3
    table.commit(table.stage(spark.range(9), split_by=partition_expr), source="first")
    untouched_partition = table.contents().parts["0"]
    table.replace_parts(
        ["1", "2"], table.stage(spark.range(10, 11), split_by=partition_expr)
    )
    assert sorted(row.id for row in table.read().collect()) == [0, 3, 6, 10]
    assert table.contents().parts["0"] == untouched_partition
    assert table.contents().labels == {"source": "first"}


def test_published_views_support_zero_one_or_many_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"), prefix="views_")
    warehouse.table("silver", "none").create(spark.range(1).schema)
    warehouse.table("silver", "one").replace(spark.range(1))
    warehouse.table("silver", "many").replace(spark.range(5), split_by=col("id"))
    warehouse.publish("silver")
    warehouse.table("silver", "one").replace(spark.range(2))
    warehouse.publish("silver")
    counts = [
        spark.table(f"views_silver.{name}").count() for name in ("none", "one", "many")
    ]
    assert counts == [0, 2, 5]


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("note.json", {"first": "é"})
    with pytest.raises(FileExistsError):
        folder.write_json("note.json", {})
    assert folder.read_json("note.json") == {"first": "é"}


def test_scratch_dir_is_created_under_configured_checkpoint_dir(spark, tmp_path):
    session = create_child_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert Path(create_scratch_dir(session).removeprefix("file:")).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(mock_spark)
