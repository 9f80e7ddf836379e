"""Per-task memory usage stays bounded as tables grow."""

from datetime import date

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import input_file_name, lit

from smeltery.incremental.facts import get_stable_fact_table, store_fact
from smeltery.plans.layers import Layers
from smeltery.schemas import CUSTOMERS, FACT_SALES, PRODUCTS, SALES
from smeltery.session import create_child_session
from smeltery.sources.warehouse import Table, Warehouse
from tests.support import bag, get_largest_partition_share, write_extract

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def large_month(spark, monkeypatch) -> Table:
    """A table with one monthly partition of eight files.

    A default-sized task reads all of the files; a small task reads only one.
    """
    monkeypatch.setattr("smeltery.session.SMALL_TASK_BYTES", 4096)
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    session = create_child_session(spark, settings)
    lines_df = session.range(8000, numPartitions=8).selectExpr(
        "id AS order_id",
        "DATE '2024-03-01' AS day",
        "1 AS quantity",
        "NULL::timestamp_ntz AS delivered_at",
    )
    table = Warehouse.scratch(session).table("gold", "lines")
    table.commit(table.stage_months(lines_df, "day", gather=False))
    return table


def get_max_rows_per_file(table: Table) -> int:
    return max(bag(table.read().select(input_file_name())).values())


def test_update_rewrites_monthly_partitions_in_small_tasks(large_month):
    large_month.commit(
        large_month.stage_update(lambda df: df.withColumn("quantity", lit(2)))
    )
    assert bag(large_month.read().select("quantity")) == {(2,): 8000}
    assert get_max_rows_per_file(large_month) == 1000


@pytest.mark.parametrize("split", [False, True])
def test_table_written_by_one_task_can_be_read_in_parallel(warehouse, split):
    noise_df = warehouse.spark.range(1_000_000, numPartitions=1).selectExpr(
        "id", *(f"xxhash64(id, {n}) AS noise_{n}" for n in range(6))
    )
    stored_df = warehouse.table("silver", "lines").replace(
        noise_df, lit(1) if split else None
    )
    assert stored_df.count() == 1_000_000
    assert get_largest_partition_share(stored_df.select("id")) < 0.5


@pytest.fixture
def few_tasks(spark, monkeypatch) -> SparkSession:
    """A session that scans a table in one task and uses two shuffle partitions."""
    monkeypatch.setattr("smeltery.session.SMALL_TASK_BYTES", 8192)
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    return create_child_session(spark, settings)


@pytest.fixture
def busy_day(tmp_path) -> str:
    """A synthetic extract with eight files of 1000 sales lines each, all on the same date."""
    day = date(2024, 3, 15)
    tables = {
        CUSTOMERS: [(n, f"KD{n}", "Ada", "Vale", "S", "F", day) for n in range(1000)],
        PRODUCTS: [
            (n, f"CP-TN-P{n:03}", "Tent", 9, "M", day, None) for n in range(1000)
        ],
        SALES: [
            (f"SO{n}", f"P{n % 1000:03}", n % 1000, day, day, day, 20, 2, 10)
            for n in range(8000)
        ],
    }
    return write_extract(tmp_path, tables, files=8)


def assert_fact_complete_in_small_files(fact_table: Table) -> None:
    expected = bag((f"SO{n}", n % 1000 + 1, n % 1000 + 1) for n in range(8000))
    assert (
        bag(fact_table.read().select("order_number", "product_key", "customer_key"))
        == expected
    )
    assert get_max_rows_per_file(fact_table) <= 1000


def test_stable_fact_table_is_built_in_small_tasks(few_tasks, busy_day):
    warehouse = Warehouse.scratch(few_tasks)
    store_fact(warehouse, Layers(few_tasks, busy_day))
    assert_fact_complete_in_small_files(get_stable_fact_table(warehouse))
