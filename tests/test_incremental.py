"""Test that incremental merges, including replays, match a single merge of all deliveries."""

from datetime import date, datetime

import pytest

from smeltery.catalog import jobs
from smeltery.incremental.facts import fact_sales_incremental
from smeltery.incremental.summaries import monthly_product_sales
from smeltery.plain_sql import statement
from smeltery.schemas import (
    BRONZE,
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    DELETIONS,
    PRODUCT_DELIVERIES,
    SALES,
    SALES_DELIVERIES,
)
from tests.dirty_data import DELIVERY_TIMES, generate_dirty_tables
from tests.support import add_rows, bag, write_extract

TABLES = generate_dirty_tables(seed=3)
EARLY = sorted(DELIVERY_TIMES)[:2]
LATE = sorted(DELIVERY_TIMES)[2:]


@pytest.fixture(scope="module")
def extracts(tmp_path_factory) -> dict[str, str]:
    """Write three extracts with the same raw tables and early, late or all deliveries."""

    def build_extract(delivery_times: list[datetime]) -> str:
        deliveries = {
            table: [row for row in TABLES[table] if row[-1] in delivery_times]
            for table in (
                CUSTOMER_DELIVERIES,
                PRODUCT_DELIVERIES,
                SALES_DELIVERIES,
                DELETIONS,
            )
        }
        tables = {table: TABLES[table] for table in BRONZE} | deliveries
        return write_extract(tmp_path_factory.mktemp("deliveries"), tables)

    return {
        "early": build_extract(EARLY),
        "late": build_extract(LATE),
        "all": build_extract(DELIVERY_TIMES),
    }


def test_order_correction_rewrites_only_affected_month_partitions(
    spark, tmp_path, warehouse
):
    def make_sale(order_number: str, month: int) -> tuple:
        return (order_number, "P1", 1, None, date(2024, month, 20), None, 5, 1, 5)

    data_dir = write_extract(
        tmp_path, {SALES: [make_sale("A", 1), make_sale("B", 2), make_sale("B", 2)]}
    )
    monthly_product_sales(spark, data_dir, warehouse)
    sales = warehouse.table("silver", SALES)
    summary = warehouse.table("gold", "product_months")
    january_partitions = {
        table: table.contents().parts["202401"] for table in (sales, summary)
    }

    correction = (
        "B",
        "P2",
        "1",
        "20240301",
        "20240320",
        None,
        5,
        1,
        5,
        datetime(2024, 11, 1),
    )
    add_rows(data_dir, SALES_DELIVERIES, [correction])
    monthly_product_sales(spark, data_dir, warehouse)
    assert bag(sales.read().select("sls_ord_num", "sls_prd_key")) == bag(
        [("A", "P1"), ("B", "P2")]
    )
    for table, partition_dir in january_partitions.items():
        assert table.contents().parts.keys() == {"202401", "202403"}
        assert table.contents().parts["202401"] == partition_dir
