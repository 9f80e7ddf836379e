"""Data quality behavior not covered by unordered row comparisons with SQL. Uses synthetic data."""

from datetime import date, datetime

import pytest

from smeltery import schemas
from smeltery.quality.audits import silver_value_domains
from smeltery.quality.checks import check_sales_identity
from smeltery.quality.deliveries import delivery_calendar
from smeltery.quality.gate import DESTINATIONS, sales_quality_gate
from smeltery.quality.reconciliation import cleansing_impact
from smeltery.quality.suite import gold_quality_report
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import bag, run_duckdb_sql, write_extract


@pytest.mark.parametrize("listing", [check_sales_identity, silver_value_domains])
def test_listings_are_sorted_with_nulls_first(spark_at_scale, dirty_extract, listing):
    rows = listing(spark_at_scale, dirty_extract).collect()
    assert rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


def test_quality_gate_is_idempotent(spark, dirty_extract, warehouse):
    for _ in range(2):
        sales_quality_gate(spark, dirty_extract, warehouse)
    accepted, failed = (
        warehouse.table(*name).read().collect() for name in DESTINATIONS.values()
    )
    assert accepted and not any(row.failed_checks for row in accepted)
    assert failed and all(row.failed_checks for row in failed)
    assert len(accepted) + len(failed) == len(
        run_duckdb_sql(dirty_extract, f"SELECT * FROM {SALES}")
    )


def test_cleansing_impact_counts_each_change_type(spark, tmp_path):
    order_date = date(2024, 3, 1)
    ship_date = date(2024, 3, 8)
    future_date = date(2025, 1, 2)
    tables = {
        CUSTOMERS: [
            (1, "KD1", " Ada", "Vale", None, "F", ship_date),
            (1, "KD1", "Ada", " Superseded ", "M", "F", order_date),
            (None,) * 7,
        ],
        PRODUCTS: [
            (1, "CP-TN-P1", "Tent", None, "R", order_date, None),
            (2, "CP-TN-P1", "Tent", 5, "N/A", ship_date, future_date),
        ],
        SALES: [
            ("SO1", "P1", 1, order_date, ship_date, None, 50, 2, 25),
            *[("SO2", "P1", 1, order_date, None, None, 40, 2, -25)] * 2,
            (None,) * 9,
        ],
        DEMOGRAPHICS: [("NASKD1", future_date, "Female")],
        LOCATIONS: [("KD1", "Portugal"), ("KD-1", None)],
        CATEGORIES: [("CP_TN", "Camping ", None, "No\r")],
    }
    assert bag(cleansing_impact(spark, write_extract(tmp_path, tables))) == bag(
        [
            (CUSTOMERS, "cst_firstname", "rewritten", 1),
            (CUSTOMERS, "cst_marital_status", "filled", 1),
            (CUSTOMERS, "cst_gndr", "rewritten", 1),
            (PRODUCTS, "prd_key", "rewritten", 2),
            (PRODUCTS, "prd_cost", "filled", 1),
            (PRODUCTS, "prd_line", "rewritten", 1),
            (PRODUCTS, "prd_end_dt", "filled", 1),
            (PRODUCTS, "prd_end_dt", "nulled", 1),
            (SALES, "sls_order_dt", "nulled", 2),
            (SALES, "sls_sales", "rewritten", 2),
            (SALES, "sls_price", "rewritten", 2),
            (DEMOGRAPHICS, "cid", "rewritten", 1),
            (DEMOGRAPHICS, "bdate", "nulled", 1),
            (LOCATIONS, "cid", "rewritten", 1),
            (LOCATIONS, "cntry", "nulled", 1),
            (LOCATIONS, "cntry", "filled", 1),
            (CATEGORIES, "maintenance", "rewritten", 1),
        ]
    )


def test_delivery_calendar_detects_stopped_paused_and_missing_feeds(spark, tmp_path):
    def make_deliveries(table: str, counts: list[int]) -> list[tuple]:
        nulls = [None] * (len(schemas.INCREMENTAL_SCHEMAS[table]) - 1)
        return [
            (*nulls, datetime(2024, 11, day))
            for day, n in enumerate(counts, 1)
            for _ in range(n)
        ]

    daily_counts = {
        schemas.CUSTOMER_DELIVERIES: [4, 2, 1],
        schemas.SALES_DELIVERIES: [4, 0, 0, 0, 4, 8, 11],
    }
    data_dir = write_extract(
        tmp_path,
        {table: make_deliveries(table, daily_counts[table]) for table in daily_counts},
    )
    rows = sorted(delivery_calendar(spark, data_dir, until=date(2024, 11, 8)).collect())
    assert [" ".join(row.verdict for row in rows[n : n + 8]) for n in (0, 8, 16)] == [
        "usual usual low missing missing missing missing missing",
        "missing missing missing missing missing missing missing missing",
        "usual missing missing missing usual usual high missing",
    ]
    assert delivery_calendar(spark, data_dir).count() == 3 * 7
