"""End-to-end CLI tests of the warehouse lifecycle. The incremental records are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq

from smeltery.catalog import jobs
from smeltery.cli import main
from smeltery.schemas import (
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    PRODUCT_DELIVERIES,
    SALES_DELIVERIES,
)
from tests.small_shop import SOURCE_FILES
from tests.support import add_rows, bag, write_sources


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == jobs().keys()


def test_load_merge_refresh_query_and_check(spark, tmp_path, capsys):
    def run_cli(*args) -> int:
        return main([*map(str, args), "--prefix", "cli_", "--run-time", "2025-01-01"])

    source = write_sources(tmp_path / "source", SOURCE_FILES)
    warehouse = tmp_path / "warehouse"
    (tmp_path / "source" / CUSTOMERS / "a.csv").rename(
        tmp_path / "source" / "people.csv"
    )
    assert run_cli("run", source, warehouse, "--feed", f"{CUSTOMERS}=people.*") == 0

    landing_dir = tmp_path / "inbox"
    batch_ts = datetime(2024, 11, 1)
    add_rows(
        landing_dir,
        CUSTOMER_DELIVERIES,
        [(2, "KD2", "Bo", "Reed", "S", "M", None, batch_ts)],
    )
    add_rows(
        landing_dir,
        PRODUCT_DELIVERIES,
        [(12, "CP-TN-P1", "Dome", 7, "T", date.max, None, batch_ts)],
    )
    add_rows(
        landing_dir,
        SALES_DELIVERIES,
        [("SO2", "P1", "2", *["20241008"] * 3, 9, 1, 9, batch_ts)],
    )
    assert run_cli("merge", landing_dir, warehouse) == run_cli("gold", warehouse) == 0

    query = """
        SELECT cst_firstname, product_name, sales_amount
        FROM fact_sales
        JOIN dim_customers USING (customer_key)
        JOIN dim_products USING (product_key)
        JOIN cli_silver.crm_cust_info ON cst_id = customer_id
    """
    run_cli("sql", warehouse, query, "--output", tmp_path / "answer")
    assert bag(pq.read_table(tmp_path / "answer")) == bag(
        [("Ada", "Dome", 50), ("Bo", "Dome", 9)]
    )

    assert run_cli("check", warehouse) == 0
    capsys.readouterr()
    run_cli("job", "monthly_sales_trend", warehouse)
    assert "2024-10-01" in capsys.readouterr().out

    # A full reload reverts to the extract, where one sale has no matching customer or product.
    assert run_cli("silver", warehouse) == run_cli("gold", warehouse) == 0
    assert run_cli("check", warehouse) == 1
