"""Test that approximate results are within their stated error bounds."""

from collections import Counter

import pytest

from smeltery.plain_sql import statement
from smeltery.quality.audits import product_preview
from smeltery.reports import estimates
from tests.support import bag, run_duckdb_sql


@pytest.fixture(params=["sample", "dirty_extract", "empty_extract"])
def data_dir(request) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    return request.getfixturevalue(request.param)


def test_heavy_join_keys_match_exact_counts(spark, data_dir):
    sql = (
        "SELECT sls_cust_id::VARCHAR AS sls_cust_id, sls_prd_key FROM crm_sales_details"
    )
    sales = run_duckdb_sql(data_dir, sql)
    assert bag(estimates.approx_heavy_join_keys(spark, data_dir)) == bag(
        (column, key, row_count, len(sales))
        for column in sales.column_names
        for key, row_count in Counter(sales[column].to_pylist()).items()
        if row_count >= 0.0075 * len(sales)
    )


def test_preview_returns_up_to_ten_source_rows(spark, data_dir):
    products = bag(run_duckdb_sql(data_dir, "SELECT * FROM crm_prd_info"))
    preview = bag(product_preview(spark, data_dir))
    assert preview.total() == min(10, products.total()) and preview <= products
