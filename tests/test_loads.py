"""Test full loads from CSV files, including failures and restarts. All records are synthetic."""

from datetime import date, datetime

import pytest
from smeltery.plain_sql import statement
from smeltery.plans.bronze import get_dated_sales
from smeltery.quality.suite import gold_quality_report, silver_quality_report
from smeltery.reports.adhoc import gold_adhoc_sql
from smeltery.reports.sales import monthly_sales_trend, sales_cube
from smeltery.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES, STAGED_SALES
from tests.small_shop import SOURCE_FILES
from tests.support import bag, write_sources

RUN_TIME = datetime(2024, 6, 1, 3)

FIRST_SALE = (
    "SO1",
    1,
    1,
    date(2024, 3, 3),
    date(2024, 3, 10),
    date(2024, 3, 15),
    50,
    2,
    25,
)
BUYER = (1, "Germany", "Married", "Female", date(1980, 5, 6))
TENT = ("P1", "Camping", "Tents", "Yes", 0, "Road")
UNMATCHED_SALE = ("SO2", None, None, None, None, None, 51, 2, 25, *[None] * 11)
EXPECTED_STAR = bag([(*FIRST_SALE, *BUYER, *TENT), UNMATCHED_SALE])


@pytest.fixture
def source_dir(tmp_path) -> str:
    return write_sources(tmp_path / "source", SOURCE_FILES)


def test_strict_date_parsing_validates_only_retained_rows(spark):
    def create_staged_df(*date_rows: tuple):
        rows = [("SO1", "P1", "1", *sale_dates, 1, 1, 1) for sale_dates in date_rows]
        return spark.createDataFrame(rows, STAGED_SALES)

    staged_df = create_staged_df(("20240301", None, "20240315"), ("0", "tbd", "tbd"))
    assert get_dated_sales(staged_df, strict=True).count() == 1
    with pytest.raises(Exception, match="Invalid ship or due date"):
        get_dated_sales(
            create_staged_df(("20240301", None, "tbd")), strict=True
        ).count()
