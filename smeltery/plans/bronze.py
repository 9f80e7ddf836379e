"""Bronze layer: parse source lines and staged text into typed, uncleansed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, col, isnull, when
from pyspark.sql.types import LongType

from smeltery.functions.convert import parse_compact_date, safe_cast
from smeltery.operators.shape import any_of
from smeltery.schemas import FEEDS, SALES, SALES_DELIVERIES
from smeltery.sources.delimited import parse_lines
from smeltery.sources.extract import read_extract

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Load outcomes for a data line, and the reason code for dropped lines.
LOADED = "loaded"
REJECTED = "rejected"
DROPPED = "dropped"
NO_ORDER_DATE = "no_order_date"


def convert_sales(staged: DataFrame) -> DataFrame:
    """Cast the customer id and yyyyMMdd dates of staged sales. Invalid values become null."""
    dates = {name: parse_compact_date(col(name)) for name in SALES_DATES}
    return staged.withColumns(
        {"sls_cust_id": safe_cast(col("sls_cust_id"), LongType()), **dates}
    )


def get_dated_sales(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Convert staged sales and drop rows without a valid order date.

    With ``strict``, an invalid ship or due date on a retained row raises instead of becoming null.
    """
    if strict:
        order_date, *other_dates = (col(name) for name in SALES_DATES)
        has_invalid_date = any_of(
            raw.isNotNull() & parse_compact_date(raw).isNull() for raw in other_dates
        )
        passes_check = parse_compact_date(order_date).isNull() | ~has_invalid_date
        staged = staged.filter(
            assert_true(passes_check, "Invalid ship or due date").isNull()
        )
    return convert_sales(staged).filter("sls_order_dt IS NOT NULL")


def sales_staging_convert(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the staged sales deliveries as typed rows, dropping those without a valid order date."""
    return get_dated_sales(read_extract(spark, data_dir, SALES_DELIVERIES), strict)


def data_lines(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Select one feed's lines, excluding headers, from a table of raw source file lines."""
    filtered = feed_lines.filter((col("feed") == feed) & (col("line_no") != 1))
    return filtered.select("file_name", "line_text")


def classify_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's lines into bronze columns, with an ``outcome`` and any failure ``reason``."""
    parsed = parse_lines(lines, FEEDS[feed])
    if feed == SALES:
        drop_reason = when(isnull("sls_order_dt"), NO_ORDER_DATE)
        parsed = convert_sales(parsed).withColumn(
            "reason", coalesce("reason", drop_reason)
        )
    outcome = (
        when(isnull("reason"), LOADED)
        .when(col("reason") == NO_ORDER_DATE, DROPPED)
        .otherwise(REJECTED)
    )
    return parsed.withColumn("outcome", outcome)
