"""Single-table checks. Most run on bronze and silver to show which issues survive cleansing."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DateType

from smeltery import schemas
from smeltery.functions.dates import DAYS_TO_SHIP, MIN_BIRTHDATE
from smeltery.operators import checks
from smeltery.operators.shape import union_with_label
from smeltery.plans.bronze import SALES_DATES
from smeltery.plans.layers import Layers
from smeltery.plans.silver import CUSTOMER_ATTRIBUTES, SALES_MEASURES
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEFAULT_RUN_TIME,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
)

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}

# Silver columns that should have no leading or trailing spaces, though cleansing doesn't trim them.
UNPADDED_COLUMNS = {
    CUSTOMERS: ("cst_key",),
    PRODUCTS: ("prd_nm",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}


def _check_bronze_and_silver(
    layers: Layers, table: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    violations = {
        "bronze": check(layers.bronze(table)),
        "silver": check(layers.silver(table)),
    }
    return union_with_label("layer", violations)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate customer and product IDs, with their row counts."""
    layers = Layers(spark, data_dir)

    def find_invalid_keys(table: str, key: str) -> DataFrame:
        violations = _check_bronze_and_silver(
            layers, table, lambda df: checks.find_null_or_duplicate_keys(df, [key])
        )
        return violations.withColumnRenamed(key, "id_value")

    violations = union_with_label(
        "table_name",
        {table: find_invalid_keys(table, key) for table, key in PRIMARY_KEYS.items()},
    )
    return violations.select("layer", "table_name", "id_value", "row_count")


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leading or trailing spaces in bronze customers and in untrimmed silver columns."""
    layers = Layers(spark, data_dir)
    bronze_violations = {
        CUSTOMERS: checks.find_untrimmed_values(
            layers.bronze(CUSTOMERS), CUSTOMER_ATTRIBUTES
        )
    }
    silver_violations = {
        table: checks.find_untrimmed_values(layers.silver(table), columns)
        for table, columns in UNPADDED_COLUMNS.items()
    }
    by_layer = {
        "bronze": union_with_label("table_name", bronze_violations),
        "silver": union_with_label("table_name", silver_violations),
    }
    return union_with_label("layer", by_layer)


def check_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions with a null or negative cost."""

    def check(products: DataFrame) -> DataFrame:
        violations = products.filter(checks.is_null_or_negative("prd_cost"))
        return violations.select("prd_id", "prd_key", "prd_start_dt", "prd_cost")

    return _check_bronze_and_silver(Layers(spark, data_dir), PRODUCTS, check)


def check_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions that end before they start (in silver, a duplicate start date)."""

    def check(products: DataFrame) -> DataFrame:
        violations = products.filter("prd_end_dt < prd_start_dt")
        return violations.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")

    return _check_bronze_and_silver(Layers(spark, data_dir), PRODUCTS, check)


def check_compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed or out-of-range staged yyyyMMdd values. Zero ("no date") is shown as null."""
    staged_df = Layers(spark, data_dir).arrivals(schemas.SALES_DELIVERIES)
    raw_value = col("raw_value")
    shown_value = when(~raw_value.rlike(r"\A *0+ *\z"), raw_value).alias("shown_value")
    violations = checks.find_invalid_compact_dates(staged_df, SALES_DATES)
    return violations.select("column_name", "raw_value", shown_value, "row_count")


def check_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose order, ship and due dates are not in chronological order."""
    date_pairs = {
        "order_after_ship": ("sls_order_dt", "sls_ship_dt"),
        "order_after_due": ("sls_order_dt", "sls_due_dt"),
        "ship_after_due": ("sls_ship_dt", "sls_due_dt"),
    }

    def check(sales: DataFrame) -> DataFrame:
        sales_lines = sales.select(
            "sls_ord_num", "sls_prd_key", "sls_cust_id", *SALES_DATES
        )
        return checks.find_out_of_order_dates(sales_lines, date_pairs)

    return _check_bronze_and_silver(Layers(spark, data_dir), SALES, check)


def check_sales_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distinct inconsistent combinations of amount, quantity and price, sorted."""

    def check(sales: DataFrame) -> DataFrame:
        return checks.find_inconsistent_amounts(sales, *SALES_MEASURES)

    return _check_bronze_and_silver(Layers(spark, data_dir), SALES, check).orderBy(
        "layer", *SALES_MEASURES
    )


def check_birthdate_range(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find birthdates before ``MIN_BIRTHDATE`` or after the run date."""

    def check(demographics: DataFrame) -> DataFrame:
        return checks.find_out_of_range_dates(
            demographics, "bdate", MIN_BIRTHDATE, run_time.date()
        )

    return _check_bronze_and_silver(
        Layers(spark, data_dir, run_time), DEMOGRAPHICS, check
    )


def check_sentinel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sentinel dates used for missing values in bronze, with each row's first column."""
    layers, violations = Layers(spark, data_dir), {}
    for table, schema in schemas.BRONZE.items():
        date_columns = [
            field.name for field in schema if isinstance(field.dataType, DateType)
        ]
        if date_columns:
            violations[table] = checks.find_sentinel_dates(
                layers.bronze(table), schema.names[0], date_columns
            )
    return union_with_label("table_name", violations)


def check_order_date_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze sales whose order date cleansing will change, with their actual days to ship."""
    sales = Layers(spark, data_dir).bronze(SALES)
    return checks.find_date_offset_mismatches(
        sales, "sls_order_dt", "sls_ship_dt", DAYS_TO_SHIP, "days_to_ship"
    )


def check_repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products listed more than once in an order, and count the exact duplicate lines."""
    sales = Layers(spark, data_dir).bronze(SALES)
    return checks.find_grain_violations(sales, ["sls_ord_num", "sls_prd_key"])
