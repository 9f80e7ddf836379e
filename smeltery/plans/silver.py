"""Bronze-to-silver cleansing, with one function for each of the six tables."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, trim, zeroifnull

from smeltery import schemas
from smeltery.functions import codes, keys
from smeltery.functions.amounts import repair_price, repair_sales
from smeltery.functions.dates import derive_order_date, null_future_date
from smeltery.functions.text import strip_carriage_return
from smeltery.operators.shape import add_audit_column, conform_schema
from smeltery.operators.versions import get_latest_per_key, rebuild_validity_intervals

# Raw columns that break ties between records with the same date, in priority order. They cover
# everything that reaches silver, so the result is deterministic regardless of input order.
CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
PRODUCT_ATTRIBUTES = ("prd_nm", "prd_cost", "prd_line")

SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


@dataclass(frozen=True)
class Rules:
    """Options for a silver load, which also apply to the downstream star schema.

    With ``keep_unmapped_countries``, unmapped countries keep their name instead of becoming
    null. With ``collated_keys``, string key comparisons ignore ASCII case and trailing spaces.
    """

    keep_unmapped_countries: bool = False
    collated_keys: bool = False

    def fold(self, key: Column) -> Column:
        """Return the comparison expression for a string key. Stored values are unaffected."""
        return keys.collated_key(key) if self.collated_keys else key


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Trim customer names and decode marital status and gender, keeping every row."""
    return customers.withColumns(
        {
            "cst_firstname": trim("cst_firstname"),
            "cst_lastname": trim("cst_lastname"),
            "cst_marital_status": codes.decode_marital_status(
                col("cst_marital_status")
            ),
            "cst_gndr": codes.decode_gender(col("cst_gndr")),
        }
    )


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Drop null IDs, deduplicate to the latest record per customer, and standardize values."""
    latest_first = [desc_nulls_last("cst_created_date"), *CUSTOMER_ATTRIBUTES]
    valid_df = raw.filter("cst_id IS NOT NULL")
    return standardize_customers(get_latest_per_key(valid_df, ["cst_id"], latest_first))


def cleanse_products(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Cleanse every product version, splitting its composite key and rebuilding its end date.

    Versions are partitioned by the composite key, so a product number that belongs to two
    categories has two separate histories.
    """
    tiebreakers = ["prd_id", *PRODUCT_ATTRIBUTES, "prd_key"]
    composite_key = col("prd_key")
    versions = raw.withColumn("_history", rules.fold(composite_key))
    rebuilt_df = rebuild_validity_intervals(
        versions, ["_history"], "prd_start_dt", "prd_end_dt", tiebreakers
    )
    return rebuilt_df.drop("_history").withColumns(
        {
            "cat_id": keys.extract_category_id(composite_key),
            "prd_key": keys.extract_product_number(composite_key),
            "prd_cost": zeroifnull("prd_cost"),
            "prd_line": codes.decode_product_line(col("prd_line")),
        }
    )


def build_sales_repair_exprs() -> dict[str, Column]:
    """Map each repairable sales column to its repair expression over the raw columns."""
    measures = [col(name) for name in SALES_MEASURES]
    return {
        "sls_order_dt": derive_order_date(col("sls_ship_dt")),
        "sls_sales": repair_sales(*measures),
        "sls_price": repair_price(*measures),
    }


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Repair the order date, amount and price of sales lines, keeping every row."""
    return raw.withColumns(build_sales_repair_exprs())


def cleanse_demographics(raw: DataFrame, today: date) -> DataFrame:
    """Convert IDs to the CRM format, null out future birthdates and standardize gender."""
    return raw.withColumns(
        {
            "cid": keys.strip_key_prefix(col("cid")),
            "bdate": null_future_date(col("bdate"), today),
            "gen": codes.standardize_gender(col("gen")),
        }
    )


def cleanse_locations(raw: DataFrame, keep_unmapped: bool = False) -> DataFrame:
    """Convert IDs to the CRM format and standardize country names."""
    return raw.withColumns(
        {
            "cid": keys.remove_key_separators(col("cid")),
            "cntry": codes.standardize_country(col("cntry"), keep_unmapped),
        }
    )


def cleanse_categories(raw: DataFrame) -> DataFrame:
    """Strip the carriage return that file ingestion leaves in the last column."""
    return raw.withColumn("maintenance", strip_carriage_return(col("maintenance")))


def cleanse(
    name: str, raw: DataFrame, today: date, rules: Rules = Rules()
) -> DataFrame:
    """Apply the cleansing rules for table ``name``. Extra columns pass through unchanged."""
    transforms = {
        schemas.CUSTOMERS: cleanse_customers,
        schemas.PRODUCTS: partial(cleanse_products, rules=rules),
        schemas.SALES: cleanse_sales,
        schemas.DEMOGRAPHICS: partial(cleanse_demographics, today=today),
        schemas.CATEGORIES: cleanse_categories,
        schemas.LOCATIONS: partial(
            cleanse_locations, keep_unmapped=rules.keep_unmapped_countries
        ),
    }
    return transforms[name](raw)


def build_silver_table(
    name: str, raw: DataFrame, run_time: datetime, rules: Rules
) -> DataFrame:
    """Cleanse table ``name``, add the load timestamp and conform it to its silver schema."""
    cleansed_df = cleanse(name, raw, run_time.date(), rules)
    timestamped_df = add_audit_column(cleansed_df, schemas.LOAD_TIMESTAMP, run_time)
    return conform_schema(timestamped_df, schemas.SILVER[name])
