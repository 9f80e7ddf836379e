"""Build the gold star schema from silver tables: two dimensions and the sales fact.

No deduplication is applied. Duplicate lookup keys fan out dimension rows, and duplicate business
keys in a dimension fan out sales lines; the quality checks report both cases.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from smeltery.functions.codes import prefer_master_source
from smeltery.operators.joins import Lookup, left_join, lookup
from smeltery.operators.ordering import add_surrogate_key
from smeltery.operators.shape import select_and_rename
from smeltery.operators.versions import get_current_versions
from smeltery.plans.silver import Rules
from smeltery.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD
from smeltery.session import run_concurrently


@dataclass(frozen=True)
class Dimension:
    """Defines a dimension's surrogate key ordering and its join key to the sales lines."""

    name: str
    key: str
    business_key: str
    sales_column: str
    key_order: tuple[str, ...]

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add surrogate keys starting at 1. New rows can shift the keys between refreshes."""
        return add_surrogate_key(df, self.key_order, self.key)

    def own(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` present in this dimension's schema."""
        return [column for column in columns if column in GOLD[self.name].names]

    def for_sales(self, df: DataFrame, columns: Sequence[str], rules: Rules) -> Lookup:
        """Build a lookup that enriches silver sales lines with the given dimension columns."""
        lookup_df = df.select(col(self.business_key).alias(self.sales_column), *columns)
        return lookup(lookup_df, self.sales_column, fold=partial(self.fold, rules))

    def fold(self, rules: Rules, business_key: Column) -> Column:
        """Return the join expression for a business key, applying collation rules to strings."""
        is_string = GOLD[self.name][self.business_key].dataType == StringType()
        return rules.fold(business_key) if is_string else business_key


CUSTOMER_DIMENSION = Dimension(
    name=DIM_CUSTOMERS,
    key="customer_key",
    business_key="customer_id",
    sales_column="sls_cust_id",
    key_order=("customer_id", "country", "gender", "birthdate"),
)
PRODUCT_DIMENSION = Dimension(
    name=DIM_PRODUCTS,
    key="product_key",
    business_key="product_number",
    sales_column="sls_prd_key",
    key_order=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
)
DIMENSIONS = (PRODUCT_DIMENSION, CUSTOMER_DIMENSION)

# The fact columns plus the dimension attributes that analysts use most.
WIDE_SALES_COLUMNS = (
    *GOLD[FACT_SALES].names,
    *("customer_id", "country", "marital_status", "gender", "birthdate"),
    *(
        "product_number",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
)


def build_customer_dimension(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Build the customer dimension without surrogate keys. CRM gender takes precedence over ERP."""
    erp_tables = [
        demographics.selectExpr("cid AS cst_key", "bdate", "gen"),
        locations.selectExpr("cid AS cst_key", "cntry"),
    ]
    lookup_tasks = [
        partial(lookup, df, "cst_key", fold=rules.fold) for df in erp_tables
    ]
    lookups = run_concurrently(customers.sparkSession, lookup_tasks)
    enriched_df = left_join(customers, *lookups).withColumn(
        "gender", prefer_master_source(col("cst_gndr"), col("gen"))
    )
    return select_and_rename(
        enriched_df,
        {
            "customer_id": "cst_id",
            "customer_number": "cst_key",
            "first_name": "cst_firstname",
            "last_name": "cst_lastname",
            "country": "cntry",
            "marital_status": "cst_marital_status",
            "gender": "gender",
            "birthdate": "bdate",
            "create_date": "cst_created_date",
        },
    )


def build_product_dimension(
    products: DataFrame, categories: DataFrame, rules: Rules
) -> DataFrame:
    """Build the product dimension from current product versions, without surrogate keys."""
    category_attributes = categories.selectExpr(
        "id AS cat_id", "cat", "subcat", "maintenance"
    )
    current_products = get_current_versions(products, "prd_end_dt")
    return select_and_rename(
        left_join(
            current_products, lookup(category_attributes, "cat_id", fold=rules.fold)
        ),
        {
            "product_id": "prd_id",
            "product_number": "prd_key",
            "product_name": "prd_nm",
            "category_id": "cat_id",
            "category": "cat",
            "subcategory": "subcat",
            "maintenance": "maintenance",
            "cost": "prd_cost",
            "product_line": "prd_line",
            "start_date": "prd_start_dt",
        },
    )


def fact_rows(
    sales: DataFrame, lookups: Sequence[Lookup], columns: Sequence[str]
) -> DataFrame:
    """Join silver sales to lookups from ``Dimension.for_sales`` and apply the gold column names."""
    renamed_df = left_join(sales, *lookups).withColumnsRenamed(
        {
            "sls_ord_num": "order_number",
            "sls_order_dt": "order_date",
            "sls_ship_dt": "shipping_date",
            "sls_due_dt": "due_date",
            "sls_sales": "sales_amount",
            "sls_quantity": "quantity",
            "sls_price": "price",
        }
    )
    return renamed_df.select(*columns)


def denormalize_fact(
    read_table: Callable[[str], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Select fact and dimension columns from an existing star schema, one row per fact row.

    ``read_table`` loads a table by name. Only dimensions with requested attributes are joined.
    """
    lookups = []
    for dimension in DIMENSIONS:
        attributes = [
            column for column in dimension.own(columns) if column != dimension.key
        ]
        if attributes:
            dimension_df = read_table(dimension.name).select(dimension.key, *attributes)
            lookups.append(lookup(dimension_df, dimension.key))
    # Run shuffle joins first, while the rows are still narrow.
    lookups.sort(key=lambda dimension_lookup: dimension_lookup.small)
    return left_join(read_table(FACT_SALES), *lookups).select(*columns)
