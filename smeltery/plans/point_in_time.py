"""Point-in-time join of sales to the product version valid on the order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from smeltery.operators.shape import select_and_rename
from smeltery.operators.versions import as_of_join, get_latest_per_key
from smeltery.plans.layers import Layers
from smeltery.schemas import PRODUCTS, SALES


def join_product_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return exactly one row per silver sales line, with its valid product version or nulls.

    The rebuilt validity intervals of a composite key are contiguous and the last is open-ended.
    After dropping versions valid for less than a day, an as-of join on the start date therefore
    finds the latest valid version, even if the product number belongs to several categories.
    """
    valid_versions = products.filter(
        "prd_start_dt <= coalesce(prd_end_dt, prd_start_dt)"
    )
    tiebreakers = [desc(name) for name in ("prd_id", "prd_cost", "cat_id")]
    versions = select_and_rename(
        get_latest_per_key(valid_versions, ["prd_key", "prd_start_dt"], tiebreakers),
        {
            "product_number": "prd_key",
            "product_id": "prd_id",
            "category_id": "cat_id",
            "version_start": "prd_start_dt",
            "unit_cost": "prd_cost",
        },
    )
    sales_lines = select_and_rename(
        sales,
        {
            "order_number": "sls_ord_num",
            "product_number": "sls_prd_key",
            "order_date": "sls_order_dt",
            "quantity": "sls_quantity",
            "sales_amount": "sls_sales",
        },
    )
    return as_of_join(
        sales_lines, versions, "product_number", "order_date", "version_start"
    )


def fact_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the product version and unit cost valid on its order date."""
    layers = Layers(spark, data_dir)
    return join_product_versions(layers.silver(SALES), layers.silver(PRODUCTS))
