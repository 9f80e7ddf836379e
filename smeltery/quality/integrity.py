"""Cross-table referential integrity checks for orphan keys and join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from smeltery.functions.amounts import total
from smeltery.functions.keys import normalize_key
from smeltery.operators.checks import count_rows_by_key
from smeltery.operators.joins import left_join, lookup, find_orphan_rows
from smeltery.operators.shape import union_with_label
from smeltery.operators.skew import add_group_aggregate
from smeltery.plans.gold import PRODUCT_DIMENSION
from smeltery.plans.layers import Layers
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.scratch import checkpoint
from smeltery.session import create_small_task_session


def _read_erp_tables(layers: Layers) -> dict[str, DataFrame]:
    return {
        "demographic_rows": layers.silver(DEMOGRAPHICS),
        "location_rows": layers.silver(LOCATIONS),
    }


def check_customer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that duplicate ERP IDs would fan out, using key counts instead of the join."""
    layers = Layers(spark, data_dir)
    key_counts = count_rows_by_key(_read_erp_tables(layers), "cid").selectExpr(
        "cid AS cst_key",
        "demographic_rows",
        "location_rows",
        "greatest(demographic_rows, 1) * greatest(location_rows, 1) AS joined_rows",
    )
    duplicate_keys = lookup(checkpoint(key_counts.filter("joined_rows > 1")), "cst_key")
    customers = layers.silver(CUSTOMERS).select("cst_id", "cst_key")
    return left_join(customers, duplicate_keys).filter("joined_rows IS NOT NULL")


def crm_erp_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers that are missing or duplicated in the CRM or either ERP feed.

    ``near_match`` flags numbers that differ from another only in padding or case.
    """
    layers = Layers(spark, data_dir)
    crm_df = layers.silver(CUSTOMERS).selectExpr("cst_key AS cid")
    tables = {"crm_rows": crm_df, **_read_erp_tables(layers)}
    key_counts = checkpoint(
        count_rows_by_key(tables, "cid").withColumn("loose", normalize_key(col("cid")))
    )
    variant_counts = add_group_aggregate(
        key_counts, ["loose"], "spellings", F.sum, lit(1), spread_by="cid"
    )
    return variant_counts.filter(
        " OR ".join(f"{column} != 1" for column in tables)
    ).selectExpr("cid AS customer_number", *tables, "spellings > 1 AS near_match")


def orphan_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions whose category is known to be missing from the ERP category table."""
    layers = Layers(spark, data_dir)
    versions = layers.silver(PRODUCTS).select("prd_id", "cat_id", "prd_key", "prd_nm")
    return find_orphan_rows(versions, layers.bronze(CATEGORIES), "cat_id", "id")


def check_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product numbers in the dimension and the revenue overstated by the fan-out."""
    layers = Layers(spark, data_dir)
    duplicate_products = (
        layers.dimension_rows(PRODUCT_DIMENSION)
        .filter("product_number IS NOT NULL")
        .groupBy("product_number")
        .agg(
            count("*").alias("dimension_rows"),
            count_distinct("category_id").alias("category_ids"),
        )
        .filter("dimension_rows > 1")
    )
    sales_by_product = (
        layers.silver(SALES)
        .groupBy(col("sls_prd_key").alias("product_number"))
        .agg(count("*").alias("lines"), F.sum("sls_sales").alias("amount"))
    )
    return duplicate_products.join(
        sales_by_product, "product_number", "left"
    ).selectExpr(
        *duplicate_products.columns,
        "zeroifnull(lines) AS sales_lines",
        "zeroifnull(amount) * (dimension_rows - 1) AS overstated_amount",
    )


def check_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs and product numbers in sales with no dimension row, with sales totals."""
    layers = Layers(create_small_task_session(spark), data_dir)
    sales = layers.silver(SALES)

    def find_orphan_keys(key_column: str, dimension_keys: DataFrame) -> DataFrame:
        # Pre-aggregate to one row per key to avoid skew in the join.
        sales_by_key = sales.groupBy(col(key_column).alias("source_key")).agg(
            count("*").alias("line_count"),
            total("sls_sales").alias("sales_amount"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
        # Use a left join and filter, since Spark would push an anti join below the aggregation.
        flagged_keys = dimension_keys.toDF("source_key").withColumn(
            "is_known", lit(True)
        )
        joined_df = sales_by_key.join(flagged_keys.hint("merge"), "source_key", "left")
        unmatched_df = joined_df.filter("is_known IS NULL").drop("is_known")
        return unmatched_df.withColumn("source_key", col("source_key").cast("string"))

    product_numbers = layers.current_products().select("prd_key").distinct()
    return union_with_label(
        "dimension",
        {
            "customer": find_orphan_keys("sls_cust_id", layers.customer_ids()),
            "product": find_orphan_keys("sls_prd_key", product_numbers),
        },
    )
