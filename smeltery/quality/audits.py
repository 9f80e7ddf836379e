"""Profile table contents to help define and validate cleansing rules."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from smeltery.functions import codes
from smeltery.functions.text import classify_line_breaks
from smeltery.operators.checks import value_counts
from smeltery.operators.joins import left_join, lookup
from smeltery.operators.profile import profile_columns
from smeltery.operators.shape import union_all
from smeltery.plans.gold import CUSTOMER_DIMENSION
from smeltery.plans.layers import Layers
from smeltery.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    MAX_TEXT_LENGTH,
    PRODUCTS,
)
from smeltery.scratch import checkpoint

_CODED_COLUMNS = (
    (CUSTOMERS, "cst_marital_status", codes.decode_marital_status),
    (CUSTOMERS, "cst_gndr", codes.decode_gender),
    (PRODUCTS, "prd_line", codes.decode_product_line),
    (DEMOGRAPHICS, "gen", codes.standardize_gender),
    (LOCATIONS, "cntry", codes.standardize_country),
)


def product_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from the bronze product table."""
    return Layers(spark, data_dir).bronze(PRODUCTS).limit(num_rows)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, exact distinct count, range and string length of every bronze column."""
    layers = Layers(spark, data_dir)
    return profile_columns(
        {table: layers.bronze(table) for table in BRONZE}, MAX_TEXT_LENGTH
    )


def line_break_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ERP table's last column, where source file line endings can be left behind."""
    layers = Layers(spark, data_dir)
    counts = union_all(
        value_counts(layers.bronze(table), BRONZE[table].names[-1:], "raw_value")
        for table in (DEMOGRAPHICS, LOCATIONS, CATEGORIES)
    )
    line_break_check = classify_line_breaks(col("raw_value")).alias("line_break_check")
    return counts.select("column_name", "raw_value", line_break_check, "row_count")


def code_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw code with its cleansed value to help identify unmapped variants."""
    layers = Layers(spark, data_dir)

    def audit_column(
        table: str, column: str, transform: Callable[[Column], Column]
    ) -> DataFrame:
        clean_value = transform(col("raw_value")).alias("clean_value")
        counts = value_counts(layers.bronze(table), [column], "raw_value")
        return counts.select("column_name", "raw_value", clean_value, "row_count")

    return union_all(audit_column(*column_spec) for column_spec in _CODED_COLUMNS)


def silver_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of each standardized column, with row counts."""
    layers = Layers(spark, data_dir)
    tables = {
        "cst_marital_status": layers.silver(CUSTOMERS),
        "prd_line": layers.silver(PRODUCTS),
        "gen": layers.silver(DEMOGRAPHICS),
        "cntry": layers.silver(LOCATIONS),
        "maintenance": layers.silver(CATEGORIES),
        "gender": layers.dimension_rows(CUSTOMER_DIMENSION),
    }
    domains = (
        value_counts(df, [column], "found_value") for column, df in tables.items()
    )
    return union_all(domains).orderBy("column_name", "found_value")


def gender_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by CRM and ERP gender, with the resolved gender and a conflict flag."""
    layers = Layers(spark, data_dir)
    crm_df = layers.silver(CUSTOMERS).selectExpr(
        "cst_key AS cid", "cst_gndr AS crm_gender"
    )
    erp_df = (
        layers.silver(DEMOGRAPHICS).selectExpr("cid", "gen AS erp_gender").distinct()
    )
    crm_gender = col("crm_gender")
    erp_gender = col("erp_gender")
    # The sources conflict if and only if the result depends on which one takes precedence.
    gender = codes.prefer_master_source(crm_gender, erp_gender)
    conflict = gender != codes.prefer_master_source(erp_gender, crm_gender)
    return (
        left_join(crm_df, lookup(checkpoint(erp_df), "cid"))
        .groupBy(crm_gender, erp_gender)
        .agg(
            gender.alias("gender"),
            conflict.alias("conflict"),
            count("*").alias("customers"),
        )
    )
