"""Reconcile row counts and revenue across layers to find dropped, modified or duplicated data."""

from datetime import datetime
from functools import partial
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, trunc

from smeltery.functions.amounts import total
from smeltery.operators.checks import value_counts
from smeltery.operators.joins import Lookup, left_join
from smeltery.operators.shape import union_with_label, union_all
from smeltery.plans.gold import DIMENSIONS, Dimension
from smeltery.plans.layers import Layers
from smeltery.plans.silver import cleanse, build_sales_repair_exprs
from smeltery.schemas import BRONZE, DEFAULT_RUN_TIME, FACT_SALES, SALES
from smeltery.scratch import checkpoint
from smeltery.session import run_concurrently


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every bronze, silver and gold table."""
    layers = Layers(spark, data_dir)
    tables = [
        *(("bronze", name, layers.bronze(name)) for name in BRONZE),
        *(("silver", name, layers.silver(name)) for name in BRONZE),
        *(
            ("gold", dimension.name, layers.dimension_rows(dimension))
            for dimension in DIMENSIONS
        ),
        ("gold", FACT_SALES, layers.star()),
    ]
    return union_all(
        df.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for layer, name, df in tables
    )


def cleansing_impact(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the values in each column that the silver cleansing rules fill, nullify or rewrite.

    Unchanged columns are omitted. A spike between consecutive loads usually means
    that a source has changed its format.
    """
    layers = Layers(spark, data_dir)

    def count_changes(table: str) -> DataFrame:
        bronze_df = layers.bronze(table)
        cleansed_df = cleanse(
            table, bronze_df.withColumn("raw", struct("*")), run_time.date()
        )
        change_types_df = cleansed_df.selectExpr(
            *(
                f"""CASE WHEN raw.{name} <=> {name} THEN NULL
                         WHEN raw.{name} IS NULL THEN 'filled'
                         WHEN {name} IS NULL THEN 'nulled'
                         ELSE 'rewritten' END AS {name}""" for name in bronze_df.columns
            )
        )
        return value_counts(
            change_types_df, bronze_df.columns, "change", where=isnotnull("change")
        )

    return union_with_label(
        "table_name", {table: count_changes(table) for table in BRONZE}
    )


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and revenue across layers by ship month, including repair counts."""
    layers = Layers(spark, data_dir)
    repair_flags = {
        name: (~repair_expr.eqNullSafe(col(name))).cast("int")
        for name, repair_expr in build_sales_repair_exprs().items()
    }
    bronze_df = layers.bronze(SALES).withColumns(
        {
            "bronze_lines": lit(1),
            "bronze_amount": col("sls_sales"),
            "amounts_repaired": repair_flags["sls_sales"],
            "prices_repaired": repair_flags["sls_price"],
            "dates_repaired": repair_flags["sls_order_dt"],
        }
    )
    if layers.is_stored("silver", SALES) or layers.is_stored("gold", FACT_SALES):
        silver_df = layers.silver(SALES).selectExpr(
            "sls_ship_dt", "sls_sales AS silver_amount"
        )
        fact_df = layers.star("shipping_date", "sales_amount").selectExpr(
            "shipping_date AS sls_ship_dt",
            "1 AS fact_rows",
            "sales_amount AS fact_amount",
        )
        combined_df = union_all([bronze_df, silver_df, fact_df])
    else:
        combined_df = _add_silver_and_fact_values(bronze_df, layers)
    measures = [
        *("bronze_lines", "bronze_amount", "silver_amount"),
        *("amounts_repaired", "prices_repaired", "dates_repaired"),
        *("fact_rows", "fact_amount"),
    ]
    by_month = combined_df.groupBy(trunc("sls_ship_dt", "month").alias("ship_month"))
    return by_month.agg(*(total(name).alias(name) for name in measures))


def _add_silver_and_fact_values(bronze_df: DataFrame, layers: Layers) -> DataFrame:
    """Derive the silver and fact measures for each bronze sales line in a single scan."""

    def build_fanout_lookup(dimension: Dimension) -> Lookup:
        join_key = dimension.fold(layers.rules, col(dimension.business_key))
        key_counts_df = (
            layers.dimension_rows(dimension)
            .groupBy(join_key.alias(dimension.business_key))
            .count()
        )
        duplicate_keys_df = key_counts_df.filter("count > 1").withColumnRenamed(
            "count", dimension.name
        )
        return dimension.for_sales(
            checkpoint(duplicate_keys_df), [dimension.name], layers.rules
        )

    lookups = run_concurrently(
        layers.spark, [partial(build_fanout_lookup, d) for d in DIMENSIONS]
    )
    fanout = prod(coalesce(dimension.name, lit(1)) for dimension in DIMENSIONS)
    amount = build_sales_repair_exprs()["sls_sales"]
    return left_join(bronze_df, *lookups).withColumns(
        {"silver_amount": amount, "fact_rows": fanout, "fact_amount": amount * fanout}
    )
