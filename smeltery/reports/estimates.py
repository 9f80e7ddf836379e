"""Approximate dashboard metrics for very large fact tables, using fixed-size sketches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from smeltery.operators.shape import union_with_label
from smeltery.operators.skew import find_heavy_hitters
from smeltery.plans.layers import Layers
from smeltery.schemas import SALES
from smeltery.session import run_concurrently

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 75, 90, 99)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders by year and category, with subtotals and a total.

    HyperLogLog sketches are built per year and category, then merged to get the subtotals.
    """
    distinct_cols = {"buyers": "customer_id", "order_count": "order_number"}
    fact_df = Layers(spark, data_dir).star(
        "order_date", "category", *distinct_cols.values()
    )
    sketches_df = (
        fact_df.filter("order_date IS NOT NULL")
        .groupBy(year("order_date").alias("order_year"), "category")
        .agg(
            *(
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in distinct_cols.items()
            )
        )
    )
    grain = lit(["year_category", "year", "category", "total"])[
        grouping_id().cast("int")
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_cols
    ]
    cube_df = sketches_df.cube("order_year", "category").agg(
        grain.alias("grain"), *estimates
    )
    return cube_df.select("grain", "order_year", "category", *distinct_cols)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per year, using each order's earliest order date."""
    sales_df = Layers(spark, data_dir).silver(SALES)
    orders_df = (
        sales_df.dropna(subset=["sls_ord_num", "sls_order_dt", "sls_sales"])
        .groupBy("sls_ord_num")
        .agg(
            year(F.min("sls_order_dt")).alias("order_year"),
            F.sum("sls_sales").alias("value"),
        )
    )
    percentile_values = percentile_approx(
        "value", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    yearly_df = orders_df.groupBy("order_year").agg(
        count("*").alias("order_count"),
        map_from_arrays(lit(list(PERCENTILES)), percentile_values).alias("levels"),
    )
    percentiles_df = yearly_df.select(
        "*", explode("levels").alias("percentile_level", "order_value")
    )
    return percentiles_df.select(
        "order_year", "percentile_level", "order_count", "order_value"
    )


def approx_heavy_join_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find customer IDs and product numbers in at least ``min_share`` of the bronze sales lines.

    These hot keys, such as a catch-all account, cause join skew. A fixed-size sketch finds
    a small set of candidates, which are then counted exactly.
    """
    sales_df = Layers(spark, data_dir).bronze(SALES)
    key_cols = ["sls_cust_id", "sls_prd_key"]

    def find_hot_keys(column: str) -> DataFrame:
        return find_heavy_hitters(sales_df, column, min_share).selectExpr(
            "string(value) AS key_value",
            "row_count AS estimated_lines",
            "total_rows AS total_lines",
        )

    hot_key_dfs = run_concurrently(
        spark, [partial(find_hot_keys, column) for column in key_cols]
    )
    return union_with_label("column_name", dict(zip(key_cols, hot_key_dfs)))
