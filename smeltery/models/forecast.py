"""Forecast weekly demand top-down.

A single category's weekly sales are too noisy to estimate seasonality, so the recent level and the
seasonal index are estimated from the order lines of its whole family, such as Camping. Line counts
are more stable than units, which are sensitive to bulk orders. The family forecast is then
allocated using each category's historical units per family order line.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
)

from smeltery.functions.amounts import total
from smeltery.plans.layers import Layers

# Seasonal period and lookback window for the current level, both in weeks.
YEAR, QUARTER = 52, 13


def _sum_where(measure: str, condition: str) -> Column:
    return total(expr(f"if({condition}, {measure}, 0)"))


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    weeks: int = QUARTER,
) -> DataFrame:
    """Return forecast, actual and prior-year units per category and week.

    The forecast starts on the Monday of the week containing ``cutoff``.
    """
    if not 0 < weeks < YEAR:
        raise ValueError(f"weeks must lie between 1 and {YEAR - 1}, not {weeks}")
    forecast_start = lit(cutoff - timedelta(days=cutoff.weekday()))
    week = floor(datediff("order_date", forecast_start) / 7).alias("week")
    weekly_sales = (
        Layers(spark, data_dir)
        .star("order_date", "quantity", "category_id", "category")
        .filter("order_date IS NOT NULL AND quantity > 0 AND category IS NOT NULL")
        .groupBy("category_id", "category", week)
        .agg(F.sum("quantity").alias("units"), count("*").alias("lines"))
    )

    # Weeks are offsets from the cutoff: history is negative and ``ahead`` is the week to forecast.
    # The seasonal index compares a three-week window around the forecast week with the quarter
    # before the cutoff, using the corresponding periods of all prior years.
    same_weeks = f"week - ahead <= 1 - {YEAR} AND pmod(week - ahead + 1, {YEAR}) <= 2"
    same_quarter = f"week < -{YEAR} AND pmod(week, {YEAR}) >= {YEAR - QUARTER}"
    series = (
        weekly_sales.withColumn("ahead", explode(expr(f"sequence(0, {weeks - 1})")))
        .groupBy("category_id", "ahead")
        .agg(
            F.min(expr("if(week < 0, trim(category), NULL)")).alias("family"),
            _sum_where("units", "week = ahead").alias("actual_units"),
            _sum_where("units", f"week = ahead - {YEAR}").alias("last_year_units"),
            _sum_where("units", f"week BETWEEN -{YEAR} AND -1").alias("yearly_units"),
            _sum_where("lines", f"week BETWEEN -{YEAR} AND -1").alias("yearly_lines"),
            _sum_where("lines", f"week BETWEEN -{QUARTER} AND -1").alias("quarter_now"),
            _sum_where("lines", same_quarter).alias("quarter_then"),
            _sum_where("lines", same_weeks).alias("three_weeks_then"),
        )
        .filter("family IS NOT NULL")
    )

    def family_sum(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("family", "ahead"))

    # Add-one smoothing gives a family with no prior-year history a seasonal index of 1.
    seasonal_index = (family_sum("three_weeks_then") / 3 + 1) / (
        family_sum("quarter_then") / QUARTER + 1
    )
    level = family_sum("quarter_now") / QUARTER
    units_per_line = col("yearly_units") / greatest(family_sum("yearly_lines"), lit(1))
    return series.select(
        "category_id",
        date_add(forecast_start, col("ahead") * 7).alias("week_start"),
        "actual_units",
        "last_year_units",
        (level * seasonal_index * units_per_line).alias("forecast_units"),
    )
