"""Monitor nightly feeds for missing deliveries and volume anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    last,
    lit,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from smeltery.operators.shape import union_with_label
from smeltery.plans.layers import Layers
from smeltery.schemas import (
    CUSTOMER_DELIVERIES,
    DELIVERED_AT,
    PRODUCT_DELIVERIES,
    SALES_DELIVERIES,
)
from smeltery.scratch import checkpoint

# A row count is anomalous if it is off by more than this factor from the preceding window's mean.
VOLUME_ANOMALY_FACTOR = 2
BASELINE_WINDOW_DAYS = 7


def delivery_calendar(
    spark: SparkSession, data_dir: str, until: date | None = None
) -> DataFrame:
    """Return row counts per table and date, with a ``verdict``: missing, low, high or usual.

    All tables share one date spine, from the earliest delivery to the latest, or to ``until``.
    This flags feeds that stop or never arrive, which row-level checks cannot detect. The baseline
    volume only includes dates with a delivery.
    """
    layers = Layers(spark, data_dir)
    delivery_date = to_date(DELIVERED_AT).alias("night")
    tables = [CUSTOMER_DELIVERIES, PRODUCT_DELIVERIES, SALES_DELIVERIES]
    deliveries = union_with_label(
        "table_name",
        {table: layers.arrivals(table).select(delivery_date) for table in tables},
    )
    daily_counts = checkpoint(deliveries.groupBy("table_name", "night").count())

    end_date = coalesce(lit(until), F.max("night")).alias("last")
    date_range = daily_counts.agg(F.min("night").alias("first"), end_date).filter(
        "first <= last"
    )
    date_spine = date_range.select(explode(sequence("first", "last")).alias("night"))
    calendar = date_spine.select(explode(lit(tables)).alias("table_name"), "night")

    table_window = Window.partitionBy("table_name").orderBy("night")
    rolling_avg = avg("count").over(
        table_window.rowsBetween(1 - BASELINE_WINDOW_DAYS, 0)
    )
    preceding_window = table_window.rowsBetween(Window.unboundedPreceding, -1)
    counts_with_avg = daily_counts.withColumn("recent", rolling_avg)
    volumes = calendar.join(counts_with_avg, calendar.columns, "left").select(
        *calendar.columns,
        zeroifnull("count").alias("row_count"),
        last("recent", ignorenulls=True).over(preceding_window).alias("usual_rows"),
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count * VOLUME_ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * VOLUME_ANOMALY_FACTOR, "high")
        .otherwise("usual")
    )
    return volumes.withColumn("verdict", status)
