"""Predict repeat purchases using logistic regression on recency and frequency features.

The model trains on historical customer snapshots whose outcomes are already known at the cutoff.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    datediff,
    explode,
    expr,
    lit,
    log,
    log1p,
)

from smeltery.plans.layers import Layers
from smeltery.reports.customers import get_dated_customer_sales, filter_known_customers
from smeltery.scratch import checkpoint

# Days added to a buyer's active period so that a single order doesn't inflate the purchase rate.
_PURCHASE_RATE_SMOOTHING_DAYS = 90


def _build_customer_snapshots(
    layers: Layers, cutoff: date, horizon_days: int
) -> DataFrame:
    """Snapshot buyers at the cutoff (``days_back`` 0), one horizon earlier and one year earlier."""
    # The set of order dates is bounded by the calendar, regardless of a buyer's order line count.
    order_ages = collect_set(datediff(lit(cutoff), "sls_order_dt")).alias("ages")
    buyers = filter_known_customers(
        get_dated_customer_sales(layers).groupBy("customer_id").agg(order_ages), layers
    )
    days_back = sorted({0, horizon_days, max(horizon_days, 364)})
    snapshots = buyers.withColumn("days_back", explode(lit(days_back))).selectExpr(
        "customer_id",
        "days_back",
        "filter(transform(ages, age -> age - days_back), age -> age > 0) AS past",
        f"exists(ages, age -> days_back - age BETWEEN 0 AND {horizon_days - 1}) AS bought_again",
    )
    return snapshots.filter("size(past) > 0").selectExpr(
        "* EXCEPT (past)",
        "array_min(past) AS recency_days",
        "array_max(past) AS tenure_days",
        "size(past) AS order_days",
        "size(filter(past, age -> age <= 182)) AS last_half_year",
        "size(filter(past, age -> age <= 364)) AS last_year",
    )


def _build_feature_vector() -> Column:
    purchase_rate = expr(
        f"order_days / (tenure_days - recency_days + {_PURCHASE_RATE_SMOOTHING_DAYS})"
    )
    missed_orders = purchase_rate * col("recency_days")
    count_cols = (
        "recency_days",
        "tenure_days",
        "order_days",
        "last_half_year",
        "last_year",
    )
    return array_to_vector(
        array(*map(log1p, count_cols), log(purchase_rate), log1p(missed_orders))
    )


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 4, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Predict the ``probability`` that each pre-cutoff buyer orders again within the horizon.

    ``bought_again`` in the result is the actual outcome, which is never used for training.
    """
    snapshots = checkpoint(
        _build_customer_snapshots(Layers(spark, data_dir), cutoff, horizon_days)
    )
    features = snapshots.withColumn("features", _build_feature_vector())
    training = features.filter("days_back > 0").withColumn(
        "label", expr("double(bought_again)")
    )
    current = features.filter("days_back = 0")
    [(num_examples, num_positives)] = training.selectExpr(
        "count(*)", "count_if(bought_again)"
    ).collect()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training)
        current = model.transform(current)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    columns = ["customer_id", "recency_days", "bought_again"]
    return current.select(*columns, probability.alias("probability"))
