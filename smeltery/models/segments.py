"""Segment customers using k-means on recency, frequency and monetary (RFM) metrics."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, greatest, lit, log1p, stddev_pop

from smeltery.plans.layers import Layers
from smeltery.reports.customers import compute_rfm_metrics
from smeltery.schemas import DEFAULT_RUN_TIME
from smeltery.scratch import checkpoint
from smeltery.session import run_concurrently, create_small_task_session

MEASURES = ("recency_days", "order_count", "sales_amount")

# K-means can converge to a poor local optimum, so try several seeds and keep the best fit.
SEEDS = (1, 2, 3, 4)


def _fit_best_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The points are distinct, so random initialization yields exactly k centroids. The default
        # initialization favours outliers, and fails if it happens to find fewer than k.
        kmeans = KMeans(k=segments, initMode="random", tol=0.01, maxIter=50, seed=seed)
        return kmeans.setWeightCol("weight").setPredictionCol("segment").fit(points)

    models = run_concurrently(
        points.sparkSession, [partial(fit, seed) for seed in SEEDS]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 5,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return each buyer's recency, order count, sales amount and zero-based ``segment``.

    The metrics are log-transformed and standardized so that neither their scale nor a few very
    large accounts dominate the clustering.
    """
    rfm = checkpoint(
        compute_rfm_metrics(
            Layers(create_small_task_session(spark), data_dir), run_time.date()
        )
    )
    log_cols = [log1p(greatest(name, lit(0))) for name in MEASURES]
    [stats] = rfm.agg(*(array(avg(col), stddev_pop(col)) for col in log_cols)).collect()
    scaled_cols = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features = rfm.withColumn("features", array_to_vector(array(*scaled_cols)))
    points = checkpoint(features.groupBy("features").agg(count("*").alias("weight")))
    segments = min(segments, points.count())
    if segments < 2:
        return rfm.withColumn("segment", lit(0))
    return (
        _fit_best_kmeans(points, segments)
        .transform(features)
        .select(*rfm.columns, "segment")
    )
