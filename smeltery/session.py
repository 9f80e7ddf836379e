"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Performance tuning for large runs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every child session recompiles the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sales rows expand to at least 10x their on-disk size in a sort or a hash table.
SMALL_TASK_BYTES = 16 * 2**20

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` overrides them."""
    builder = SparkSession.builder.appName("smeltery")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the parent's config plus ``settings``, without modifying the parent."""
    child = spark.newSession()
    runtime_overrides = dict(spark.conf.getAll.items() - child.conf.getAll.items())
    for key, value in {**runtime_overrides, **settings}.items():
        child.conf.set(key, value)
    return child


def create_small_task_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a child session with capped partition sizes for memory-intensive jobs."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_settings = {
        name: str(min(parse_bytes(spark.conf.get(name)), SMALL_TASK_BYTES))
        for name in _TASK_SIZE_SETTINGS
    }
    return create_child_session(spark, {**size_settings, **(settings or {})})


def read_in_small_partitions(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call a shuffle-free ``scan`` in a session that uses small partitions for joins and sorts.

    AQE coalesces small shuffle partitions, but doesn't split join partitions if all are too large.
    The session therefore uses at least as many shuffle partitions as the scan has tasks.
    """
    session = create_small_task_session(spark)
    df = scan(session)
    num_partitions = max(get_shuffle_partitions(spark), df.rdd.getNumPartitions())
    session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    return df


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently so that small jobs can use task slots left idle by large ones.

    Results are in input order. If an action fails, the others finish before its error is raised.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
