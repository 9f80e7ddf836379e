"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from smeltery.files import Folder
from smeltery.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="smeltery-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that lasts until the application ends."""
    return Folder(spark, _get_checkpoint_root(spark)).temporary_child("smeltery-").path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream jobs can reuse the result."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as a temporary Parquet table.

    Use this in loops: a checkpoint inherits its plan's size estimate, which compounds with every
    join in every iteration, whereas a table resets the estimate to its actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
