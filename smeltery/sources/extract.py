"""Read an extract: a folder containing one ``<table>.parquet`` file or folder per raw table."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.files import Folder
from smeltery.schemas import INCREMENTAL_SCHEMAS, BRONZE

BATCH_SIZE_SETTING = "spark.smeltery.streamBatchBytes"
DEFAULT_BATCH_SIZE = 64 * 2**30

_SCHEMAS = {**BRONZE, **INCREMENTAL_SCHEMAS}


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(_SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table as a stream that picks up new files."""
    bytes_per_batch = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_SIZE))
    reader = spark.readStream.schema(_SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    name = f"{table}.parquet"
    if Folder(spark, f"{data_dir}/{name}").exists():
        return reader.parquet(f"{data_dir}/{name}")
    # A file stream can only watch a folder, so select a single file by filtering its parent.
    return reader.option("pathGlobFilter", name).parquet(data_dir)
