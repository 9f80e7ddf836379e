"""Conform DataFrames to their declared schemas and union them."""

import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, raise_error, when
from pyspark.sql.types import StringType, StructType


def conform_schema(
    df: DataFrame, schema: StructType, max_length: int | None = None
) -> DataFrame:
    """Select, order and cast columns to ``schema``. Strings over ``max_length`` raise an error."""
    columns: list[Column | str] = []
    for field in schema:
        check_length = max_length is not None and isinstance(field.dataType, StringType)
        if df.schema[field.name].dataType == field.dataType and not check_length:
            columns.append(field.name)
            continue
        value = col(field.name).cast(field.dataType)
        if check_length:
            error = raise_error(f"{field.name} holds more than {max_length} characters")
            value = when(length(value) > max_length, error).otherwise(value)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns; ``column_mapping`` maps each new name to the old one."""
    return df.selectExpr(
        *(f"`{old}` AS `{new}`" for new, old in column_mapping.items())
    )


def add_audit_column(df: DataFrame, name: str, timestamp: datetime | None) -> DataFrame:
    """Add a constant wall-clock timestamp column, which is null if ``timestamp`` is None."""
    return df.withColumn(
        name, lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    nulls = (f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema)
    return spark.range(1).filter("false").selectExpr(*nulls)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))
