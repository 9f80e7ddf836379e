"""Read unquoted, delimited files with one header line, mapping fields to a schema by position.

:func:`read_strict` fails on the first malformed line. :class:`LineReader` followed by
:func:`parse_lines` keeps malformed lines and records a rejection reason, which Spark's CSV reader
can't do: it silently drops whitespace-only lines and doesn't report why a line was rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructType

from smeltery.functions.convert import safe_cast
from smeltery.operators.shape import any_of, conform_schema
from smeltery.schemas import MAX_TEXT_LENGTH
from smeltery.session import create_child_session

# Rejection reasons, in order of precedence.
FIELD_COUNT = "field_count"
BAD_TYPE = "bad_type"
TOO_LONG = "too_long"


def read_strict(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    line_separator: str | None = None,
) -> DataFrame:
    """Read delimited files into ``schema``, failing on malformed lines. Empty fields are null."""
    df = spark.read.csv(
        path,
        schema,
        sep=separator,
        lineSep=line_separator,
        header=True,
        quote="",
        mode="FAILFAST",
    )
    return conform_schema(df, schema, MAX_TEXT_LENGTH)


class LineReader:
    """Reads text files in parallel, skipping their headers without a shuffle.

    Text scans don't expose line numbers, but rows are numbered within a task. This reader uses its
    own session in which each task reads at most one file split, so a header is the first row of a
    task whose split starts at byte 0. Execute the resulting DataFrames directly: on the right side
    of another session's join or union, they would be planned with that session's settings.
    """

    def __init__(self, spark: SparkSession, piece_bytes: int = 128 * 2**20):
        self._session = create_child_session(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": str(piece_bytes),
                "spark.sql.files.openCostInBytes": str(piece_bytes),
                "spark.sql.files.maxPartitionNum": str(2**31 - 1),
            },
        )

    def read(self, path: str) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for every non-header line at ``path``."""
        lines_df = self._session.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_name",
            "value AS line_text",
            "_metadata.file_block_start AS piece_start",
            "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS row_no",
        )
        # Spark returns the file name URI-encoded.
        decoded = "url_decode(replace(file_name, '+', '%2B'))"
        return lines_df.filter("piece_start > 0 OR row_no > 0").selectExpr(
            f"if(contains(file_name, '%'), {decoded}, file_name) AS file_name",
            "line_text",
        )


def parse_lines(
    df: DataFrame,
    schema: StructType,
    separator: str = ",",
    max_length: int = MAX_TEXT_LENGTH,
) -> DataFrame:
    """Add the parsed ``schema`` columns and a rejection ``reason``, which is null for valid lines.

    One trailing CR is stripped from ``line_text``, and lines that are then empty are dropped.
    Empty fields become null and are valid for any type; other strings are preserved verbatim.
    """
    pattern = separator if separator in ",;\t" else rf"\Q{separator}\E"
    line_text = expr(
        "left(line_text, length(line_text) - int(endswith(line_text, char(13))))"
    )
    # Using a generator expression splits each line only once. As a plain column, the split
    # would be re-evaluated for every field reference in a downstream filter.
    split_df = (
        df.filter(~col("line_text").isin("", "\r"))
        .withColumn("line_text", line_text)
        .withColumn("_fields", explode(array(split("line_text", pattern))))
    )
    values, type_errors, length_errors = [], [], []
    for position, column in enumerate(schema):
        raw_value = expr(f"nullif(get(_fields, {position}), '')")
        values.append(safe_cast(raw_value, column.dataType).alias(column.name))
        if isinstance(column.dataType, StringType):
            length_errors.append(length(column.name) > max_length)
        else:
            type_errors.append(isnotnull(raw_value) & isnull(column.name))
    reason = (
        when(size("_fields") != len(schema), FIELD_COUNT)
        .when(any_of(type_errors), BAD_TYPE)
        .when(any_of(length_errors), TOO_LONG)
    )
    return split_df.select("*", *values).select(
        *df.columns, *schema.names, reason.alias("reason")
    )
