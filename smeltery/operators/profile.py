"""Exact column statistics for whole tables.

All tables are unpivoted to a common schema: the column's ``position`` among all columns, and its
value as either ``number`` or ``text``, whichever preserves its sort order. Each table is therefore
scanned once, and a single shuffle computes the value counts for all columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from smeltery.operators.shape import union_all

# SQL templates for the ``number`` and ``text`` columns, by data type.
_CELL_SQL = {
    "string": "bigint(NULL), `{}`",
    "date": "bigint(unix_date(`{}`)), string(NULL)",
    "int": "bigint(`{}`), string(NULL)",
    "bigint": "`{}`, string(NULL)",
}


def _unpivot_columns(df: DataFrame, first_position: int) -> DataFrame:
    cells = [
        f"{position}, {_CELL_SQL[dtype].format(name)}"
        for position, (name, dtype) in enumerate(df.dtypes, start=first_position)
    ]
    return df.selectExpr(
        f"stack({len(cells)}, {', '.join(cells)}) AS (position, number, text)"
    )


def _format_min_max_sql(agg_name: str) -> str:
    """Build SQL that formats the ``min`` or ``max`` value as a string."""
    date_sql = f"string(date_from_unix_date(int({agg_name}_number)))"
    return f"coalesce({agg_name}_text, if(kind = 'date', {date_sql}, string({agg_name}_number)))"


def profile_columns(tables: Mapping[str, DataFrame], max_length: int) -> DataFrame:
    """Return one row per column with row, null and distinct counts, min/max and string lengths."""
    columns, unpivoted = [], []
    for table, df in tables.items():
        unpivoted.append(_unpivot_columns(df, first_position=len(columns)))
        columns += [
            f"struct('{table}', '{name}', '{dtype}')" for name, dtype in df.dtypes
        ]

    counts = union_all(unpivoted).groupBy("position", "number", "text").count()
    all_positions = counts.sparkSession.range(len(columns)).selectExpr(
        "int(id) AS position"
    )
    aggregates = [
        "sum(count) AS row_count",
        "sum(count) FILTER (WHERE number IS NULL AND text IS NULL) AS null_count",
        "count(number) + count(text) AS distinct_count",
        "min(number) AS min_number",
        "max(number) AS max_number",
        "min(text) AS min_text",
        "max(text) AS max_text",
        "max(length(text)) AS max_length",
        f"sum(count) FILTER (WHERE length(text) > {max_length}) AS over_length_count",
    ]
    column_metadata = expr(f"array(array({', '.join(columns)})[position])")
    return (
        union_all([counts, all_positions])
        .groupBy("position")
        .agg(*map(expr, aggregates))
        .select("*", inline(column_metadata).alias("table_name", "column_name", "kind"))
        .selectExpr(
            "table_name",
            "column_name",
            "zeroifnull(row_count) AS row_count",
            "zeroifnull(null_count) AS null_count",
            "distinct_count",
            f"{_format_min_max_sql('min')} AS min_value",
            f"{_format_min_max_sql('max')} AS max_value",
            "max_length",
            "if(kind = 'string', zeroifnull(over_length_count), NULL) AS over_length_count",
        )
    )
