"""Compute global row numbers and running totals without a single-partition sort.

Rows are range-partitioned into sorted runs. Each run is processed independently and then offset by
the total of the preceding runs, which requires only one value per run. The runs are checkpointed
because Spark samples the range bounds, so recomputing them would produce different bounds.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    zeroifnull,
)

from smeltery.scratch import checkpoint


def _assign_sorted_runs(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into sorted runs, adding ``_run`` and a zero-based ``_position`` within it."""
    # Breaking ties by source partition lets a large group of equal rows span several runs.
    with_origin = df.withColumn("_origin", spark_partition_id())
    partitioned = with_origin.repartitionByRange(*order_by, "_origin")
    runs = partitioned.sortWithinPartitions(*order_by).selectExpr(
        "* EXCEPT (_origin)",
        "spark_partition_id() AS _run",
        "monotonically_increasing_id() % shiftleft(1L, 33) AS _position",
    )
    return checkpoint(runs)


def _sum_preceding_runs(runs: DataFrame, amount: Column) -> Column:
    """Return a column with the sum of ``amount`` over all runs preceding the row's run."""
    totals = dict(runs.groupBy("_run").agg(F.sum(amount)).collect())
    ordered_totals = (totals.get(run) or 0 for run in range(max(totals, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_totals, initial=0)
    )
    return expr(f"array({offsets})[_run]")


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[Column | str], key_col: str, start: int = 1
) -> DataFrame:
    """Prepend a gapless surrogate key ``key_col``, numbered from ``start`` in the given order."""
    runs = _assign_sorted_runs(df, order_by)
    key = _sum_preceding_runs(runs, lit(1)) + col("_position") + start
    return runs.select(key.alias(key_col), *df.columns)


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each named integer amount."""
    runs = _assign_sorted_runs(df, order_by)
    window = Window.partitionBy("_run").orderBy("_position")
    totals = [
        (
            _sum_preceding_runs(runs, amount) + zeroifnull(F.sum(amount).over(window))
        ).alias(name)
        for name, amount in amounts.items()
    ]
    return runs.select(*df.columns, *totals)


def compute_quantile_bounds(
    df: DataFrame, measures: Sequence[Column], num_groups: int
) -> list[list[int]]:
    """Compute the exact quantiles that split each non-null integer measure into ``num_groups``.

    Bound ``k`` is the smallest value with at least ``k / num_groups`` of the rows at or below it.
    """
    row_count = df.count()
    if not row_count:
        return [[] for _ in measures]
    values = df.select(posexplode(array(*measures)).alias("measure", "value"))
    histogram = values.groupBy("measure", "value").count()
    cumulative = add_running_totals(
        histogram, ["measure", "value"], {"through": col("count")}
    )
    quantile_ranges = cumulative.selectExpr(
        "measure",
        "value",
        f"(through - count - measure * {row_count}L) * {num_groups} DIV {row_count} AS groups_before",
        f"(through - measure * {row_count}L) * {num_groups} DIV {row_count} AS groups_after",
    )
    bounds: list[list[int]] = [[] for _ in measures]
    for row in sorted(quantile_ranges.filter("groups_after > groups_before").collect()):
        bounds[row.measure] += [row.value] * (row.groups_after - row.groups_before)
    return [measure_bounds[:-1] for measure_bounds in bounds]
