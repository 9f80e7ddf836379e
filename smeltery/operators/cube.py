"""Exact distinct counts with less row expansion than Spark's built-in plans."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from smeltery.functions.amounts import total


def cube_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Sequence[str],
    entity: str,
    name: str,
) -> DataFrame:
    """Compute a cube of the ``sums`` columns, with the distinct count of ``entity`` as ``name``.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first in the highest bit.

    A plain cube would shuffle every entity once per grouping set. Instead, one scan finds the set
    of finest-grain cells that each entity occurs in, which is bounded by the size of the cube.
    Entities with the same set count equally in every subtotal, so only distinct sets are expanded.
    """

    def sum_columns(columns: Sequence[str]) -> list[Column]:
        return [total(column).alias(column) for column in columns]

    def roll_up_cell(cell: Column) -> Column:
        masked_dimensions = (
            when(bit_get("rolled_up", lit(bit)) == 0, cell[dimension]).alias(dimension)
            for bit, dimension in enumerate(reversed(dimensions))
        )
        return struct(*masked_dimensions)

    # Only an entity's first row holds its count and full cell list. Every cell list therefore
    # starts with the cell that the row's sums belong to.
    entity_totals = df.groupBy(entity, *dimensions).agg(*sum_columns(sums))
    row_cell = struct(*dimensions)
    window = Window.partitionBy(entity).orderBy(*dimensions)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = isnotnull(entity) & (row_number().over(window) == 1)
    cells = when(is_first, collect_list(row_cell).over(full_window)).otherwise(
        array(row_cell)
    )
    with_cells = entity_totals.select(
        cells.alias("cells"), *sums, is_first.cast("int").alias(name)
    )
    cell_sets = with_cells.groupBy("cells").agg(*sum_columns([*sums, name]))

    expanded = cell_sets.withColumn(
        "rolled_up", explode(lit(list(range(2 ** len(dimensions)))))
    )
    subtotal_cells = posexplode(array_distinct(transform("cells", roll_up_cell)))
    cell_sums = (when(col("place") == 0, col(column)).alias(column) for column in sums)
    return (
        expanded.select("*", subtotal_cells.alias("place", "cell"))
        .select("rolled_up", "cell.*", *cell_sums, name)
        .groupBy("rolled_up", *dimensions)
        .agg(*sum_columns([*sums, name]))
    )


def aggregate_with_distinct(
    df: DataFrame,
    key: str,
    distinct: Mapping[str, str],
    **measures: tuple[Callable[[Column], Column], str],
) -> DataFrame:
    """Compute named distinct counts and measures such as ``(F.max, "day")`` for each key.

    Each measure's function must be able to re-aggregate its own partial results. Measures share
    the expanded rows of the first distinct count, avoiding the extra copy that Spark would make.
    """
    expanded = df.withColumn("_copy", explode(lit(list(range(len(distinct))))))

    def mask_column(copy_index: int, column: str) -> Column:
        return when(col("_copy") == copy_index, col(column))

    values = (
        mask_column(i, column).alias(name)
        for i, (name, column) in enumerate(distinct.items())
    )
    per_value = expanded.groupBy(key, *values).agg(
        *(
            agg_fn(mask_column(0, column)).alias(name)
            for name, (agg_fn, column) in measures.items()
        )
    )
    return per_value.groupBy(key).agg(
        *(count(name).alias(name) for name in distinct),
        *(agg_fn(col(name)).alias(name) for name, (agg_fn, _) in measures.items()),
    )
