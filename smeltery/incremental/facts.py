"""Sales fact table that is updated incrementally by merging delivered orders.

Every refresh reassigns the surrogate keys in the star schema's fact table. This separate table
has stable keys: customer keys come from the key map, and product keys from the first refresh.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.incremental.customer_keys import (
    get_key_map_table,
    merge_customer_keys,
    store_key_map,
)
from smeltery.incremental.sales import delivered_orders, replace_orders
from smeltery.operators.shape import add_audit_column
from smeltery.plans.gold import CUSTOMER_DIMENSION, PRODUCT_DIMENSION, fact_rows
from smeltery.plans.layers import Layers, read_stored_rules
from smeltery.schemas import (
    CUSTOMER_DELIVERIES,
    DELIVERED_AT,
    FACT_SALES,
    GOLD,
    SALES_DELIVERIES,
)
from smeltery.session import run_concurrently
from smeltery.sources.warehouse import Table, Warehouse


def get_stable_fact_table(warehouse: Warehouse) -> Table:
    """Return the stable fact table, which is partitioned by order month."""
    return warehouse.table("gold", "stable_fact_sales")


def _get_stable_products_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "stable_products")


def store_fact(warehouse: Warehouse, source: Layers) -> None:
    """Write the fact table from ``source``, plus its product dimension and key map (if missing)."""
    source = source.sized_for_sales()
    fact_df = add_audit_column(source.star(*GOLD[FACT_SALES].names), DELIVERED_AT, None)
    write_tasks = [
        partial(get_stable_fact_table(warehouse).stage_months, fact_df, "order_date"),
        partial(
            _get_stable_products_table(warehouse).replace,
            source.dimension(PRODUCT_DIMENSION),
        ),
    ]
    if not get_key_map_table(warehouse).exists():
        write_tasks.append(
            partial(store_key_map, warehouse, source.dimension(CUSTOMER_DIMENSION))
        )
    get_stable_fact_table(warehouse).commit(
        run_concurrently(warehouse.spark, write_tasks)[0]
    )


def merge_facts(
    warehouse: Warehouse,
    customer_deliveries_df: DataFrame,
    sales_deliveries_df: DataFrame,
) -> DataFrame:
    """Assign keys to new customers, upsert the delivered orders and return the fact table."""
    dimensions = {
        PRODUCT_DIMENSION: _get_stable_products_table(warehouse).read(),
        CUSTOMER_DIMENSION: merge_customer_keys(warehouse, customer_deliveries_df),
    }
    lines_df = delivered_orders(sales_deliveries_df)
    rules = read_stored_rules(warehouse)
    lookups = [
        d.for_sales(df, [d.key], rules).narrowed(lines_df)
        for d, df in dimensions.items()
    ]
    fact_df = fact_rows(lines_df, lookups, [*GOLD[FACT_SALES].names, DELIVERED_AT])
    return replace_orders(get_stable_fact_table(warehouse), fact_df, "order_number")


def fact_sales_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Initialize the fact table from ``data_dir`` if needed, then upsert the delivered orders."""
    layers = Layers(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    if not get_stable_fact_table(warehouse).exists():
        store_fact(warehouse, layers)
    return merge_facts(
        warehouse, *map(layers.arrivals, (CUSTOMER_DELIVERIES, SALES_DELIVERIES))
    )
