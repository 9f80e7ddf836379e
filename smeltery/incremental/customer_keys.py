"""Persistent mapping from customer id to a stable surrogate key that never changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.operators.ordering import add_surrogate_key
from smeltery.operators.shape import add_audit_column
from smeltery.plans.gold import CUSTOMER_DIMENSION
from smeltery.plans.layers import Layers
from smeltery.schemas import CUSTOMER_DELIVERIES, DELIVERED_AT
from smeltery.sources.warehouse import Table, Warehouse


def get_key_map_table(warehouse: Warehouse) -> Table:
    """Return the key map table. Its ``last_key`` label holds the highest assigned key."""
    return warehouse.table("gold", "customer_keys")


def store_key_map(warehouse: Warehouse, dimension: DataFrame) -> None:
    """Initialize the key map from a dimension, keeping the lowest key for each customer id."""
    keys_df = dimension.groupBy("customer_id").agg(
        F.min("customer_key").alias("customer_key")
    )
    [(last_key,)] = dimension.agg(F.max("customer_key")).collect()
    key_map_df = add_audit_column(keys_df, "first_delivered_at", None)
    get_key_map_table(warehouse).replace(key_map_df, last_key=last_key or 0)


def merge_customer_keys(warehouse: Warehouse, deliveries_df: DataFrame) -> DataFrame:
    """Assign surrogate keys to new customers in arrival order and return the full key map."""
    table = get_key_map_table(warehouse)
    last_key = table.contents().labels["last_key"]
    incoming_df = (
        deliveries_df.filter("cst_id IS NOT NULL")
        .groupBy(col("cst_id").alias("customer_id"))
        .agg(F.min(DELIVERED_AT).alias("first_delivered_at"))
    )
    existing_df = table.read()
    new_customers_df = incoming_df.join(existing_df, "customer_id", "left_anti")
    sort_cols = ["first_delivered_at", "customer_id"]
    new_keys_df = add_surrogate_key(
        new_customers_df, sort_cols, "customer_key", start=last_key + 1
    )
    if new_count := new_keys_df.count():
        table.append(
            table.stage(new_keys_df.select(*existing_df.columns)),
            last_key=last_key + new_count,
        )
    return table.read()


def customer_keys_stable(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Initialize the key map from ``data_dir`` if needed, then assign keys to new customers."""
    layers = Layers(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    if not get_key_map_table(warehouse).exists():
        store_key_map(warehouse, layers.dimension(CUSTOMER_DIMENSION))
    return merge_customer_keys(warehouse, layers.arrivals(CUSTOMER_DELIVERIES))
