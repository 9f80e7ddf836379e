"""Accept valid sales lines and quarantine invalid ones, recording the checks they failed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from smeltery.functions.amounts import is_inconsistent_sale
from smeltery.functions.text import concat_matching_names
from smeltery.operators.joins import left_join, membership
from smeltery.plans.layers import Layers
from smeltery.plans.silver import SALES_MEASURES
from smeltery.schemas import LOAD_TIMESTAMP, SALES
from smeltery.session import create_child_session, run_concurrently
from smeltery.sources.warehouse import Warehouse

ACCEPTED, QUARANTINE = "accepted", "quarantine"

# Maps each destination to its (layer, table name).
DESTINATIONS = {
    ACCEPTED: ("silver", "accepted_sales"),
    QUARANTINE: ("quarantine", "failed_sales"),
}

# Without a concurrent writer per destination, each task sorts its rows by destination first.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(DESTINATIONS) + 1)
}


def validate_sales(layers: Layers) -> DataFrame:
    """Return each silver sales line with its ``destination`` and any ``failed_checks``."""
    product_numbers = layers.current_products().select("prd_key")
    key_lookups = run_concurrently(
        layers.spark,
        [
            partial(membership, layers.customer_ids(), "sls_cust_id", "has_customer"),
            partial(membership, product_numbers, "sls_prd_key", "has_product"),
        ],
    )
    dates_in_order = expr("sls_order_dt <= sls_ship_dt AND sls_order_dt <= sls_due_dt")
    failed_checks = concat_matching_names(
        {
            "amount": is_inconsistent_sale(*map(col, SALES_MEASURES)),
            "customer": isnull("has_customer"),
            "dates": ~dates_in_order.eqNullSafe(True),
            "product": isnull("has_product"),
        }
    )
    sales = layers.silver(SALES).drop(LOAD_TIMESTAMP)
    validated_df = left_join(sales, *key_lookups).withColumn(
        "failed_checks", failed_checks
    )
    destination = when(isnull("failed_checks"), ACCEPTED).otherwise(QUARANTINE)
    return validated_df.select(
        *sales.columns, destination.alias("destination"), "failed_checks"
    )


def sales_quality_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the accepted and quarantined sales tables in one pass and return their union."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = {
        destination: warehouse.table(*name)
        for destination, name in DESTINATIONS.items()
    }
    validated_df = validate_sales(
        Layers(create_child_session(spark, _CONCURRENT_WRITER_SETTINGS), data_dir)
    )
    staged = tables[ACCEPTED].stage(validated_df, split_by=col("destination"))
    warehouse.commit(
        {table: staged.only([destination]) for destination, table in tables.items()}
    )
    return tables[ACCEPTED].read().union(tables[QUARANTINE].read())
