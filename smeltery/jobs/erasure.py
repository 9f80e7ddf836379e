"""Erase customers from the bronze, silver and gold layers and anonymize their sales.

Quarantined records and the internal tables of streaming and merge jobs are not covered.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from smeltery.functions.amounts import total
from smeltery.functions.keys import (
    normalize_key,
    remove_key_separators,
    strip_key_prefix,
)
from smeltery.jobs.refresh import first_load
from smeltery.jobs.run_log import Run
from smeltery.operators.joins import Lookup, left_join, membership
from smeltery.operators.shape import union_all
from smeltery.schemas import (
    CUSTOMERS,
    DEFAULT_RUN_TIME,
    DELETIONS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOCATIONS,
    SALES,
)
from smeltery.session import run_concurrently
from smeltery.sources.extract import read_extract
from smeltery.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ANONYMOUS_KEY = -1

# The column that identifies the customer in each affected table.
_FEED_CUSTOMER_COLUMNS = {
    CUSTOMERS: "cst_id",
    SALES: "sls_cust_id",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
}
_CUSTOMER_COLUMNS_BY_LAYER = {
    "bronze": _FEED_CUSTOMER_COLUMNS,
    "silver": _FEED_CUSTOMER_COLUMNS,
    "gold": {DIM_CUSTOMERS: "customer_key", FACT_SALES: "customer_key"},
}
_AMOUNT_COLUMNS = {SALES: "sls_sales", FACT_SALES: "sales_amount"}


def erase_customers(warehouse: Warehouse, customer_ids_df: DataFrame) -> list[str]:
    """Erase the customers listed in a single-column DataFrame from a loaded warehouse.

    Deletes their customer records, plus the ERP rows matching their customer numbers unless a
    remaining customer shares the number. Their sales get a null customer id, or ``ANONYMOUS_KEY``
    in the fact table. Other keys are unchanged. All tables are committed atomically, so the job
    is safe to rerun or restart.

    Previous table versions are deleted if the same ``warehouse`` instance wrote them. Directories
    written by other runs are returned, and the erasure is not complete until they are purged.
    """
    with Run(warehouse, "erase_customers").running():
        transforms = _build_erasure_transforms(
            warehouse, _build_erasure_lookup(customer_ids_df)
        )
        tables = [warehouse.table(*name) for name in transforms]
        update_tasks = [
            partial(t.stage_update, fn) for t, fn in zip(tables, transforms.values())
        ]
        staged = dict(zip(tables, run_concurrently(warehouse.spark, update_tasks)))

        gold_contents = warehouse.current("gold")
        if FACT_SALES in gold_contents:
            # Gold is updated with silver, so record the new silver versions to keep it current.
            versions = warehouse.silver_stamps()
            versions |= {
                t.name: c.stamp for t, c in staged.items() if t.layer == "silver"
            }
            staged[warehouse.table("gold", DIM_PRODUCTS)] = gold_contents[DIM_PRODUCTS]
            staged |= {
                t: c.labelled(silver=versions)
                for t, c in staged.items()
                if t.layer == "gold"
            }
        warehouse.commit(staged)
        for layer in _CUSTOMER_COLUMNS_BY_LAYER:
            warehouse.publish(layer)
        paths_to_purge = warehouse.discard_replaced(tables)
    for path in paths_to_purge:
        logger.warning("Purge this earlier copy to complete the erasure: %s", path)
    return paths_to_purge


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply the deletion requests in ``data_dir`` and summarize the remaining rows per customer.

    If the warehouse is empty, it is first loaded from ``data_dir``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    first_load(data_dir, warehouse, run_time)
    erase_customers(
        warehouse, read_extract(spark, data_dir, DELETIONS).select("cst_id")
    )
    customer_refs_df = union_all(
        warehouse.table(layer, name)
        .read()
        .selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            f"string({column}) AS customer_ref",
            f"bigint({_AMOUNT_COLUMNS.get(name, 0)}) AS amount",
        )
        for layer, columns in _CUSTOMER_COLUMNS_BY_LAYER.items()
        for name, column in columns.items()
    )
    return customer_refs_df.groupBy("layer", "table_name", "customer_ref").agg(
        count("*").alias("row_count"), total("amount").alias("sales_total")
    )


def _build_erasure_lookup(keys_df: DataFrame) -> Lookup:
    return membership(keys_df, "_subject", "_erased")


def _flag_erased_rows(rows: DataFrame, subject: Column, erased: Lookup) -> DataFrame:
    return left_join(rows.withColumn("_subject", subject), erased)


def _drop_erased_rows(subject: Column, erased: Lookup, rows: DataFrame) -> DataFrame:
    return (
        _flag_erased_rows(rows, subject, erased)
        .filter("_erased IS NULL")
        .select(*rows.columns)
    )


def _mask_erased_values(
    column: str, erased: Lookup, value: int | None, rows: DataFrame
) -> DataFrame:
    masked = when(isnull("_erased"), col(column)).otherwise(value)
    return (
        _flag_erased_rows(rows, col(column), erased)
        .withColumn(column, masked)
        .select(*rows.columns)
    )


def _build_erasure_transforms(
    warehouse: Warehouse, erased_ids: Lookup
) -> dict[tuple[str, str], Callable]:
    """Map each affected (layer, table) pair to the transform that applies the erasure to it."""
    cst_id = col("cst_id")
    customer_number = normalize_key(col("cst_key"))
    cid = col("cid")
    bronze_df, silver_df = (
        warehouse.table(layer, CUSTOMERS).read() for layer in ("bronze", "silver")
    )
    candidate_numbers_df = (
        _flag_erased_rows(union_all([bronze_df, silver_df]), cst_id, erased_ids)
        .filter("_erased")
        .select(customer_number)
    )
    retained_numbers_df = _drop_erased_rows(cst_id, erased_ids, silver_df).select(
        customer_number
    )
    erased_numbers = _build_erasure_lookup(
        candidate_numbers_df.subtract(retained_numbers_df)
        .toDF("number")
        .filter("number != ''")
    )

    dimension_df = _flag_erased_rows(
        warehouse.table("gold", DIM_CUSTOMERS).read(), col("customer_id"), erased_ids
    )
    erased_keys = _build_erasure_lookup(
        dimension_df.filter("_erased").select("customer_key")
    )

    def erase_bronze_customers(rows: DataFrame) -> DataFrame:
        return _drop_erased_rows(
            when(cst_id.isNull(), customer_number),
            erased_numbers,
            _drop_erased_rows(cst_id, erased_ids, rows),
        )

    def erase_dim_customers(rows: DataFrame) -> DataFrame:
        identified_df = rows.filter(col("customer_key") != ANONYMOUS_KEY)
        anonymous_df = warehouse.spark.range(ANONYMOUS_KEY, ANONYMOUS_KEY + 1).toDF(
            "customer_key"
        )
        return union_all(
            [
                _drop_erased_rows(col("customer_id"), erased_ids, identified_df),
                anonymous_df,
            ]
        )

    return {
        ("bronze", CUSTOMERS): erase_bronze_customers,
        ("bronze", SALES): partial(
            _mask_erased_values, "sls_cust_id", erased_ids, None
        ),
        ("bronze", DEMOGRAPHICS): partial(
            _drop_erased_rows, normalize_key(strip_key_prefix(cid)), erased_numbers
        ),
        ("bronze", LOCATIONS): partial(
            _drop_erased_rows, normalize_key(remove_key_separators(cid)), erased_numbers
        ),
        ("silver", CUSTOMERS): partial(_drop_erased_rows, cst_id, erased_ids),
        ("silver", SALES): partial(
            _mask_erased_values, "sls_cust_id", erased_ids, None
        ),
        ("silver", DEMOGRAPHICS): partial(
            _drop_erased_rows, normalize_key(cid), erased_numbers
        ),
        ("silver", LOCATIONS): partial(
            _drop_erased_rows, normalize_key(cid), erased_numbers
        ),
        ("gold", DIM_CUSTOMERS): erase_dim_customers,
        ("gold", FACT_SALES): partial(
            _mask_erased_values, "customer_key", erased_keys, ANONYMOUS_KEY
        ),
    }
