"""Ad hoc SQL queries over the published layers."""

import re

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.gold import load_gold
from smeltery.schemas import FACT_SALES, GOLD
from smeltery.session import create_small_task_session
from smeltery.sources.views import CATALOG_LOCK
from smeltery.sources.warehouse import LAYERS, Warehouse

# Ad hoc joins are not salted, so force AQE to split skewed partitions.
_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Matches either a string literal (left unchanged) or the schema qualifier of a gold table.
_GOLD_SCHEMA = re.compile(
    rf"""(['"])(?:\\.|(?!\1).)*\1|`?\bgold`?(?=\.`?(?:{'|'.join(GOLD)})\b)""",
    re.IGNORECASE,
)

REVENUE_BY_COUNTRY_AND_LINE = """
SELECT c.country, p.product_line, count(DISTINCT f.order_number) AS order_count,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
FROM fact_sales AS f
LEFT JOIN dim_customers AS c ON f.customer_key = c.customer_key
LEFT JOIN dim_products AS p ON f.product_key = p.product_key
GROUP BY c.country, p.product_line
"""


def run_sql(
    warehouse: Warehouse, statement: str, layers: tuple[str, ...] = LAYERS
) -> DataFrame:
    """Publish the current state of the layers and run a Spark SQL statement.

    The star schema is rebuilt first if it is older than silver. Its tables can be referenced
    unqualified or as ``gold.<table>``, regardless of the warehouse prefix.
    """
    if warehouse.table(
        "gold", FACT_SALES
    ).exists() and FACT_SALES not in warehouse.current("gold"):
        load_gold(warehouse)
    session = create_small_task_session(warehouse.spark, _SKEW_JOIN_SETTINGS)
    with CATALOG_LOCK:
        for layer in layers:
            warehouse.publish(layer)
        schema = f"`{warehouse.schema_name('gold')}`"
        session.catalog.setCurrentDatabase(schema)
        return session.sql(
            _GOLD_SCHEMA.sub(lambda m: m[0] if m[1] else schema, statement)
        )


def gold_adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = REVENUE_BY_COUNTRY_AND_LINE
) -> DataFrame:
    """Run a query against ``dim_customers``, ``dim_products`` and ``fact_sales``.

    If ``data_dir`` has no up-to-date star schema, one is first built in a scratch warehouse.
    Non-query statements are rejected.
    """
    warehouse = Warehouse(spark, data_dir, prefix=None)
    if FACT_SALES not in warehouse.current("gold"):
        warehouse = Warehouse.scratch(spark)
        load_gold(warehouse, data_dir)
    # Wrap the statement in parentheses so that anything other than a query fails to parse.
    return run_sql(
        warehouse, f"(\n{statement.rstrip().removesuffix(';')}\n)", ("gold",)
    )
