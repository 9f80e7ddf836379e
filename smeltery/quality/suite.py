"""Post-load data quality suites for silver and gold. A failed check does not stop the others."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from smeltery.functions.amounts import is_inconsistent_sale, total
from smeltery.functions.dates import MIN_BIRTHDATE, is_bad_compact_date
from smeltery.functions.text import has_outer_spaces
from smeltery.operators.checks import (
    find_null_or_duplicate_keys,
    is_null_or_negative,
    count_violations,
)
from smeltery.operators.shape import any_of, union_all
from smeltery.plans.gold import DIMENSIONS
from smeltery.plans.layers import Layers
from smeltery.plans.silver import SALES_MEASURES
from smeltery.quality.checks import PRIMARY_KEYS, UNPADDED_COLUMNS
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEFAULT_RUN_TIME,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    SALES_DELIVERIES,
)


def _build_report(results: list[DataFrame]) -> DataFrame:
    return union_all(results).withColumn("passed", expr("violations = 0"))


def _count_untrimmed_rows(table: str) -> Column:
    return count_if(
        any_of(has_outer_spaces(col(name)) for name in UNPADDED_COLUMNS[table])
    )


def _build_row_checks(run_time: datetime) -> dict[str, dict[str, Column]]:
    """Build the checks that can run in a single scan of each silver table."""
    measures = [col(name) for name in SALES_MEASURES]
    birthdate = col("bdate")
    inconsistent_measures = when(is_inconsistent_sale(*measures), struct(*measures))
    invalid_birthdate = when(
        ~birthdate.between(MIN_BIRTHDATE, run_time.date()), birthdate
    )
    return {
        CUSTOMERS: {"customer_key_spaces": _count_untrimmed_rows(CUSTOMERS)},
        PRODUCTS: {
            "product_name_spaces": _count_untrimmed_rows(PRODUCTS),
            "product_cost": count_if(is_null_or_negative("prd_cost")),
            "product_period": count_if(expr("prd_end_dt < prd_start_dt")),
        },
        SALES: {
            "date_order": count_if(
                expr("sls_order_dt > least(sls_ship_dt, sls_due_dt)")
            ),
            "sales_identity": count_distinct(inconsistent_measures),
        },
        DEMOGRAPHICS: {"birthdate_range": count_distinct(invalid_birthdate)},
        CATEGORIES: {"category_spaces": _count_untrimmed_rows(CATEGORIES)},
    }


def _read_due_dates_as_text(layers: Layers, staged: bool) -> DataFrame:
    if staged:
        return layers.arrivals(SALES_DELIVERIES)
    return layers.bronze(SALES).selectExpr(
        "replace(string(sls_due_dt), '-') AS sls_due_dt"
    )


def silver_quality_report(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    staged: bool = True,
) -> DataFrame:
    """Return one row per silver check, with its violation count and pass/fail status.

    Due dates are validated in the staged sales, where they are still strings. If ``data_dir``
    has no staged sales, pass ``staged=False`` to validate the bronze due dates instead.
    """
    layers = Layers(spark, data_dir, run_time)
    row_checks = _build_row_checks(run_time)
    silver_dfs = {table: layers.silver(table) for table in row_checks}
    results = [
        count_violations(silver_dfs[table], checks)
        for table, checks in row_checks.items()
    ]
    for check_name, table in {"customer_id": CUSTOMERS, "product_id": PRODUCTS}.items():
        results.append(
            count_violations(
                find_null_or_duplicate_keys(silver_dfs[table], [PRIMARY_KEYS[table]]),
                {check_name: count("*")},
            )
        )
    due_date_checks = {"due_date": count_if(is_bad_compact_date(col("sls_due_dt")))}
    results.append(
        count_violations(_read_due_dates_as_text(layers, staged), due_date_checks)
    )
    return _build_report(results)


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dimension for 1..N surrogate keys, unique business keys and orphaned facts."""
    layers, results = Layers(spark, data_dir), []
    fact_df = layers.star(*(dimension.key for dimension in DIMENSIONS))
    for dimension in DIMENSIONS:
        dim_df = layers.dimension(dimension)
        key = dimension.key
        business_key = dimension.business_key
        row_count = dim_df.count()
        missing_key_count = row_count - count_distinct(
            when(col(key).between(1, row_count), col(key))
        )
        unmatched_df = fact_df.groupBy(key).count().join(dim_df, key, "left_anti")
        fact_checks = {
            f"fact_{key}_missing": total(when(isnull(key), col("count"))),
            f"fact_{key}_dangling": total(when(isnotnull(key), col("count"))),
        }
        results += [
            count_violations(dim_df, {f"{key}_sequence": missing_key_count}),
            count_violations(
                find_null_or_duplicate_keys(dim_df, [business_key]),
                {f"{business_key}_unique": count("*")},
            ),
            count_violations(unmatched_df, fact_checks),
        ]
    return _build_report(results)
