"""Read any layer from a data directory containing either a warehouse or a raw extract."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery import schemas
from smeltery.operators.joins import Lookup, find_duplicate_rows
from smeltery.operators.versions import get_current_versions
from smeltery.plans import gold
from smeltery.plans.silver import Rules, build_silver_table
from smeltery.scratch import checkpoint
from smeltery.session import run_concurrently, read_in_small_partitions
from smeltery.sources.extract import read_extract
from smeltery.sources.warehouse import Warehouse


def read_stored_rules(warehouse: Warehouse) -> Rules:
    """Return the rules used to load the silver layer, or the defaults if none are stored."""
    products = warehouse.table("silver", schemas.PRODUCTS)
    return (
        Rules(**products.contents().labels.get("rules", {}))
        if products.exists()
        else Rules()
    )


class Layers:
    """Reads each table from storage if available, otherwise derives it from the upstream layer.

    Checks, reports and models read through this class, so they need only a scan on a loaded
    warehouse and also work on an extract that has not been loaded yet. Stale gold tables are
    ignored, so results are always consistent with silver.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_time: datetime = schemas.DEFAULT_RUN_TIME,
        rules: Rules | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_time = run_time
        self._warehouse = Warehouse(spark, data_dir)
        self.rules = rules or read_stored_rules(self._warehouse)
        self._numbered: dict[str, DataFrame] = {}

    def _in_session(self, spark: SparkSession) -> "Layers":
        return Layers(spark, self.data_dir, self.run_time, self.rules)

    def sized_for_sales(self) -> "Layers":
        """Return a copy whose session uses small partitions to join and sort sales lines."""
        sales = read_in_small_partitions(
            self.spark, lambda spark: self._in_session(spark).silver(schemas.SALES)
        )
        return self._in_session(sales.sparkSession)

    def is_stored(self, layer: str, name: str) -> bool:
        """Return whether the table exists in the warehouse and, for gold, is up to date."""
        if layer == "gold":
            return name in self._warehouse.current("gold")
        return self._warehouse.table(layer, name).exists()

    def _read(self, layer: str, name: str) -> DataFrame:
        return self._warehouse.table(layer, name).read()

    def has_arrivals(self, name: str) -> bool:
        """Return whether the data directory contains the named delivery feed."""
        return self._warehouse.folder.holds(f"{name}.parquet")

    def arrivals(self, name: str) -> DataFrame:
        """Read a delivery feed from the top level of the data directory."""
        return read_extract(self.spark, self.data_dir, name)

    def bronze(self, name: str) -> DataFrame:
        """Read a bronze table, falling back to the raw extract if it is not stored."""
        if self.is_stored("bronze", name):
            return self._read("bronze", name)
        return read_extract(self.spark, self.data_dir, name)

    def silver(self, name: str) -> DataFrame:
        """Read a silver table, deriving it from bronze if it is not stored."""
        if self.is_stored("silver", name):
            return self._read("silver", name).select(*schemas.SILVER[name].names)
        return build_silver_table(name, self.bronze(name), self.run_time, self.rules)

    def customer_ids(self) -> DataFrame:
        """Return distinct non-null customer IDs. Cleansing preserves them, so it is skipped."""
        has_silver = self.is_stored("silver", schemas.CUSTOMERS)
        customers = (
            self.silver(schemas.CUSTOMERS)
            if has_silver
            else self.bronze(schemas.CUSTOMERS)
        )
        return customers.selectExpr("cst_id AS customer_id").dropna().distinct()

    def current_products(self) -> DataFrame:
        """Return the current (open-ended) silver product versions."""
        return get_current_versions(self.silver(schemas.PRODUCTS), "prd_end_dt")

    def derive_dimension(self, dimension: gold.Dimension) -> DataFrame:
        """Build a dimension from the current silver data, without surrogate keys."""
        if dimension is gold.PRODUCT_DIMENSION:
            sources = (schemas.PRODUCTS, schemas.CATEGORIES)
            return gold.build_product_dimension(*map(self.silver, sources), self.rules)
        sources = (schemas.CUSTOMERS, schemas.DEMOGRAPHICS, schemas.LOCATIONS)
        return gold.build_customer_dimension(*map(self.silver, sources), self.rules)

    def dimension_rows(self, dimension: gold.Dimension) -> DataFrame:
        """Return a dimension without its surrogate key, avoiding a global sort if it is derived."""
        if self.is_stored("gold", dimension.name):
            return self._read("gold", dimension.name).drop(dimension.key)
        return self.derive_dimension(dimension)

    def dimension(self, dimension: gold.Dimension) -> DataFrame:
        """Return a dimension with its surrogate key. Derived dimensions are memoized."""
        if self.is_stored("gold", dimension.name):
            return self._read("gold", dimension.name)
        if dimension.name not in self._numbered:
            self._numbered[dimension.name] = dimension.numbered(
                self.derive_dimension(dimension)
            )
        return self._numbered[dimension.name]

    def sales_lookups(self, columns: Sequence[str]) -> list[Lookup]:
        """Build one lookup per dimension, containing its subset of ``columns``."""

        def build_lookup(dimension: gold.Dimension) -> Lookup:
            requested_columns = dimension.own(columns)
            if dimension.key in requested_columns:
                return dimension.for_sales(
                    self.dimension(dimension), requested_columns, self.rules
                )
            required_columns = dict.fromkeys(
                [dimension.business_key, *requested_columns]
            )
            df = self.dimension_rows(dimension).select(*required_columns)
            if not requested_columns:
                # This join only reproduces fan-out, so it needs just the few duplicate keys.
                join_key = dimension.fold(self.rules, col(dimension.business_key))
                df = find_duplicate_rows(
                    df.select(join_key.alias(dimension.business_key))
                )
            return dimension.for_sales(checkpoint(df), requested_columns, self.rules)

        return run_concurrently(
            self.spark, [partial(build_lookup, d) for d in gold.DIMENSIONS]
        )

    def star(self, *columns: str) -> DataFrame:
        """Return the requested fact and dimension columns, one row per fact row."""
        gold_tables = self._warehouse.current("gold")
        if schemas.FACT_SALES not in gold_tables:
            return gold.fact_rows(
                self.silver(schemas.SALES), self.sales_lookups(columns), columns
            )
        return gold.denormalize_fact(
            lambda name: self._warehouse.read(gold_tables[name]), columns
        )
