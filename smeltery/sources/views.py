"""Publish a warehouse's layers as SQL views, with one schema per layer."""

from collections.abc import Mapping
from functools import partial
from hashlib import sha256
from threading import RLock

from pyspark.sql import SparkSession

from smeltery.schemas import FACT_SALES, GOLD
from smeltery.session import run_concurrently

# If other threads may also publish, hold this lock from publishing until view names are resolved.
CATALOG_LOCK = RLock()

_GUEST = "Guest"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", r"\\").replace("'", r"\'") + "'"


class Views:
    """Manages the views of the warehouse at ``location``. Schema comments record ownership.

    A scratch warehouse (``prefix`` is None, marked ``Guest`` in the comment) never replaces the
    views of a persistent one. It uses the plain layer names if the catalog is in-memory and only
    scratch warehouses have used them, and ``scratch_<layer>`` otherwise. Scratch warehouses
    replace each other's views.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str | None):
        self._spark = spark
        self._location = location
        self._prefix = prefix

    def schema_name(self, layer: str) -> str:
        """Return the schema name for a layer's views."""
        if self._prefix is not None:
            return f"{self._prefix}{layer}"
        in_memory = (
            self._spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        if in_memory and (
            (comment := self._comment(layer)) is None or comment.startswith(_GUEST)
        ):
            return layer
        return f"scratch_{layer}"

    def replace(self, layer: str, queries: Mapping[str, str]) -> None:
        """Create or replace a layer's views, unless their definitions are unchanged.

        Views are replaced one at a time, so the fact view is dropped first and recreated last.
        This prevents joining it to dimensions from a different refresh, even after a crash.
        """
        with CATALOG_LOCK:
            schema = self.schema_name(layer)
            fingerprint = sha256(repr(sorted(queries.items())).encode()).hexdigest()[
                :16
            ]
            if (comment := self._comment(schema)) == self._description(fingerprint):
                return
            if comment is None:
                location = _quote_sql_literal(f"{self._location}/{layer}")
                self._spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {location}"
                )
            elif layer == "gold":
                self._drop_star(schema, GOLD.keys() - queries.keys())

            def create_view(name: str) -> None:
                self._spark.sql(
                    f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS {queries[name]}"
                )

            run_concurrently(
                self._spark,
                [partial(create_view, n) for n in queries if n != FACT_SALES],
            )
            if FACT_SALES in queries:
                create_view(FACT_SALES)
            self._describe(schema, fingerprint)

    def withdraw_star(self) -> None:
        """Drop the star schema views if they belong to this warehouse."""
        with CATALOG_LOCK:
            schema = self.schema_name("gold")
            if f" {self._location}, " in (self._comment(schema) or ""):
                self._drop_star(schema, set(GOLD))

    def _drop_star(self, schema: str, view_names: set[str]) -> None:
        """Drop the fact view first, then the views in ``view_names``."""
        self._describe(schema, "withdrawn")
        for name in (FACT_SALES, *view_names - {FACT_SALES}):
            self._spark.sql(f"DROP VIEW IF EXISTS `{schema}`.{name}")

    def _comment(self, schema: str) -> str | None:
        """Return the schema's comment, or None if the schema doesn't exist."""
        if not self._spark.catalog.databaseExists(f"`{schema}`"):
            return None
        return self._spark.catalog.getDatabase(f"`{schema}`").description or ""

    def _description(self, state: str) -> str:
        return f"{_GUEST if self._prefix is None else 'Warehouse'} at {self._location}, {state}"

    def _describe(self, schema: str, state: str) -> None:
        self._spark.sql(
            f"COMMENT ON SCHEMA `{schema}` IS {_quote_sql_literal(self._description(state))}"
        )
