"""Warehouse storage: layers of versioned Parquet tables under one location.

Files are immutable. A job writes a new folder and then commits it with a small versioned
manifest, so readers always see a consistent snapshot, a failed job leaves the table unchanged,
and a table can be rebuilt from itself. Each table supports only one writer at a time.
"""

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from smeltery.files import Folder
from smeltery.functions.dates import storage_month
from smeltery.operators.merge import cluster_by_partition
from smeltery.operators.shape import create_empty_df
from smeltery.schemas import FACT_SALES, GOLD, SILVER
from smeltery.scratch import create_scratch_dir
from smeltery.session import SMALL_TASK_BYTES, create_small_task_session
from smeltery.sources.views import Views

LAYERS = ("bronze", "silver", "gold", "quarantine")

# Row groups can't be split across tasks, so keep them small enough to read in small tasks.
_WRITE_OPTIONS = {"parquet.block.size": SMALL_TASK_BYTES}


@dataclass(frozen=True)
class Contents:
    """A snapshot of written data: the folder of each partition, relative to the warehouse.

    Labels are metadata committed atomically with the data, such as the last batch ID. If the data
    is partitioned by month, ``by_month`` names the date column.
    """

    schema: StructType
    parts: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, Any] = field(default_factory=dict)
    by_month: str | None = None

    @property
    def stamp(self) -> str:
        """A fingerprint of the data. Hashing the paths is enough because folders are immutable."""
        return sha256(" ".join(sorted(self.parts.values())).encode()).hexdigest()[:32]

    def labelled(self, **labels: Any) -> "Contents":
        """Return a copy with the given labels merged in."""
        return replace(self, labels={**self.labels, **labels})

    def only(
        self, partitions: Collection[str], columns: Iterable[str] | None = None
    ) -> "Contents":
        """Select the given partitions, ignoring missing ones, and optionally prune columns."""
        schema = StructType(
            [self.schema[name] for name in columns or self.schema.names]
        )
        return Contents(
            schema, {p: self.parts[p] for p in partitions if p in self.parts}
        )


class Warehouse:
    """The layers stored at ``location``, published as the SQL schemas ``<prefix><layer>``.

    A ``prefix`` of None marks a scratch warehouse in the catalog; see :class:`Views`.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str | None = ""):
        self.spark = spark
        self.folder = Folder(spark, location).absolute()
        self.prefix = prefix
        self._views = Views(spark, self.folder.path, prefix)
        self._own_folders: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse that never replaces a persistent one's views."""
        return cls(spark, create_scratch_dir(spark), prefix=None)

    def create_layers(self) -> None:
        """Create any missing layer folders."""
        for layer in LAYERS:
            (self.folder / layer).create()

    def table(self, layer: str, name: str) -> "Table":
        """Return a handle to a table, which may not exist yet."""
        return Table(self, layer, name)

    def tables(self, layer: str) -> list["Table"]:
        """List the tables in a layer that have a committed version."""
        tables = (self.table(layer, name) for name in (self.folder / layer).names())
        return [table for table in tables if table.exists()]

    def read(self, contents: Contents) -> DataFrame:
        """Read a staged or committed snapshot."""
        if not contents.parts:
            return create_empty_df(self.spark, contents.schema)
        paths = [f"{self.folder.path}/{folder}" for folder in contents.parts.values()]
        return self.spark.read.schema(contents.schema).parquet(*paths)

    def silver_stamps(self) -> dict[str, str]:
        """Fingerprint the star schema's sources. Gold tables store this as the ``silver`` label."""
        return {
            t.name: t.contents().stamp
            for t in self.tables("silver")
            if t.name in SILVER
        }

    def current(self, layer: str) -> dict[str, Contents]:
        """Return a layer's current snapshots, excluding gold tables built from outdated silver."""
        stored = {table.name: table.contents() for table in self.tables(layer)}
        if layer != "gold" or not stored:
            return stored
        run_ids = {
            stored[name].labels.get("run") for name in stored.keys() & GOLD.keys()
        }
        if FACT_SALES in stored and len(run_ids) > 1:
            raise RuntimeError(
                "The gold tables are from different refreshes; load gold again"
            )
        hashes = self.silver_stamps()
        return {
            name: c
            for name, c in stored.items()
            if c.labels.get("silver", hashes) == hashes
        }

    def commit(self, changes: Mapping["Table", Contents]) -> None:
        """Commit staged snapshots atomically. Changing a silver source drops the gold views."""
        if any(table.layer == "silver" and table.name in SILVER for table in changes):
            self._views.withdraw_star()
        # In a multi-table commit, the manifests take effect only once this marker file exists.
        commit_marker = f"{uuid4().hex}.json" if len(changes) > 1 else None
        for table, contents in changes.items():
            table._write_note(contents, commit_marker)
        if commit_marker:
            (self.folder / "switches").write_json(commit_marker, {})

    def schema_name(self, layer: str) -> str:
        """Return the name of the SQL schema in which a layer is published."""
        return self._views.schema_name(layer)

    def publish(self, layer: str) -> None:
        """Create or replace a SQL view for each current table in a layer."""
        queries = {
            name: self._select(contents)
            for name, contents in self.current(layer).items()
        }
        self._views.replace(layer, queries)

    def _select(self, contents: Contents) -> str:
        if not contents.parts:
            nulls = (
                f"NULL::{c.dataType.simpleString()} AS `{c.name}`"
                for c in contents.schema
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        columns = ", ".join(f"`{name}`" for name in contents.schema.names)
        folders = ",".join(contents.parts.values())
        path_glob = folders if len(contents.parts) == 1 else f"{{{folders}}}"
        return f"SELECT {columns} FROM parquet.`{self.folder.path}/{path_glob}`"

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: superseded data and the output of failed or running jobs.

        Loads don't delete them, since a long-running query may still be reading one.
        """
        tables = [table for layer in LAYERS for table in self.tables(layer)]
        used = {path for table in tables for path in table.contents().parts.values()}
        used_roots, unused = {path.partition("/part=")[0] for path in used}, []
        for table in (
            f"{layer}/{t}" for layer in LAYERS for t in (self.folder / layer).names()
        ):
            for name in (self.folder / table).names():
                if (folder := f"{table}/{name}") in used_roots:
                    partitions = (
                        p
                        for p in (self.folder / folder).names()
                        if p.startswith("part=")
                    )
                    unused += [
                        f"{folder}/{p}"
                        for p in partitions
                        if f"{folder}/{p}" not in used
                    ]
                elif name.startswith("rows-"):
                    unused.append(folder)
        return [f"{self.folder.path}/{folder}" for folder in unused]

    def discard_replaced(self, tables: Iterable["Table"]) -> list[str]:
        """Delete the tables' unused folders written by this instance, and return the rest."""
        table_paths = tuple(
            f"{self.folder.path}/{table.layer}/{table.name}/" for table in tables
        )
        unused = [
            folder for folder in self.unused_folders() if folder.startswith(table_paths)
        ]
        owned = [
            folder for folder in unused if folder.startswith(tuple(self._own_folders))
        ]
        for folder in owned:
            Folder(self.spark, folder).delete()
        return [folder for folder in unused if folder not in owned]


def _format_manifest_name(version: int) -> str:
    return f"{version:010}.json"


class Table:
    """A versioned table in a warehouse layer."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str):
        self.warehouse = warehouse
        self.layer = layer
        self.name = name
        self._notes = warehouse.folder / f"{layer}/{name}/versions"

    def _is_free(self, version: int) -> bool:
        return not self._notes.holds(_format_manifest_name(version))

    def _next_version(self) -> int:
        """Find the next version by binary search; versions are consecutive, starting at 1.

        Streaming jobs write too many manifests to list them all.
        """
        upper = 1
        while not self._is_free(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._is_free)

    def _note(self) -> dict | None:
        """Return the latest committed manifest, or None if there isn't one."""
        for version in range(self._next_version() - 1, 0, -1):
            manifest = self._notes.read_json(_format_manifest_name(version))
            if not manifest.get("switch") or self.warehouse.folder.holds(
                f"switches/{manifest['switch']}"
            ):
                return manifest
        return None

    def _write_note(self, contents: Contents, commit_marker: str | None) -> None:
        manifest = {
            **vars(contents),
            "schema": contents.schema.jsonValue(),
            "switch": commit_marker,
        }
        self._notes.write_json(_format_manifest_name(self._next_version()), manifest)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._note() is not None

    def has_column(self, name: str) -> bool:
        """Return whether the table exists and has the given column."""
        return self.exists() and name in self.contents().schema.names

    def contents(self) -> Contents:
        """Return the table's current snapshot."""
        if not (manifest := self._note()):
            raise LookupError(f"{self.layer}.{self.name} has not been loaded")
        schema = StructType.fromJson(manifest["schema"])
        return Contents(
            schema, manifest["parts"], manifest["labels"], manifest.get("by_month")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot or selected partitions. Later writes don't affect the result."""
        contents = self.contents()
        return self.warehouse.read(
            contents if partitions is None else contents.only(partitions)
        )

    def read_for_rewrite(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but in small tasks, as a partitioned write sorts each task's rows."""
        session = create_small_task_session(self.warehouse.spark)
        location = self.warehouse.folder.path
        return (
            Warehouse(session, location).table(self.layer, self.name).read(partitions)
        )

    def stage(self, df: DataFrame, split_by: Column | None = None) -> Contents:
        """Write rows without committing them, optionally partitioned by ``split_by``."""
        folder = f"{self.layer}/{self.name}/rows-{uuid4().hex}"
        target = self.warehouse.folder / folder
        self.warehouse._own_folders.add(target.path)
        if split_by is None:
            df.write.options(**_WRITE_OPTIONS).parquet(target.path)
            return Contents(df.schema, {"all": folder})
        writer = df.withColumn("part", split_by).write.options(**_WRITE_OPTIONS)
        writer.partitionBy("part").parquet(target.path)
        partitions = [name for name in target.names() if name.startswith("part=")]
        return Contents(
            df.schema, {p.removeprefix("part="): f"{folder}/{p}" for p in partitions}
        )

    def stage_months(
        self, df: DataFrame, date_col: str, gather: bool = True
    ) -> Contents:
        """Stage rows partitioned by the month of ``date_col``; ``gather`` clusters them first."""
        month = storage_month(col(date_col))
        staged = self.stage(cluster_by_partition(df, month) if gather else df, month)
        return replace(staged, by_month=date_col)

    def stage_update(self, transform: Callable[[DataFrame], DataFrame]) -> Contents:
        """Stage a transformed copy of the table, preserving monthly partitioning and labels."""
        current = self.contents()
        if date_col := current.by_month:
            staged = self.stage_months(
                transform(self.read_for_rewrite()), date_col, gather=False
            )
        else:
            staged = self.stage(transform(self.warehouse.read(current)))
        return staged.labelled(**current.labels)

    def commit(self, contents: Contents, **labels: Any) -> None:
        """Commit a staged snapshot, replacing the table's current contents."""
        self.warehouse.commit({self: contents.labelled(**labels)})

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self.commit(Contents(schema))

    def replace(
        self, df: DataFrame, split_by: Column | None = None, **labels: Any
    ) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the written files."""
        staged = self.stage(df, split_by)
        self.commit(staged, **labels)
        return self.warehouse.read(staged)

    def replace_parts(
        self, partitions: Collection[str], staged: Contents, **labels: Any
    ) -> None:
        """Replace the given partitions with staged ones, without reading or rewriting the rest."""
        self.commit(self._swapped(partitions, staged), **labels)

    def append(self, staged: Contents, **labels: Any) -> None:
        """Append staged rows to the table."""
        self.commit(self.extended(staged), **labels)

    def extended(self, staged: Contents) -> Contents:
        """Return an uncommitted snapshot of the table with the staged rows appended."""
        return self._swapped(
            (), Contents(staged.schema, {f: f for f in staged.parts.values()})
        )

    def _swapped(self, partitions: Collection[str], staged: Contents) -> Contents:
        current = self.contents() if self.exists() else replace(staged, parts={})
        if current.by_month != staged.by_month:
            raise ValueError(
                f"{self.layer}.{self.name} is split differently from the new rows"
            )
        retained = {
            name: path for name, path in current.parts.items() if name not in partitions
        }
        return replace(current, parts={**retained, **staged.parts})
