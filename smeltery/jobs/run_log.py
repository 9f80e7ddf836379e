"""Run log stored in the warehouse, with each load step's duration, status, row counts and error."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from smeltery.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

OK, FAILED, SKIPPED = "ok", "failed", "skipped"
TOTAL = "total"

_LOG_SCHEMA = """
    run_no int, job string, ended_at timestamp, layer string, table_name string, status string,
    seconds double, error_code string, error string,
    loaded_rows bigint, rejected_lines bigint, dropped_lines bigint
"""


@dataclass(frozen=True)
class StepResult:
    """The result of processing one table. Line counts are only set for file loads."""

    layer: str | None
    table_name: str
    status: str
    seconds: float | None = None
    error_code: str | None = None
    error: str | None = None
    loaded_rows: int | None = None
    rejected_lines: int | None = None
    dropped_lines: int | None = None

    def __str__(self) -> str:
        name = f"{self.layer}.{self.table_name}" if self.layer else self.table_name
        parts = [f"{name} {self.status}"]
        if self.seconds is not None:
            parts.append(f"{self.seconds:.1f} s")
        if self.loaded_rows is not None:
            parts.append(f"{self.loaded_rows} loaded")
        if self.rejected_lines is not None:
            parts.append(
                f"{self.rejected_lines} rejected, {self.dropped_lines} dropped"
            )
        return ", ".join([*parts, self.error] if self.error else parts)


def describe_error(error: BaseException) -> dict[str, str]:
    """Return a step's ``error_code`` (Spark error condition or exception type) and ``error``."""
    code = error.getCondition() if isinstance(error, PySparkException) else None
    return {
        "error_code": code or type(error).__name__,
        "error": f"{type(error).__name__}: {error}",
    }


class Run:
    """A single execution of a job. Runs are numbered from 1 in each warehouse.

    A job that declares its ``inputs`` can be resumed: if the warehouse's previous run had the same
    job and inputs and didn't finish, the tables that it completed count as done.
    """

    def __init__(
        self, warehouse: Warehouse, job: str, inputs: Mapping[str, Any] | None = None
    ):
        self.warehouse = warehouse
        self.job = job
        runs_dir = warehouse.folder / "runs"
        run_ids = runs_dir.names()
        self.number = self._resumes = int(run_ids[-1]) + 1 if run_ids else 1
        if run_ids and inputs is not None:
            last_run_dir = runs_dir / run_ids[-1]
            if (
                "start.json" in (names := last_run_dir.names())
                and "finish.json" not in names
            ):
                start_marker = last_run_dir.read_json("start.json")
                if (start_marker["job"], start_marker["inputs"]) == (job, inputs):
                    self._resumes = start_marker["resumes"]
        self._folder = runs_dir / f"{self.number:010}"
        (self._folder / "steps").create()
        self._folder.write_json(
            "start.json", dict(job=job, inputs=inputs, resumes=self._resumes)
        )

    def has_written(self, table: Table) -> bool:
        """Return whether this run, or one that it resumes, wrote the table's current contents."""
        return table.exists() and table.contents().labels.get("run", 0) >= self._resumes

    def record(self, step: StepResult) -> None:
        """Write a step result to the run log."""
        logger.log(
            logging.ERROR if step.error else logging.INFO,
            "Run %d: %s",
            self.number,
            step,
        )
        entry = dict(
            run_no=self.number, job=self.job, ended_at=datetime.now(UTC).isoformat()
        )
        file_name = f"{step.layer or self.job}.{step.table_name}.json"
        (self._folder / "steps").write_json(file_name, entry | asdict(step))

    @contextmanager
    def step(self, layer: str | None, table_name: str) -> Iterator[dict[str, int]]:
        """Time and log the enclosed block, including any counts it adds to the yielded dict.

        Exceptions are logged and re-raised.
        """
        start_time, counts = time.monotonic(), {}
        try:
            yield counts
        except Exception as error:
            seconds = time.monotonic() - start_time
            self.record(
                StepResult(layer, table_name, FAILED, seconds, **describe_error(error))
            )
            raise
        self.record(
            StepResult(layer, table_name, OK, time.monotonic() - start_time, **counts)
        )

    @contextmanager
    def running(self) -> Iterator["Run"]:
        """Wrap the whole job and log it as the ``total`` step."""
        self.warehouse.create_layers()
        with self.step(None, TOTAL):
            yield self
        self._folder.write_json("finish.json", {})


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the run log, with one row per step of every run."""
    reader = warehouse.spark.read.schema(_LOG_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.option("pathGlobFilter", "*.*.json").json(
        f"{warehouse.folder.path}/runs"
    )
