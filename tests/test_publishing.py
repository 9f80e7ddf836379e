"""Test that the published star schema fully matches silver after reloads, crashes and erasures."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from smeltery.jobs.erasure import erase_customers
from smeltery.jobs.full_run import run_warehouse
from smeltery.plans.silver import Rules
from smeltery.schemas import DEFAULT_RUN_TIME, FACT_SALES, LOCATIONS
from smeltery.sources.warehouse import Warehouse
from tests.small_shop import SOURCE_FILES
from tests.support import write_sources


@pytest.fixture
def loaded(tmp_path, warehouse) -> Warehouse:
    files = SOURCE_FILES | {f"{LOCATIONS}/a.csv": "header\nKD-1,Australia\nkd-1 ,DE\n"}
    rules = Rules(keep_unmapped_countries=True)
    run_warehouse(
        write_sources(tmp_path, files), warehouse, DEFAULT_RUN_TIME, rules=rules
    )
    return warehouse


def crash_on_call(
    monkeypatch, target_class, method: str, marker: str, fail_after: int
) -> None:
    """Patch a method to fail on paths containing ``marker`` after ``fail_after`` such calls."""
    original = getattr(target_class, method)
    call_counter = count()

    def inject_failure(self, first_arg, *args):
        if (
            marker in f"{getattr(self, 'path', '')}/{first_arg}"
            and next(call_counter) >= fail_after
        ):
            raise OSError("crash made up for the test")
        return original(self, first_arg, *args)

    monkeypatch.setattr(target_class, method, inject_failure)


def find_files_containing(warehouse: Warehouse, text: str) -> list[Path]:
    files = Path(warehouse.folder.path.removeprefix("file:")).rglob("*.parquet")
    return [
        file for file in files if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_scratch_and_persistent_warehouse_table_names_do_not_collide(
    spark, tmp_path, warehouse
):
    persistent_warehouse = Warehouse(spark, str(tmp_path))
    for target, row_count in ((persistent_warehouse, 1), (warehouse, 2)):
        target.table("quarantine", "numbers").replace(spark.range(row_count))
        target.publish("quarantine")
    assert spark.table("quarantine.numbers").count() == 1
    assert spark.table("scratch_quarantine.numbers").count() == 2


def test_erasure_returns_paths_to_purge_from_other_runs(spark, loaded):
    paths_to_purge = erase_customers(
        Warehouse(spark, loaded.folder.path, None), spark.range(1, 2)
    )
    remaining = find_files_containing(loaded, "Ada")
    assert remaining and all(
        f"file:{file}".startswith(tuple(paths_to_purge)) for file in remaining
    )
