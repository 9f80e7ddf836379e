"""End-to-end warehouse job: load CSV files into bronze, silver and a published star schema."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.files import Folder
from smeltery.jobs.bronze import FOLDER_PER_FEED, ErrorLimit, Layout, load_feeds
from smeltery.jobs.gold import build_star
from smeltery.jobs.run_log import Run
from smeltery.jobs.silver import cleanse_tables
from smeltery.operators.shape import union_all
from smeltery.plans.layers import Layers
from smeltery.plans.silver import Rules
from smeltery.schemas import FACT_SALES, SALES
from smeltery.sources.warehouse import Table, Warehouse

_AMOUNT_COLUMNS = {SALES: "sls_sales", FACT_SALES: "sales_amount"}


def run_warehouse(
    source_dir: str,
    warehouse: Warehouse,
    run_time: datetime,
    error_limit: ErrorLimit | None = None,
    layout: Layout = FOLDER_PER_FEED,
    rules: Rules = Rules(),
) -> None:
    """Rebuild every layer, each from its persisted upstream layer.

    To resume after a failure, rerun with the same arguments: completed tables are skipped and the
    rest are built. Adding, removing or modifying a source file, or changing the layout, run time
    or rules, triggers a full reload instead.
    """
    source = Folder(warehouse.spark, source_dir).absolute()
    inputs = {
        "source_dir": source.path,
        "files": source.fingerprint(),
        "layout": dict(layout),
        "run_time": run_time.isoformat(),
        "rules": asdict(rules),
    }
    with Run(warehouse, "run_warehouse", inputs).running() as run:
        load_feeds(run, source_dir, layout, error_limit)
        layers = Layers(warehouse.spark, warehouse.folder.path, run_time, rules)
        cleanse_tables(run, layers)
        build_star(run, layers)


def get_warehouse_status(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, sales total (if applicable) and the run that last wrote it."""

    def get_table_status(table: Table) -> DataFrame:
        contents = table.contents()
        amount_column = _AMOUNT_COLUMNS.get(table.name)
        return warehouse.read(contents).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            (f"zeroifnull(sum({amount_column}))" if amount_column else "bigint(NULL)")
            + " AS sales_total",
            f"int({contents.labels.get('run', 'NULL')}) AS attempt",
        )

    tables = [
        table
        for layer in ("bronze", "silver", "gold")
        for table in warehouse.tables(layer)
    ]
    if not tables:
        raise LookupError(f"Nothing has been loaded into {warehouse.folder.path}")
    return union_all(map(get_table_status, tables))
