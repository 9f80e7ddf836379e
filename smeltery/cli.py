"""The command line: load, merge, check and query a warehouse."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery import catalog
from smeltery.incremental.nightly import merge_deliveries, run_night
from smeltery.jobs.bronze import FOLDER_PER_FEED, ErrorLimit, load_bronze
from smeltery.jobs.erasure import erase_customers
from smeltery.jobs.full_run import run_warehouse, get_warehouse_status
from smeltery.jobs.gold import load_gold
from smeltery.jobs.refresh import refresh_layers, refresh_report
from smeltery.jobs.run_log import read_run_log
from smeltery.jobs.silver import load_silver
from smeltery.plans.silver import Rules
from smeltery.quality.suite import gold_quality_report, silver_quality_report
from smeltery.reports.adhoc import run_sql
from smeltery.scratch import checkpoint
from smeltery.session import build_session
from smeltery.sources.delimited import read_strict
from smeltery.sources.warehouse import Warehouse

Options = argparse.Namespace


def _feed_place(argument: str) -> tuple[str, str]:
    feed, _, place = argument.partition("=")
    if feed not in FOLDER_PER_FEED or not place:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(FOLDER_PER_FEED)} and =PATH"
        )
    return feed, place


def _get_file_options(options: Options) -> dict:
    return {
        "error_limit": options.error_limit,
        "layout": {**FOLDER_PER_FEED, **dict(options.feed)},
    }


def _build_rules(options: Options) -> Rules:
    return Rules(options.keep_unmapped_countries, options.collated_keys)


def _run(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load every layer from CSV files. Repeat with the same --run-time to resume a failed run."""
    settings = {"rules": _build_rules(options), **_get_file_options(options)}
    run_warehouse(options.source, warehouse, options.run_time, **settings)
    return get_warehouse_status(warehouse)


def _bronze(warehouse: Warehouse, options: Options) -> DataFrame:
    """Reload the bronze layer from CSV files."""
    return load_bronze(options.source, warehouse, **_get_file_options(options))


def _silver(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the silver layer from bronze."""
    load_silver(warehouse, options.run_time, rules=_build_rules(options))


def _gold(warehouse: Warehouse, options: Options) -> None:
    """Rebuild and publish the star schema from silver."""
    load_gold(warehouse)


def _refresh(warehouse: Warehouse, options: Options) -> DataFrame:
    """Rebuild silver and the star from bronze, and report on every such run."""
    refresh_layers(warehouse, options.run_time, _build_rules(options))
    return refresh_report(warehouse).orderBy(
        ["run_no", "step_no"], ascending=[False, True]
    )


def _merge(warehouse: Warehouse, options: Options) -> None:
    """Merge nightly deliveries and deletions into the silver layer."""
    merge_deliveries(options.deliveries, warehouse, options.run_time)


def _night(warehouse: Warehouse, options: Options) -> None:
    """Merge nightly deliveries and deletions, and rebuild the star."""
    run_night(options.deliveries, warehouse, options.run_time)


def _erase(warehouse: Warehouse, options: Options) -> None:
    """Erase the customers whose ids a CSV file lists. Prints the old folders left to purge."""
    ids = read_strict(
        warehouse.spark, options.ids, StructType.fromDDL("customer_id bigint")
    )
    for folder in erase_customers(warehouse, ids):
        print(folder)


def _check(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run the silver and gold quality suites. The exit status is 1 if a check fails."""
    spark = warehouse.spark
    location = warehouse.folder.path
    silver = silver_quality_report(spark, location, options.run_time, staged=False)
    return checkpoint(silver.union(gold_quality_report(spark, location)))


def _status(warehouse: Warehouse, options: Options) -> DataFrame:
    """Count the rows of every table."""
    return get_warehouse_status(warehouse)


def _log(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the steps of past runs, latest first."""
    return read_run_log(warehouse).orderBy("ended_at", ascending=False)


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run Spark SQL over the layers. Bare table names mean gold."""
    return run_sql(warehouse, options.statement)


def _job(spark: SparkSession, options: Options) -> DataFrame:
    """Run one check, report, model, merge or stream on a warehouse or a raw extract."""
    job = catalog.jobs()[options.name]
    target = options.warehouse and Warehouse(spark, options.warehouse, options.prefix)
    offered = {
        "warehouse": target,
        "run_time": options.run_time,
        "interval": options.interval,
    }
    accepted = inspect.signature(job).parameters
    for name in ("warehouse", "interval"):
        if offered[name] and name not in accepted:
            raise SystemExit(f"{options.name} takes no --{name}")
    return job(
        spark, options.data_dir, **{k: v for k, v in offered.items() if k in accepted}
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--prefix", default="", help="put before the layers' SQL schema names"
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=50, help="rows to print (default: 50)"
    )

    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs that the command 'job' can run.")

    def add(handler, *arguments: str) -> argparse.ArgumentParser:
        name = handler.__name__.removeprefix("_")
        summary = handler.__doc__
        command = commands.add_parser(
            name, help=summary, description=summary, parents=[common]
        )
        command.set_defaults(handler=handler)
        for argument in arguments:
            command.add_argument(argument)
        if handler in (_run, _silver, _refresh):
            switch = partial(command.add_argument, action="store_true")
            switch(
                "--keep-unmapped-countries",
                help="keep the names of countries without a code",
            )
            switch(
                "--collated-keys",
                help="match text keys despite case and trailing spaces",
            )
        return command

    for handler in (_run, _bronze):
        load = add(handler, "source", "warehouse")
        load.add_argument(
            "--feed",
            type=_feed_place,
            action="append",
            default=[],
            metavar="TABLE=PATH",
            help="a feed's file, folder or pattern within the source (default: the folder TABLE)",
        )
        load.add_argument(
            "--error-limit",
            action="store_const",
            const=ErrorLimit(),
            help="fail a feed in which over 10 lines and over 0.25%% are malformed",
        )
    for handler in (_silver, _gold, _refresh, _check, _status, _log):
        add(handler, "warehouse")
    for handler in (_merge, _night):
        add(handler, "deliveries", "warehouse")
    add(_erase, "ids", "warehouse")
    add(_sql, "warehouse", "statement")
    job = add(_job)
    job.add_argument("name", choices=catalog.jobs(), metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--warehouse", help="where a job stores its tables (default: scratch space)"
    )
    job.add_argument(
        "--interval", help="keep a stream running, for instance '5 minutes'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, job in sorted(catalog.jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.handler is _job:
        result = _job(spark, options)
    else:
        result = options.handler(
            Warehouse(spark, options.warehouse, options.prefix), options
        )

    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
    return int(options.handler is _check and not result.filter("NOT passed").isEmpty())
