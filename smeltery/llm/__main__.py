"""Run one corpus job on a folder of Parquet tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from smeltery.llm.queries import JOBS
from smeltery.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    parser = argparse.ArgumentParser(prog="python -m smeltery.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder for the result")
        if "path" in inspect.signature(job).parameters:
            subparser.add_argument(
                "path", help="a new folder for the files that the job writes"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        output
    )


if __name__ == "__main__":
    main()
