"""Registry of jobs with the signature ``job(spark, data_dir) -> DataFrame``, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "jobs", "quality", "incremental", "streaming", "reports", "models")


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def jobs() -> dict[str, Job]:
    """Discover public functions in ``PACKAGES`` that require only ``spark`` and ``data_dir``."""
    jobs_by_name = {}
    for name in PACKAGES:
        package = import_module(f"smeltery.{name}")
        for module in iter_modules(package.__path__, prefix=f"{package.__name__}."):
            jobs_by_name.update(inspect.getmembers(import_module(module.name), _is_job))
    return jobs_by_name
