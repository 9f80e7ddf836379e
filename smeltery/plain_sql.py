"""Reference implementations of the jobs in plain DuckDB SQL.

Each package's ``sql/`` directory has one short statement per job that defines its result without
regard for scale. Tests compare the Spark jobs against them. A statement can select from another
by name after declaring the dependency in a ``-- uses:`` line. A directive such as
``-- replaces: a by b`` makes all of the statement's dependencies read ``b`` in place of ``a``.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _parse_dependencies(sql: str) -> list[str]:
    matches = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    return [name for names in matches for name in names.split(", ")]


def _resolve_dependencies(names: Iterable[str]) -> dict[str, str]:
    resolved: dict[str, str] = {}
    for name in names:
        sql = _FILES[name].read_text()
        resolved |= _resolve_dependencies(_parse_dependencies(sql)) | {name: sql}
    return resolved


def compose_sql(sql: str, extra_dependencies: Iterable[str] = ()) -> str:
    """Prepend a query's dependencies as CTEs so that it runs against the raw tables."""
    ctes = _resolve_dependencies([*_parse_dependencies(sql), *extra_dependencies])
    for name, replacement_name in re.findall(
        r"^-- replaces: (\w+) by (\w+)$", sql, re.MULTILINE
    ):
        replacement = {name: statement(replacement_name)}
        ctes = ctes | replacement if name in ctes else replacement | ctes
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def has_statement(name: str) -> bool:
    """Return whether the job has reference SQL. Models and estimates can't be expressed in SQL."""
    return name in _FILES


def statement(name: str) -> str:
    """Return the runnable SQL for the job ``name``."""
    return compose_sql(_FILES[name].read_text())
