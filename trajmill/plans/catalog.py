"""Discovery of the named queries and their accompanying SQL statements."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = [
    "campaign",
    "inventory",
    "files",
    "energy",
    "interactions",
    "hbonds",
    "structure",
    "landscape",
    "live",
]

_PLANS_DIR = Path(__file__).parent


def all_queries() -> dict[str, Query]:
    """Return the public functions of every subject's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{subject}.queries")
        for subject in SUBJECTS
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def queries_with_sql() -> list[str]:
    """Return the names of the queries that have an SQL statement."""
    sql_names = {path.stem for path in _PLANS_DIR.glob("*/*.sql")}
    return [name for name in all_queries() if name in sql_names]


def sql_statement(name: str) -> str:
    """Build a self-contained DuckDB statement from ``<name>.sql``, with its ``-- uses:`` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = _PLANS_DIR.glob(f"*/{cte_name}.sql")
        text = path.read_text(encoding="utf-8")
        for dependency in " ".join(
            re.findall(r"^-- uses: (.*)", text, re.MULTILINE)
        ).split():
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{text})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
