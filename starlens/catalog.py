"""Catalog of the built-in queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_QUERY_PACKAGES = (
    "plans.profiling",
    "plans.cleaning",
    "plans.modelling",
    "plans.validation",
    "plans.loading",
    "plans.measures",
    "plans.dashboard",
    "plans.analysis",
    "plans.incremental",
    "streaming",
    "plans.learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``queries`` functions by name. Each takes a session and data directory."""
    modules = [
        import_module(f"starlens.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_sql_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by file stem."""
    return {path.stem: path for path in _ROOT.rglob("sql/*.sql")}


def build_duckdb_sql(name: str) -> str:
    """Build a single DuckDB statement that computes the named result from the input tables."""
    return with_dependencies(discover_sql_files()[name].read_text())


def with_dependencies(statement: str) -> str:
    """Resolve a statement's ``-- uses:`` dependencies recursively and prepend them as CTEs."""
    sql_files = discover_sql_files()
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ",".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            if name not in dependencies:
                body = sql_files[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
