"""Registry of runnable queries and their equivalent SQL, looked up by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from touchcredit.queries import (
    analytics,
    audits,
    credit,
    journeys,
    loading,
    models,
    reports,
    scoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        loading,
        journeys,
        scoring,
        credit,
        reports,
        audits,
        analytics,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SQL_FOLDER = files("touchcredit.queries") / "sql"
USES_LINE = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def sql_statement(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL over views of the tables, or None if it has none."""
    sql_file = SQL_FOLDER / f"{name}.sql"
    return with_shared_views(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_views(statement: str) -> str:
    """Prepend the `sql/shared` views listed in a statement's `-- uses:` line as CTEs."""
    views: dict[str, str] = {}

    def collect_views(sql: str) -> None:
        for name in " ".join(USES_LINE.findall(sql)).split():
            view = (SQL_FOLDER / "shared" / f"{name}.sql").read_text()
            collect_views(view)
            views.setdefault(name, f"{name} AS (\n{view})")

    collect_views(statement)
    ctes = ",\n".join(views.values())
    return (
        USES_LINE.sub("", f"WITH {ctes}\nSELECT * FROM (\n{statement})")
        if views
        else statement
    )
