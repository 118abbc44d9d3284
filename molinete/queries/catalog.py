"""Look up queries by name and load their reference SQL, where available."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from molinete.queries import (
    demand,
    diagnostics,
    enrichment,
    intake,
    maintenance,
    modelling,
    places,
    streams,
    weather,
)

TOPICS = [
    enrichment,
    intake,
    places,
    weather,
    maintenance,
    diagnostics,
    demand,
    modelling,
    streams,
]

_SQL = resources.files("molinete.queries") / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in `TOPICS` order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Fitted models and approximations have none."""
    return (_SQL / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the DuckDB statement that reproduces the query's result from the input tables."""
    return with_shared_ctes((_SQL / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Wrap a statement so it can reference the CTEs in `sql/shared_tables.sql`."""
    shared_ctes = (_SQL / "shared_tables.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"
