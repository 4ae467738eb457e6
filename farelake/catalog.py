"""Registry of jobs: functions that take a session and a data directory and return a DataFrame.

A job that can be expressed in plain SQL has a reference query at `sql/<job>.sql` in its package.
It is written for DuckDB, independently of the Spark code, and the tests compare their results.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

JobFunction = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "plans",
    "streaming",
    "quality",
    "analytics",
    "estimates",
    "network",
    "models",
)

# Relations in `operators/sql` that a job's SQL may reference. Each may depend on earlier entries.
SHARED_RELATIONS = (
    "judged_trips",
    "clean_trips",
    "routed_trips",
    "missing_tokens",
    "zone_lookup",
    "edition_zones",
    "silver",
    "parsed_text_trips",
    "latest_trips",
    "winning_revisions",
    "revised_silver",
    "decoded_messages",
    "accepted_messages",
)

_job_registry: dict[str, JobFunction] = {}


def job(function: JobFunction) -> JobFunction:
    """Register a function as a CLI job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, JobFunction]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"farelake.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_job_registry.items()))


def with_shared_relations(query: str) -> str:
    """Prefix a DuckDB query with CTEs for the shared relations it references."""
    sql_dir = resources.files("farelake.operators") / "sql"
    ctes: list[str] = []
    for name in reversed(SHARED_RELATIONS):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([query, *ctes])):
            ctes.insert(
                0, f"{name} AS (\n{(sql_dir / f'{name}.sql').read_text('utf-8')})"
            )
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def get_equivalent_sql(function: JobFunction) -> str | None:
    """Return a job's equivalent DuckDB query over the input tables, or None if it has none."""
    package = function.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )
