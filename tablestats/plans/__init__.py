"""End-to-end jobs, grouped by domain. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also take `output`, the `Store` directory, which defaults to a new one under the
session's shared directory. A `.sql` file next to a job holds an equivalent DuckDB query for independent validation.
"""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_equivalent_sql(function: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has no SQL equivalent."""
    sql_file = resources.files(function.__module__) / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
