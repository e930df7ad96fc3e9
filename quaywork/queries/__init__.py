"""Built-in queries for every job, each taking a session and a directory of Parquet tables.

A query sets up the files and tables that its job expects in a new workspace, runs the job, and
returns the job's output. Where the result can be expressed in SQL, the query has an accompanying
``.sql`` file of the same name.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quaywork.errors import JobError

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover this package's public functions with signature ``(spark, sf_dir)``, keyed by name."""
    queries = {}
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "sf_dir",
            ]
            if is_query and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables."""
    queries = all_queries()
    if name not in queries:
        raise JobError(f"there is no query {name}; choose one of {', '.join(queries)}")
    return queries[name](spark, data_dir)
