"""Named queries that run operators and jobs against a directory of Parquet tables.

Each takes a session and that directory and returns a DataFrame. Queries that write also take an
`output` path, which defaults to a shared scratch directory kept for the application's lifetime.

Where a result can be expressed in SQL, a constant named after the query holds the reference DuckDB
SQL, over views named after the tables. The tests check each query against its reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def named_queries() -> dict[str, Callable]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and "data_dir" in inspect.signature(function).parameters
            ):
                queries[name] = function
    return queries
