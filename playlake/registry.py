"""Registry of named queries and the reference SQL that defines their results."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "reports",
    "discovery",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir)` functions in each `queries` module, keyed by name."""
    modules = [import_module(f"playlake.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str:
    """Return DuckDB SQL that computes the query's result from the input tables.

    The SQL is not optimized for scale. It omits non-deterministic columns, such as surrogate keys,
    estimates and scores.
    """
    shared_sql = _read_sql("playlake.sources", "shared_terms")
    query_sql = _read_sql(query.__module__.rpartition(".")[0], query.__name__)
    return f"{shared_sql}\nSELECT * FROM (\n{query_sql})"


def _read_sql(package: str, name: str) -> str:
    return (resources.files(package) / "sql" / f"{name}.sql").read_text("utf-8")
