"""Discovery of built-in queries and jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query functions that require only ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in _public_functions()
        if _required_parameters(function) == ["spark", "data_dir"]
    }


def discover_stream_jobs() -> dict[str, Callable[..., None]]:
    """Return ``run_*`` functions that require only ``(spark, run)``, keyed by unprefixed name."""
    return {
        name.removeprefix("run_"): function
        for name, function in _public_functions()
        if name.startswith("run_")
        and _required_parameters(function) == ["spark", "run"]
    }


def load_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL next to the query's module, or None if it has no exact equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _public_functions() -> Iterator[tuple[str, Callable]]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith("_"):
                yield name, function


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
