"""Discover plans and, where available, their equivalent SQL queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from quayside import plans

Plan = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("catalogue", "dataset", "workspace")


def discover_plans() -> dict[str, Plan]:
    """Return this package's public functions with the signature ``(spark, data_dir)``, keyed by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{plans.__name__}.{name}") for name in names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def load_sql_statements() -> dict[str, str]:
    """Load DuckDB queries over the dataset's tables, each returning the same rows as the plan of the same name."""
    files = (resources.files(plans) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
