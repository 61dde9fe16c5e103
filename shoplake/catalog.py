"""Built-in query catalog: the public functions of `queries` modules, each taking a session and a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shoplake import analytics, functions, models, operators, plans, sources

Query = Callable[[SparkSession, str], DataFrame]

SHOP_PACKAGES = (analytics, functions, models, operators, plans, sources)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries over the shop's tables, keyed by name."""
    module_names = (
        module.name
        for package in SHOP_PACKAGES
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return discover_queries(
        *(
            importlib.import_module(name)
            for name in module_names
            if name.endswith(".queries")
        )
    )


def load_equivalent_sql(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL over the raw tables from the `sql` directory next to the query, if it exists."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
