"""Query discovery and reference SQL lookup.

A query is a public function whose first two parameters are `spark` and `tables_dir`. If its result
can be expressed exactly in SQL, a `NAME.sql` file next to its module provides a reference
implementation in DuckDB's dialect, written for readability rather than scale.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from gatelog.schema import DIMENSIONS, ENRICHED_COLUMNS, POPULATED_COLUMNS

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PACKAGES = (
    "sources",
    "plans",
    "streaming",
    "quality",
    "reports",
    "security",
    "models",
)
_COLUMN_LISTS = {
    "dimensions": DIMENSIONS,
    "filled_columns": POPULATED_COLUMNS,
    "enriched_columns": ENRICHED_COLUMNS,
}


def discover_queries() -> dict[str, Query]:
    """Return all log queries, keyed and sorted by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [_PACKAGE_DIR / package], f"{__package__}.{package}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: function for name, function in members if _is_query(function)
            }
    return dict(sorted(queries.items()))


def load_sql_statement(name: str) -> str | None:
    """Load a query's SQL, if any, expanding each `$placeholder` to a column list or SQL file."""
    if name in _COLUMN_LISTS:
        return ", ".join(_COLUMN_LISTS[name])
    path = next(_PACKAGE_DIR.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {key: load_sql_statement(key) for key in template.get_identifiers()}
    )


def _is_query(function: Callable) -> bool:
    is_helper = function.__name__.startswith(("_", "read_"))
    parameters = list(inspect.signature(function).parameters)
    return not is_helper and parameters[:2] == ["spark", "tables_dir"]
