"""Comparing query results with their SQL statements, which DuckDB runs."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gatelog.catalog import load_sql_statement
from gatelog.sources.tables import TABLE_COLUMNS


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    """Run a statement with a view for each input table in the folder."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_COLUMNS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, tables_dir: str, name: str) -> None:
    """Check a result against the statement of that name."""
    assert_same_rows(result.toArrow(), run_sql(tables_dir, load_sql_statement(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Compare columns by name and rows as a multiset. Only floats get any tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    floats = [field.name for field in actual.schema if pa.types.is_floating(field.type)]
    exact = [name for name in actual.column_names if name not in floats]
    got = _to_row_tuples(actual, exact)
    wanted = _to_row_tuples(expected, exact)
    extra = Counter(got) - Counter(wanted)
    missing = Counter(wanted) - Counter(got)
    assert not extra and not missing, (
        f"{exact}\n{extra.total()} unexpected: {list(extra)[:3]}\n"
        f"{missing.total()} missing: {list(missing)[:3]}"
    )
    wanted_floats = dict(zip(wanted, _to_row_tuples(expected, floats)))
    for key, values in zip(got, _to_row_tuples(actual, floats)):
        for value, target in zip(values, wanted_floats[key]):
            assert math.isclose(value, target, rel_tol=1e-9), (key, value, target)


def _to_row_tuples(table: pa.Table, names: list[str]) -> list[tuple]:
    def values(column: pa.ChunkedArray) -> list:
        is_time = pa.types.is_timestamp(column.type)
        return (column.cast(pa.timestamp("us")) if is_time else column).to_pylist()

    return list(zip(*(values(table[name]) for name in names)))
