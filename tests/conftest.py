import os
import time

import pytest

from gatelog.session import build_session
from tests.rows import content, write_tables


@pytest.fixture(scope="session")
def spark():
    # collect() returns timestamps in the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Tuned for small tables: write partitions on all cores and list them on the driver.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes row lists, keyed by table name, and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def result(spark, tables):
    """Return a function that runs a query on the given tables and returns its rows as a set.

    The function selects `columns`, if given, and asserts that there are no duplicate rows.
    """

    def run_query(query, columns="", **rows_by_table):
        row_counts = content(query(spark, tables(**rows_by_table)), *columns.split())
        assert row_counts.total() == len(row_counts)
        return set(row_counts)

    return run_query
