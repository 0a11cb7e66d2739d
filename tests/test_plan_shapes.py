"""Check physical plan properties that results on small inputs would not reveal."""

import re

import pytest

from gatelog.catalog import discover_queries
from gatelog.plans.reindex import select_rows_to_index
from gatelog.session import session_settings
from gatelog.sources.tables import read_enriched_log
from tests.plans import get_physical_plan
from tests.rows import DAY

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, tables):
    """Yield a helper that returns a query's plan, with auto-broadcast off to mimic large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, tables()))


@pytest.mark.parametrize(
    "name",
    [
        "delta_days",
        "ip_user_attribution",
        "leaver_activity",
        "missing_site_runs",
        "org_unit_usage",
    ],
)
def test_range_and_calendar_joins_are_equi_joins(plan, name):
    assert set(re.findall(r"\w+Join|CartesianProduct", plan(name))) == {"SortMergeJoin"}


@pytest.mark.parametrize("name", ["device_layout_dispatch", "load_reconciliation"])
def test_raw_line_is_split_only_once(plan, name):
    assert plan(name).count("regexp_extract_all") == 1


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_hosts_daily"))


def test_report_scan_prunes_unused_columns(plan):
    read_schema = re.search("ReadSchema: (.*)", plan("day_completeness"))[1]
    assert re.findall(r"(\w+):", read_schema) == ["run_date", "site", "datetime"]


def test_index_window_filters_are_pushed_down_to_unpartitioned_scan(spark, tables):
    window_df = select_rows_to_index(
        read_enriched_log(spark, tables()), [DAY], lookback=5
    )
    pushed_filters = re.search("PushedFilters: (.*)", get_physical_plan(window_df))[1]
    assert "GreaterThanOrEqual(run_date,2025-03-04)" in pushed_filters
    assert "GreaterThanOrEqual(datetime,2025-03-05" in pushed_filters
