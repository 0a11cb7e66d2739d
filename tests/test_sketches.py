import pytest

from gatelog.reports.sketches import (
    QUANTILES,
    approx_distinct_rollup,
    approx_latency_quantiles,
    rollup_size_by_dimension,
)
from gatelog.schema import DIMENSIONS
from tests.rows import DAY, at, day, request


def test_distinct_estimates_merge_across_days_and_sites(spark, tables):
    logins_by_site_day = {
        ("north", 0): range(20_000),
        ("north", 6): range(10_000, 30_000),
        ("south", 6): range(3),
    }
    rows = [
        request(site=site, datetime=at(days=offset), cs_username=str(login), cs_host="")
        for (site, offset), logins in logins_by_site_day.items()
        for login in logins
    ]
    rows += [request(datetime=at(days=7)), request(datetime=None)]
    expected = {
        ("site_day", "north", DAY): (20_000, 20_000, 1),
        ("site_day", "north", day(6)): (20_000, 20_000, 1),
        ("site_day", "south", day(6)): (3, 3, 1),
        ("site_day", "north", day(7)): (1, 0, 0),
        ("site_week", "north", DAY): (40_000, 30_000, 1),
        ("site_week", "south", DAY): (3, 3, 1),
        ("site_week", "north", day(7)): (1, 0, 0),
        ("all_week", None, DAY): (40_003, 30_000, 1),
        ("all_week", None, day(7)): (1, 0, 0),
    }
    actual = approx_distinct_rollup(spark, tables(proxy_log=rows)).collect()
    assert {row[:3]: row[3:] for row in actual} == {
        period: (cnt, pytest.approx(user_count, rel=0.03), host_count)
        for period, (cnt, user_count, host_count) in expected.items()
    }


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, tables):
    row_count, max_latency = 50_000, 10**18 - 1
    rows = [
        request(s_ip="busy", time_taken=str(3 * (n * 7919 % row_count + 1)))
        for n in range(row_count)
    ]
    rows += [
        request(time_taken=latency) for latency in (str(max_latency), "-1", "1.5", None)
    ]
    quantiles_df = approx_latency_quantiles(spark, tables(proxy_log=rows))
    rows_by_ip = {row.s_ip: row for row in quantiles_df.collect()}
    assert (rows_by_ip["busy"].cnt, rows_by_ip[None].cnt) == (row_count, 1)
    for column, quantile in QUANTILES.items():
        rank, remainder = divmod(rows_by_ip["busy"][column], 3)
        assert remainder == 0 and abs(rank - quantile * row_count) <= 0.005 * row_count
        assert rows_by_ip[None][column] == max_latency


def test_rollup_size_estimates_approximate_group_counts_as_dimensions_are_dropped(
    spark, tables
):
    rows = [
        request(
            datetime=at(days=n % 2),
            c_ip=str(n % 1001),
            cs_host=str(n % 15),
            vid=["", None, "v1"][n % 3],
            r_ip=["", None, "v1"][n % 3],
        )
        for n in range(20_000)
    ]
    actual = sorted(rollup_size_by_dimension(spark, tables(proxy_log=rows)).collect())
    dropped_dimensions = [row.last_dropped for row in actual]
    assert dropped_dimensions[:5] == [None, "c_ip", "cs_host", "r_ip", "vid"]
    assert sorted(dropped_dimensions[1:]) == sorted(DIMENSIONS)
    for dropped_count, _, estimate in actual:
        group_columns = ("datetime", *dropped_dimensions[dropped_count + 1 :])
        groups = {
            tuple(row.get(column) or None for column in group_columns) for row in rows
        }
        assert estimate == pytest.approx(len(groups), rel=0.03)
