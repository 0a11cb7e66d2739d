"""Boundary tests covering both sides of each security detection threshold."""

from itertools import accumulate

from gatelog.security.behaviour import (
    beacon_candidates,
    browsing_sessions,
    upload_spikes,
)
from gatelog.security.hosts import (
    frequent_host_sets,
    similar_hosts,
    virus_host_exposure,
)
from gatelog.security.identity import ip_user_attribution
from tests.rows import at, content, request


def test_beacons_require_minimum_gap_count_regularity_and_duration(spark, tables):
    gaps_by_client = {
        "just regular": [100] * 6 + [90, 110, 111, 5000],
        "irregular": [100] * 7 + [89, 111, 5000],
        "too few": [100] * 9,
        "too fast": [29] * 10,
    }
    rows = [
        request(c_ip=client, cs_host="a.test", datetime=at(second + fraction))
        for client in gaps_by_client
        for second in accumulate(gaps_by_client[client], initial=0)
        for fraction in (0, 0.9)
    ]
    actual = beacon_candidates(spark, tables(proxy_log=rows)).collect()
    assert actual == [("just regular", "a.test", 10, 100, 8, at(), at(5911))]


def test_upload_spike_requires_three_baseline_days_and_over_ten_times_mean(
    spark, tables
):
    uploads_by_user = {
        "spike": {-14: 100_000, -2: 200_000, -1: -5, 0: 1_000_001},
        "exactly tenfold": {-3: 100_000, -2: 100_000, -1: 100_000, 0: 1_000_000},
        "old baseline": {-15: 1, -2: 1, -1: 1, 0: 10**9},
        "small": {-3: 1, -2: 1, -1: 1, 0: 999_999},
    }
    rows = [
        request(cs_username=user, datetime=at(days=offset), cs_bytes=sent_bytes)
        for user in uploads_by_user
        for offset, sent_bytes in uploads_by_user[user].items()
    ]
    rows.append(request(cs_username="small", cs_bytes=10**9, sc_filter_result="DENIED"))
    spikes_df = upload_spikes(spark, tables(proxy_log=rows))
    assert content(spikes_df, "cs_username", "baseline_mean") == {("spike", 100_000): 1}


def test_session_splits_only_when_idle_gap_exceeds_thirty_minutes(spark, tables):
    rows = [
        request(cs_username="ann", datetime=at(second))
        for second in (0, 1800, 3600.000001)
    ]
    sessions_df = browsing_sessions(spark, tables(proxy_log=rows))
    assert content(sessions_df, "session_start", "cnt") == {
        (at(), 2): 1,
        (at(3600.000001), 1): 1,
    }


def test_attribution_lookback_is_one_hour_inclusive(spark, tables):
    rows = [
        request(cs_username=user, c_ip="x", datetime=at(10)) for user in ("bob", "ann")
    ]
    rows += [
        request(uuid=str(second), c_ip="x", datetime=at(second))
        for second in (9, 10, 3610, 3610.5)
    ]
    attributed_df = ip_user_attribution(spark, tables(proxy_log=rows)).select(
        "uuid", "attributed_user"
    )
    assert dict(attributed_df.collect()) == {
        "9": None,
        "10": "ann",
        "3610": "ann",
        "3610.5": None,
    }


def test_exposure_window_is_one_day_before_and_after_inclusive(spark, tables):
    offsets = (-86400.5, -86400, 86400, 86400.5)
    rows = [
        request(cs_host="a.test", c_ip=str(second), datetime=at(second))
        for second in offsets
    ]
    rows.append(request(cs_host="a.test", x_virus_id="Made.Up"))
    exposure_df = virus_host_exposure(spark, tables(proxy_log=rows * 2))
    assert content(exposure_df, "c_ip", "cnt") == {("-86400", 1): 1, ("86400", 1): 1}


def test_frequent_itemsets_are_limited_to_four_hosts(spark, tables):
    rows = [
        request(cs_username="robot", cs_host=f"h{host}.test", datetime=at(days=offset))
        for host in range(30)
        for offset in range(5)
    ]
    itemsets_df = frequent_host_sets(spark, tables(proxy_log=rows))
    assert content(itemsets_df, "set_size", "support") == {
        (2, 1): 435,
        (3, 1): 4060,
        (4, 1): 27405,
    }


def test_similar_hosts_require_five_distinct_non_null_users(spark, tables):
    users_by_host = {
        "a": "12345",
        "B": "12345",
        "c": "1234567",
        "few": [*"1234", None],
        "far": "16789",
    }
    rows = [
        request(cs_host=host, cs_username=user)
        for host in users_by_host
        for user in users_by_host[host]
    ]
    actual = similar_hosts(spark, tables(proxy_log=rows * 2)).collect()
    assert sorted(actual) == [
        ("B", "a", 5, 1.0),
        ("B", "c", 5, 5 / 7),
        ("a", "c", 5, 5 / 7),
    ]
