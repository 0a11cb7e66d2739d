"""Test the skew-tolerant operators against pure Python reference implementations."""

import random
from collections import Counter
from functools import reduce
from itertools import combinations, pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.operators import similarity
from gatelog.operators.graph import (
    connected_components,
    nearest_target,
    roll_up_hierarchy,
)
from gatelog.operators.itemsets import find_frequent_itemsets
from gatelog.operators.lookup import BROADCAST_LIMIT_SETTING, join_lookup
from gatelog.operators.timeline import Timeline
from gatelog.session import session_settings
from tests.plans import get_physical_plan
from tests.rows import content


def test_salted_lookup_over_broadcast_limit_matches_broadcast_join(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 3 > 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = join_lookup(skewed_df, lookup_df, ["key"])
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
            salted_df = join_lookup(skewed_df, lookup_df, ["key"])
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(salted_df)
        assert content(broadcast_df) == content(salted_df)
        assert max(content(salted_df, F.spark_partition_id(), "key").values()) < 2000


def test_timeline_lag_and_running_total_span_empty_and_populated_buckets(spark):
    positions = {
        "hot": sorted(random.Random(1).sample(range(-500, 500), 300)),
        "lone": [7],
    }
    df = spark.createDataFrame(
        [(k, p) for k in positions for p in positions[k]], "key string, at int"
    )
    timeline = Timeline(["key"], ["at"], F.floor(F.col("at") / 4))
    result_df = timeline.with_running_total(
        timeline.with_previous(df), "total", F.col("at")
    )
    assert set(content(result_df, "key", "previous.at", "at", "total")) == {
        (key, previous, position, sum(key_positions[: n + 1]))
        for key, key_positions in positions.items()
        for n, (previous, position) in enumerate(pairwise([None, *key_positions]))
    }


@pytest.mark.parametrize("task_edges", [0, 50, 100_000])
def test_connected_components_with_long_chain_star_and_self_loop(spark, task_edges):
    groups = [range(300), range(1000, 1400), range(2000, 2001)]
    edges = [
        *pairwise(groups[0]),
        *((n, 1200) for n in groups[1]),
        (2000, 2000),
        (1, 0),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "src int, dst int"), task_edges
    )
    components = (
        result_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [list(group) for group in groups]


def test_nearest_target_follows_edge_direction_and_breaks_ties(spark):
    edges_df = spark.createDataFrame(
        map(tuple, ["ab", "ba", "bz", "by", "zc", "yz"]), ["src", "dst"]
    )
    targets_df = spark.createDataFrame(map(tuple, "xyz"), ["node"])
    expected = [
        ("a", 2, "y"),
        ("b", 1, "y"),
        ("x", 0, "x"),
        ("y", 0, "y"),
        ("z", 0, "z"),
    ]
    assert sorted(nearest_target(edges_df, targets_df).collect()) == expected


def test_nearest_target_visits_each_node_once_on_bidirectional_chain(spark):
    edges = [*pairwise(range(10)), *pairwise(range(9, -1, -1)), (1, 8)]
    edges_df = spark.createDataFrame(edges, "src long, dst long")
    result_df = nearest_target(edges_df, spark.range(1).toDF("node"))
    assert sorted(result_df.collect()) == [(node, node, 0) for node in range(10)]


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(6)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(1, 7))) for _ in range(60)]
    counts = Counter(
        s
        for basket in baskets
        for size in (1, 2, 3)
        for s in combinations(basket, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_itemsets(
        spark.createDataFrame(rows, ["basket", "item"]), 6, max_size=3
    )
    expected = sorted(
        (list(items), support) for items, support in counts.items() if support >= 6
    )
    assert sorted(result_df.collect()) == expected


def test_full_baskets_count_toward_support_without_pair_explosion(spark):
    # Each of the two full baskets has 1.8 billion pairs. No itemset meets min support without them.
    items_df = spark.range(60_000).selectExpr("id AS item", "id - id % 3 AS first")
    baskets_sql = (
        "array(-1, -2, first, first + 1, if(first < 27, first + 2, -3 - item))"
    )
    result_df = find_frequent_itemsets(
        items_df.selectExpr(f"explode({baskets_sql}) AS basket", "item"), 5, max_size=4
    )
    assert sorted(result_df.filter("size(items) > 1").collect()) == sorted(
        (list(itemset), 5)
        for first in range(0, 27, 3)
        for size in (2, 3)
        for itemset in combinations(range(first, first + 3), size)
    )


def test_similarity_is_exact_for_sets_spanning_multiple_bitmaps(spark):
    ranges = {"a": (0, 12_000), "b": (1000, 13_000), "c": (12_500, 20_000)}
    set_dfs = (
        spark.range(*bounds).selectExpr(f"'{name}' item", "id member")
        for name, bounds in ranges.items()
    )
    result_df = similarity.find_similar_sets(
        reduce(DataFrame.union, set_dfs), threshold=0.5
    )
    assert result_df.collect() == [("a", "b", 11_000, 11 / 13)]


def test_hierarchy_totals_with_deep_chains_and_cycles(spark):
    rng = random.Random(2)
    parents = {0: None, **{n: n - 1 for n in range(1, 70)}}
    parents |= {100 + n: 100 + (n + 7) % 37 for n in range(37)}
    parents |= {200: 200, 201: 200, 300: None}
    for node in range(400, 500):
        parents[node] = rng.choice(list(parents))

    def get_ancestor_path(node):
        visited = []
        while node is not None and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited

    expected = set()
    for node in parents:
        root = get_ancestor_path(node)[-1]
        root_and_depth = (
            (root, len(get_ancestor_path(node)) - 1)
            if parents[root] is None
            else (None, None)
        )
        expected.add(
            (
                node,
                node,
                *root_and_depth,
                sum(n for n in parents if node in get_ancestor_path(n)),
            )
        )
    nodes_df = spark.createDataFrame(parents.items(), "node long, parent long")
    result_df = roll_up_hierarchy(
        nodes_df.withColumn("amount", F.col("node")), ["amount"]
    )
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("crowded_bucket", [1, similarity.CROWDED_BUCKET])
def test_similar_sets_against_brute_force_jaccard(spark, monkeypatch, crowded_bucket):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded_bucket)
    rng = random.Random(3)
    sets = [{0, *rng.sample(range(18), rng.randint(2, 10))} for _ in range(120)]
    sets += sets[:10] * 2
    expected = {
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 5
        and 2 * len(set_a & set_b) >= len(set_a | set_b)
    }
    rows = [(item, member) for item, members in enumerate(sets) for member in members]
    memberships_df = spark.createDataFrame(rows, ["item", "member"])
    actual = content(
        similarity.find_similar_sets(memberships_df, threshold=0.5, min_size=5)
    )
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert actual.total() == len(actual) >= 0.98 * len(expected)
