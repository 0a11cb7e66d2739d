"""Graph algorithms implemented as iterative joins over edge tables of `src` and `dst`.

Each iteration is materialized to shared storage, so query plans stay small and a lost executor
costs at most one iteration. Joins are always between materialized tables, which lets adaptive query
execution split the skewed partitions of high-degree nodes. Values sent to those nodes are partially
aggregated before the shuffle.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gatelog.functions.measures import sum_columns, total
from gatelog.operators.lookup import join_lookup
from gatelog.session import materialize, materialize_with_metrics, new_work_folder

HOPS_PER_PRUNING = 4


def connected_components(edges: DataFrame, max_task_edges: int = 100_000) -> DataFrame:
    """Label each `node` of an undirected graph with a representative node as its `component`.

    Each iteration contracts every node into the member of its neighbourhood with the lowest hash.
    Reseeding the hash each time shrinks the graph by a constant factor regardless of topology, so
    even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor, ICDE 2020). The first
    iteration compares node IDs instead, which immediately collapses a star centred on its lowest
    ID. Once at most `max_task_edges` edges remain, a single task finishes with union-find.
    """
    contractions = []
    edges = materialize(edges.select("src", "dst").distinct())
    for seed in count():
        priorities = [
            f"xxhash64({seed}, {col})" if seed else "0" for col in edges.columns
        ]
        src, dst = (
            f"struct({priority} AS lot, {col} AS id)"
            for priority, col in zip(priorities, edges.columns)
        )
        candidates = edges.selectExpr(
            "explode(array(src, dst)) AS node", f"least({src}, {dst}) AS vote"
        )
        labels = materialize(
            candidates.groupBy("node").agg(F.min("vote")["id"].alias("component"))
        )
        contractions.append(labels)

        contracted = _relabel(_relabel(edges, "src", labels), "dst", labels).where(
            "src != dst"
        )
        contracted = contracted.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, metrics = materialize_with_metrics(
            contracted.distinct(), remaining=F.count("*")
        )
        if metrics["remaining"] <= max_task_edges:
            break

    components = (
        materialize(_union_find(edges)) if metrics["remaining"] else contractions.pop()
    )
    for labels in reversed(contractions):
        components = _relabel(labels, "component", components)
    return components


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents = {}

        def find_root(node: Hashable) -> Hashable:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for src, dst in zip(batch["src"], batch["dst"]):
                min_root, max_root = sorted((find_root(src), find_root(dst)))
                parents[max_root] = min_root
        yield pd.DataFrame(
            {"node": list(parents), "component": list(map(find_root, parents))}
        )

    id_type = edges.schema["src"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        label_components, f"node {id_type}, component {id_type}"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, keeping unmatched nodes."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run PageRank on the distinct edges, returning `node`, `score`, `in_degree` and `out_degree`.

    Dangling nodes distribute their score evenly across all nodes. That share and the teleportation
    term are the same for every node, so each iteration stores only the contributions along edges
    and derives the common `base_score` from their total.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
    )
    nodes, metrics = materialize_with_metrics(
        degrees.withColumn("inflow", F.lit(0.0)), size=F.count("*")
    )
    num_nodes = max(metrics["size"], 1)

    base_score = 1 / num_nodes
    sum_exprs = sum_columns("in_degree", "out_degree", "inflow")
    total_inflow = total("inflow")
    for _ in range(iterations):
        contribution = F.try_divide(
            base_score + damping * F.col("inflow"), "out_degree"
        ).alias("inflow")
        outgoing = edges.join(nodes.select("node", contribution), F.expr("src = node"))
        incoming = outgoing.selectExpr(
            "dst AS node", "0L AS in_degree", "0L AS out_degree", "inflow"
        )
        reset_nodes = nodes.selectExpr(
            "node", "in_degree", "out_degree", "0D AS inflow"
        )
        updated = reset_nodes.unionByName(incoming).groupBy("node").agg(*sum_exprs)
        nodes, metrics = materialize_with_metrics(updated, flow=total_inflow)
        base_score = (1 - damping * metrics["flow"]) / num_nodes
    score = base_score + damping * F.col("inflow")
    return nodes.select("node", score.alias("score"), "in_degree", "out_degree")


def nearest_target(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return `node`, `hops` and nearest `target` for each node that can reach a node in `targets`.

    Runs a multi-source breadth-first search backwards from the targets, breaking ties by lowest
    target. Each hop writes only newly visited nodes. Outgoing edges of visited nodes are pruned
    every HOPS_PER_PRUNING hops.
    """
    edges = edges.select("src", "dst").distinct()
    frontier = targets.selectExpr("node", "0 AS hops", "node AS target").distinct()
    work_dir = new_work_folder(edges.sparkSession, "reached")

    def read_visited(hops: Iterable[int]) -> DataFrame:
        reader = edges.sparkSession.read.schema(frontier.schema)
        return reader.parquet(*(f"{work_dir}/{hop_index}" for hop_index in hops))

    def exclude_visited(df: DataFrame, hops: Sequence[int]) -> DataFrame:
        return (
            df.join(read_visited(hops), F.expr("src = node"), "left_anti")
            if hops
            else df
        )

    recent_hops = []
    for hop in count():
        observation = Observation()
        frontier.observe(observation, F.count("*").alias("nodes")).write.parquet(
            f"{work_dir}/{hop}"
        )
        if not observation.get["nodes"]:
            return read_visited(range(hop + 1))
        recent_hops.append(hop)
        if hop % HOPS_PER_PRUNING == 0:
            edges, recent_hops = materialize(exclude_visited(edges, recent_hops)), []
        in_edges = edges.join(
            read_visited([hop]).selectExpr("node AS dst", "target"), "dst"
        )
        nearest = exclude_visited(
            in_edges.groupBy("src").agg(F.min("target").alias("target")), recent_hops
        )
        frontier = nearest.selectExpr("src AS node", f"{hop + 1} AS hops", "target")


def roll_up_hierarchy(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum integer `measures` over each `node` and all its descendants.

    `parent` is null or references another row's `node`, and cycles are allowed. Adds `total_NAME`
    for each measure, plus `root` and `depth`, which are null if the ancestor chain enters a cycle.

    Uses pointer jumping: each iteration doubles the distance covered by a node's ancestor pointer.
    This takes O(log n) iterations and never builds the transitive closure.
    """
    state = nodes.selectExpr(
        "node",
        *measures,
        "parent AS pointer",
        "node AS root",
        "0L AS depth",
        "node AS least_seen",
        *(f"{name} AS total_{name}" for name in measures),
    )
    state = materialize(state)
    prev_target_count = None
    while True:
        state, metrics = materialize_with_metrics(
            _jump_pointers(state, measures),
            climbing=F.count("pointer"),
            pointed_at=F.count_if("is_pointed_at"),
            changed=F.count_if("saw_lesser"),
        )
        # Once the number of pointer targets stops decreasing, they are exactly the nodes on cycles.
        if not metrics["climbing"] or (
            metrics["pointed_at"] == prev_target_count and not metrics["changed"]
        ):
            break
        prev_target_count = metrics["pointed_at"]
    return _resolve_cycles(state, measures)


def _jump_pointers(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    # Totals on a cycle count nodes repeatedly and may overflow. `_resolve_cycles` replaces them.
    ancestors = state.selectExpr(
        "node AS pointer", "struct(pointer, root, depth, least_seen) AS above"
    )
    descendant_totals = state.groupBy(F.col("pointer").alias("node")).agg(
        F.struct(*(F.try_sum(f"total_{name}").alias(name) for name in measures)).alias(
            "below"
        )
    )
    joined = state.join(ancestors, "pointer", "left").join(
        descendant_totals, "node", "left"
    )
    return joined.selectExpr(
        "node",
        *measures,
        "above.pointer AS pointer",
        "coalesce(above.root, root) AS root",
        "depth + coalesce(above.depth + 1, 0) AS depth",
        "least(least_seen, above.least_seen) AS least_seen",
        *(f"try_add(total_{m}, coalesce(below.{m}, 0)) AS total_{m}" for m in measures),
        "below IS NOT NULL AS is_pointed_at",
        "above.least_seen < least_seen AS saw_lesser",
    )


def _resolve_cycles(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Assign each node on a cycle the totals of all nodes whose ancestor chains enter it."""
    cycle_ids = state.selectExpr("node AS pointer", "least_seen AS cycle")
    cycle_totals = state.join(cycle_ids, "pointer").groupBy("cycle")
    cycle_totals = cycle_totals.agg(F.struct(*sum_columns(*measures)).alias("whole"))
    is_on_cycle = F.col("is_pointed_at") & F.isnotnull("pointer")
    labelled = state.withColumn("cycle", F.when(is_on_cycle, F.col("least_seen")))
    return join_lookup(labelled, materialize(cycle_totals), ["cycle"]).selectExpr(
        "node",
        *measures,
        "if(pointer IS NULL, root, NULL) AS root",
        "if(pointer IS NULL, depth, NULL) AS depth",
        *(f"coalesce(whole.{name}, total_{name}) AS total_{name}" for name in measures),
    )
