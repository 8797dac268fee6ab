"""Connected components and shortest paths in an undirected graph with bigint edge columns `a`, `b`.

Large subgraphs are processed with distributed joins. Once a count shows that a subgraph fits in one
task, it is solved in memory, which avoids running a Spark job for every hop of a long path.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rollbook.operators.skew import salted_lookup_join
from rollbook.storage.scratch import materialize

# Maximum number of edges in a subgraph processed by a single task.
TASK_EDGES = 250_000
# BFS steps before the remaining graph is split into components again. Doubles after each round.
_FIRST_STEPS = 4


def connected_components(
    edges: DataFrame, max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Return each `node` that has an edge and its `component`, identified by a member node's ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash. Each iteration removes a constant fraction of the nodes
    regardless of topology, so the number of iterations is logarithmic in the graph size.
    """
    edges = materialize(_normalize_edges(edges))
    leader_mappings: list[DataFrame] = []
    while edges.count() > max_task_edges:
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    components = edges.coalesce(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    for mapping in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        components = salted_lookup_join(
            mapping, leader_components, ["leader"], spread_by="node"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def nearest_sources(
    edges: DataFrame, seeds: DataFrame, max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Return each reachable `node` with its `distance` and the smallest `source` at that distance.

    `seeds` has one row per starting `node`, with its `source`. Small components are searched in
    memory, many per task. Large components take one join per BFS step, and their unvisited parts
    are periodically split into components again.
    """
    arcs = materialize(_symmetrize_edges(_normalize_edges(edges)))
    frontier = seeds.select("node", "source")
    distance = 0
    steps = _FIRST_STEPS
    results = [frontier.withColumn("distance", lit(distance))]
    while True:
        local_results, arcs = _search_small_components(arcs, frontier, max_task_edges)
        results.append(local_results.withColumn("distance", col("distance") + distance))
        for _ in range(steps):
            if arcs.isEmpty() or frontier.isEmpty():
                return reduce(DataFrame.unionByName, results)
            frontier, arcs = _advance_frontier(frontier, arcs)
            distance += 1
            results.append(frontier.withColumn("distance", lit(distance)))
        steps *= 2


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reversed_edge)))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its `leader`: the node with the lowest hash among itself and its neighbours."""
    node, neighbour = (
        struct(xxhash64(lit(seed), end), col(end).alias("id")) for end in "ab"
    )
    leader = F.min(least(node, neighbour))["id"]
    return (
        _symmetrize_edges(edges)
        .groupBy(col("a").alias("node"))
        .agg(leader.alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for end in "ab":
        leader_lookup = leaders.toDF(end, f"leader_{end}")
        joined = salted_lookup_join(
            joined, leader_lookup, [end], spread_by=["a", "b"], like=edges
        )
    return _normalize_edges(joined.select("leader_a", "leader_b").toDF("a", "b"))


def _advance_frontier(
    frontier: DataFrame, arcs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the next BFS frontier and the arcs with no endpoint in the current one."""
    remaining = salted_lookup_join(
        arcs, frontier.toDF("b", "source"), ["b"], "left_anti", spread_by="a"
    )
    joined = salted_lookup_join(
        remaining, frontier.toDF("a", "source"), ["a"], spread_by="b", like=arcs
    )
    joined = materialize(joined)
    is_traversed = col("source").isNotNull()
    next_frontier = (
        joined.filter(is_traversed)
        .groupBy("b")
        .agg(F.min("source"))
        .toDF("node", "source")
    )
    return materialize(next_frontier), joined.filter(~is_traversed).select("a", "b")


def _search_small_components(
    arcs: DataFrame, frontier: DataFrame, max_task_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Run BFS on small components. Return the newly reached nodes and the large components' arcs."""
    degrees = arcs.groupBy(col("a").alias("node")).count()
    nodes = materialize(
        connected_components(arcs, max_task_edges).join(degrees, "node")
    )
    component_sizes = nodes.groupBy("component").agg(F.sum("count").alias("arcs"))
    small_components = component_sizes.filter(col("arcs") <= 2 * max_task_edges)

    # Hash components into enough buckets to keep each roughly within the per-task size limit.
    parallelism = arcs.sparkSession.sparkContext.defaultParallelism
    bucket_id = pmod(
        xxhash64("component"),
        lit(max(parallelism, ceil(arcs.count() / max_task_edges))),
    )
    node_buckets = salted_lookup_join(
        nodes, small_components, ["component"], "left_semi", spread_by="node"
    )
    node_buckets = node_buckets.select("node", bucket_id.alias("bundle"))

    bucketed_arcs = materialize(
        salted_lookup_join(arcs, node_buckets.toDF("a", "bundle"), ["a"], spread_by="b")
    )
    results = (
        bucketed_arcs.filter(isnotnull("bundle"))
        .groupBy("bundle")
        .cogroup(frontier.join(node_buckets, "node").groupBy("bundle"))
        .applyInArrow(_breadth_first, "node bigint, distance int, source bigint")
    )
    return results, bucketed_arcs.filter(isnull("bundle")).select("a", "b")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each component with its smallest node ID, so task retries are deterministic."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent[parent_node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted([find_root(a), find_root(b)])
            parent[high] = low
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )


def _breadth_first(arcs: pa.Table, starts: pa.Table) -> pa.Table:
    neighbours = defaultdict(list)
    for a, b in zip(arcs["a"].to_pylist(), arcs["b"].to_pylist()):
        neighbours[a].append(b)

    frontier = dict(zip(starts["node"].to_pylist(), starts["source"].to_pylist()))
    visited, results, distance = set(frontier), [], 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for node, source in frontier.items():
            for neighbour in neighbours[node]:
                if neighbour not in visited:
                    next_frontier[neighbour] = min(
                        source, next_frontier.get(neighbour, source)
                    )
        frontier, distance = next_frontier, distance + 1
        visited.update(next_frontier)
        results += (
            {"node": n, "distance": distance, "source": s}
            for n, s in next_frontier.items()
        )
    schema = pa.schema(
        {"node": pa.int64(), "distance": pa.int32(), "source": pa.int64()}
    )
    return pa.Table.from_pylist(results, schema)
