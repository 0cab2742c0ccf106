"""Graph algorithms on ``source``/``target`` edge lists: connected components, shortest paths and cycle detection.

The algorithms run to convergence with no iteration limit, and each iteration is materialized to shared storage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import make_struct
from tablewright.operators.joins import (
    SALT,
    join_many_to_many,
    lookup_join,
    explode_salts,
    with_salt,
)
from tablewright.operators.sets import union_all
from tablewright.operators.skew import hot_keys, is_small
from tablewright.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_bucketed,
    release,
)

_FRONTIERS_PER_COMPACTION = 8
_TRIM_THRESHOLD = 0.8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a representative node of its ``component``.

    Each iteration contracts every node into a neighbour and drops the resulting self-loops. The graph
    shrinks by a constant factor per iteration, regardless of its diameter or degree skew.
    """
    edges, edge_count = _materialize_undirected_edges(edges)
    mappings = []
    for seed in count():
        mapping = _merge_neighbours(edges, seed)
        mappings.append(mapping)
        relabelled = edges
        for endpoint in ("source", "target"):
            labels = mapping.select(
                F.col("node").alias(endpoint),
                F.col("component").alias(f"new_{endpoint}"),
            )
            relabelled = lookup_join(
                relabelled, labels, [endpoint], "inner", sample_from=edges
            )
        previous = edges
        edges, edge_count = _materialize_undirected_edges(
            relabelled.select("new_source", "new_target").toDF("source", "target")
        )
        release(previous)
        if not edge_count:
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"]
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _materialize_undirected_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    ordered = edges.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    materialized, metrics = materialize_with_metrics(
        ordered.filter(F.col("source") != F.col("target")).distinct(),
        edges=F.count("*"),
    )
    return materialized, metrics["edges"]


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at the neighbour with the smallest seeded hash, then apply two rounds of pointer jumping."""
    adjacency = F.array(
        make_struct(node="source", neighbour="target"),
        make_struct(node="target", neighbour="source"),
    )
    parent = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    pointers = materialize(
        edges.select(F.inline(adjacency)).groupBy("node").agg(parent.alias("component"))
    )

    # Every pointer chain ends in a two-node cycle; use the smaller node as the representative of both.
    two_hop = lookup_join(
        pointers, pointers.toDF("component", "next"), ["component"], "inner"
    )
    representative = F.when(
        F.col("next") == F.col("node"), F.least("node", "component")
    ).otherwise(F.col("next"))
    compressed = materialize(two_hop.select("node", representative.alias("component")))
    two_hop = lookup_join(
        compressed, compressed.toDF("component", "next"), ["component"], "inner"
    )
    mapping = materialize(two_hop.select("node", F.col("next").alias("component")))
    release(pointers, compressed)
    return mapping


def group_by_shared_keys(df: DataFrame, row_id: str, keys: list[str]) -> DataFrame:
    """Group rows that share a value in any of the ``keys``, directly or transitively. Nulls never match.

    Returns ``row_id``, ``group_id`` (the minimum id in the group) and ``group_size``. Rows that share a value
    are linked to the row with the minimum id rather than pairwise, so each value adds only one edge per row.
    """
    unpivoted = df.select(
        F.col(row_id).alias("source"),
        F.posexplode(F.array(*keys)).alias("key", "value"),
    ).dropna()
    key_stats = unpivoted.groupBy("key", "value").agg(
        F.min("source").alias("target"), F.count("*").alias("rows")
    )
    edges = lookup_join(
        unpivoted, key_stats.filter(F.col("rows") > 1), ["key", "value"], "inner"
    )
    members = materialize(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = lookup_join(members, groups, ["component"], "inner").withColumnRenamed(
        "node", row_id
    )
    return df.join(grouped, row_id, "left").select(
        row_id,
        F.coalesce("group_id", row_id).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from the nodes in the single column of ``origins``.

    Returns each reachable ``node``, its minimum number of ``hops`` and the smallest ``origin`` at that distance.
    The edges are salted and bucketed up front, so each iteration shuffles only its frontier. Edges into visited
    nodes are pruned every few iterations.
    """
    edges = materialize(
        edges.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    skewed_keys = {} if is_small(edges) else hot_keys(edges, ["source"])
    active_edges = _materialize_by_source(with_salt(edges, ["source"], skewed_keys))
    release(edges)
    frontier = (
        origins.toDF("node")
        .distinct()
        .withColumns({"hops": F.lit(0).cast("long"), "origin": F.col("node")})
    )
    visited = [frontier]
    for hops in count(1):
        salted = explode_salts(
            frontier.select(F.col("node").alias("source"), "origin"),
            ["source"],
            skewed_keys,
        )
        outgoing_edges = active_edges.join(salted, ["source", SALT])
        neighbours = outgoing_edges.groupBy(F.col("target").alias("node")).agg(
            F.lit(hops).cast("long").alias("hops"), F.min("origin").alias("origin")
        )
        frontier, metrics = materialize_with_metrics(
            neighbours.join(union_all(visited), "node", "left_anti"), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            release(active_edges, frontier)
            return union_all(visited)
        if len(visited) == _FRONTIERS_PER_COMPACTION:
            previous = [active_edges, *visited]
            visited = [materialize(union_all(visited))]
            remaining_edges = active_edges.join(
                visited[0], F.col("target") == F.col("node"), "left_anti"
            )
            active_edges = _materialize_by_source(remaining_edges)
            release(*previous)
        visited.append(frontier)


def _materialize_by_source(edges: DataFrame) -> DataFrame:
    return (
        materialize(edges)
        if is_small(edges)
        else materialize_bucketed(edges, ["source", SALT])
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of nodes with a path from ``source`` to ``target``.

    Uses path doubling: each iteration extends the pairs at the current maximum distance by all known pairs.
    """
    closure = edges.select("source", "target", F.lit(True).alias("furthest"))
    while True:
        frontier = closure.filter("furthest").select(
            F.col("source").alias("start"), F.col("target").alias("source")
        )
        extended = join_many_to_many(closure, frontier, ["source"]).select(
            "start", "target", "furthest"
        )
        previous = closure
        merged = closure.withColumn("furthest", F.lit(False)).union(extended)
        closure, metrics = materialize_with_metrics(
            merged.groupBy("source", "target").agg(F.min("furthest").alias("furthest")),
            open=F.count_if("furthest"),
        )
        release(previous)
        if not metrics["open"]:
            return closure.drop("furthest")


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` of each edge that is part of a directed cycle.

    Edges with no predecessor or no successor are trimmed until the graph stops shrinking significantly. Cycles are
    then detected using the transitive closure of the remaining edges.
    """
    candidates, size = edges.select("source", "target"), float("inf")
    while True:
        targets, sources = (
            candidates.select(endpoint).distinct() for endpoint in ("target", "source")
        )
        trimmed = candidates.join(targets.toDF("source"), "source", "left_semi")
        trimmed = trimmed.join(sources.toDF("target"), "target", "left_semi")
        previous, previous_size = candidates, size
        candidates, metrics = materialize_with_metrics(trimmed, size=F.count("*"))
        release(previous)
        if not 0 < (size := metrics["size"]) < _TRIM_THRESHOLD * previous_size:
            break
    reversed_closure = transitive_closure(candidates).toDF("target", "source")
    return materialize(
        candidates.join(reversed_closure, ["source", "target"], "left_semi")
    )
