"""Aggregation over all chains (simple paths) in a weighted graph.

A path can only revisit a node within a strongly connected component, and it never re-enters a component that it
has left. Visited nodes are therefore tracked only within a component. Paths across components are aggregated into
one row per pair of nodes, regardless of how many there are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns
from tablewright.operators.graphs import find_cycle_edges
from tablewright.operators.joins import join_many_to_many
from tablewright.operators.sets import union_all
from tablewright.workspace import materialize, materialize_with_metrics, release

_ENDPOINT_COLUMNS = ["source", "target"]
_LEVELS_PER_COMPACTION = 8


def chain_totals(edges: DataFrame) -> DataFrame:
    """Return ``chain_count``, ``min_links`` and ``weight`` for each ``source`` and ``target``.

    The output ``weight`` is the product of each chain's edge weights, summed over all chains. ``edges`` must have
    one row with a ``weight`` per pair.
    """
    one = F.lit(1).cast("long")
    base_edges = materialize(
        edges.filter(F.col("source") != F.col("target")).select(
            *_ENDPOINT_COLUMNS,
            one.alias("chain_count"),
            one.alias("min_links"),
            F.col("weight").cast("double"),
        )
    )
    cycle_edges = find_cycle_edges(base_edges)
    internal_chains = _chains_within_components(
        materialize(base_edges.join(cycle_edges, _ENDPOINT_COLUMNS, "left_semi"))
    )
    cross_component_edges = base_edges.join(cycle_edges, _ENDPOINT_COLUMNS, "left_anti")
    # A segment is an edge into a component, optionally followed by a chain within it. Every cross-component
    # chain is a sequence of segments, optionally prefixed by a chain within its first component.
    cross_component_chains = _compose_acyclic_chains(
        materialize(
            _aggregate_chains(
                cross_component_edges.unionByName(
                    _join_chains(cross_component_edges, internal_chains)
                )
            )
        )
    )
    return _aggregate_chains(
        union_all(
            [
                internal_chains,
                cross_component_chains,
                _join_chains(internal_chains, cross_component_chains),
            ]
        )
    )


def _chains_within_components(edges: DataFrame) -> DataFrame:
    """Extend chains one edge at a time, aggregating those with the same endpoints and set of visited nodes."""
    frontier = edges.withColumn("nodes", F.sort_array(F.array(*_ENDPOINT_COLUMNS)))
    levels = [edges]
    is_unvisited = ~F.array_contains("first.nodes", F.col("target"))
    visited_nodes = F.sort_array(F.array_append("first.nodes", F.col("target")))
    while True:
        extended_chains = _aggregate_chains(
            _join_chains(frontier, edges, is_unvisited, nodes=visited_nodes), "nodes"
        )
        frontier, metrics = materialize_with_metrics(
            extended_chains, bundles=F.count("*")
        )
        if not metrics["bundles"] or len(levels) == _LEVELS_PER_COMPACTION:
            compacted = materialize(
                _aggregate_chains(union_all(level.drop("nodes") for level in levels))
            )
            release(*(level for level in levels if level is not edges))
            levels = [compacted]
        if not metrics["bundles"]:
            return levels[0]
        levels.append(frontier)


def _compose_acyclic_chains(segments: DataFrame) -> DataFrame:
    """Return all chains of one or more ``segments``, which must form a DAG. Each iteration doubles the depth."""
    chains = segments.withColumn("longest", F.lit(True))
    while True:
        extended_chains = _join_chains(
            chains.filter("longest"), chains, longest=F.col("longest")
        )
        previous_chains = chains
        merged = chains.withColumn("longest", F.lit(False)).unionByName(extended_chains)
        chains, metrics = materialize_with_metrics(
            _aggregate_chains(merged, "longest"), open=F.count_if("longest")
        )
        release(previous_chains)
        if not metrics["open"]:
            return chains.drop("longest")


def _join_chains(
    prefixes: DataFrame,
    suffixes: DataFrame,
    condition: Column | None = None,
    **extra_columns: Column
) -> DataFrame:
    """Extend each chain in ``prefixes`` with the ``suffixes`` that start at its target.

    ``condition`` and ``extra_columns`` can access the prefix row through the struct column ``first``.
    """
    prefix = F.col("first")
    keyed_prefixes = prefixes.select(
        F.col("source").alias("start"),
        F.col("target").alias("source"),
        F.struct("*").alias("first"),
    )
    return join_many_to_many(keyed_prefixes, suffixes, ["source"], condition).select(
        F.col("start").alias("source"),
        "target",
        (prefix["chain_count"] * F.col("chain_count")).alias("chain_count"),
        (prefix["min_links"] + F.col("min_links")).alias("min_links"),
        (prefix["weight"] * F.col("weight")).alias("weight"),
        *alias_columns(extra_columns),
    )


def _aggregate_chains(chains: DataFrame, *extra_keys: str) -> DataFrame:
    return chains.groupBy(*_ENDPOINT_COLUMNS, *extra_keys).agg(
        F.sum("chain_count").alias("chain_count"),
        F.min("min_links").alias("min_links"),
        F.sum("weight").alias("weight"),
    )
