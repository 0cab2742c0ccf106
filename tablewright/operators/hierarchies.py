"""Adjacency-list hierarchies of any depth, which may contain missing parents and cycles.

Both operators use pointer jumping, doubling the distance each iteration, so a depth of a million takes twenty
iterations. Each iteration is materialized to shared storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column, alias_columns
from tablewright.functions.numbers import zero_if_null
from tablewright.operators.joins import lookup_join
from tablewright.operators.sets import union_all
from tablewright.operators.skew import prepare_for_reuse
from tablewright.workspace import materialize_with_metrics, release


def resolve_paths(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Return each node's ``outcome``, root (``top_id``), ``depth`` and root-to-node ``id_path``.

    The outcome is ``rooted`` if the ancestor chain ends at a null parent, ``orphaned`` if it ends at a missing
    parent, and ``looping``, with the other columns null, if it enters a cycle.
    """
    outcome = F.col("outcome")
    current_df = nodes.select(
        column(node).alias("node"),
        column(parent).alias("up"),
        F.array(node).alias("path"),
        F.when(column(parent).isNull(), "rooted").alias("outcome"),
    )
    resolved_dfs = []
    while True:
        ancestors_df = union_all([*resolved_dfs, current_df]).toDF(
            "up", "their_up", "their_path", "their_outcome"
        )
        resolved_dfs.append(current_df.filter(outcome.isNotNull()))
        ancestor_found = F.col("their_path").isNotNull()
        extended_df = lookup_join(
            current_df.filter(outcome.isNull()), ancestors_df, ["up"]
        ).select(
            "node",
            F.col("their_up").alias("up"),
            F.when(ancestor_found, F.concat("their_path", "path"))
            .otherwise(F.col("path"))
            .alias("path"),
            F.when(ancestor_found, F.col("their_outcome"))
            .otherwise("orphaned")
            .alias("outcome"),
        )
        current_df, metrics = materialize_with_metrics(
            extended_df, rows=F.count("*"), ended=F.count(outcome)
        )
        # The shallowest unresolved node with a finite ancestor chain always resolves in the next iteration.
        # If none resolved, every remaining node is in or below a cycle.
        if metrics["ended"] in (0, metrics["rows"]):
            break
    path = F.when(outcome.isNotNull(), F.col("path"))
    return union_all([*resolved_dfs, current_df]).select(
        F.col("node").alias(node),
        F.coalesce(outcome, F.lit("looping")).alias("outcome"),
        path[0].alias("top_id"),
        (F.array_size(path) - 1).cast("long").alias("depth"),
        path.alias("id_path"),
    )


def subtree_sums(
    nodes: DataFrame, node: str, parent: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each node's ``value_cols`` and their sums, ``subtree_<value>``, over the node and its descendants.

    The values must not be null. All nodes in a cycle share the same subtree.

    No ancestor list is built. Each node stores the sums of its descendants within some distance and a pointer to
    the ancestor at that distance. Propagating the sums to that ancestor doubles the distance.
    """
    sum_cols = {f"subtree_{name}": name for name in value_cols}
    state = prepare_for_reuse(
        nodes.select(
            *value_cols,
            *alias_columns({"_node": node, "_up": parent, "_least": node, **sum_cols}),
        )
    )
    previous_receivers = None
    while True:
        previous_state = state
        state, metrics = materialize_with_metrics(
            _propagate_sums_up(state, value_cols, list(sum_cols)),
            receivers=F.count_if("_received"),
            relabelled=F.count_if("_relabelled"),
        )
        release(previous_state)
        # Only cycle nodes receive sums indefinitely. Their labels converge to the minimum id in their subtree.
        if not metrics["receivers"] or (
            metrics["receivers"] == previous_receivers and not metrics["relabelled"]
        ):
            break
        previous_receivers = metrics["receivers"]
    if metrics["receivers"]:
        state = state.filter(~F.col("_received")).unionByName(
            _recompute_cycle_sums(state, sum_cols)
        )
    return state.select(F.col("_node").alias(node), *value_cols, *sum_cols)


def _propagate_sums_up(
    state: DataFrame, value_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    descendant_sums_df = (
        state.filter(F.col("_up").isNotNull())
        .groupBy(F.col("_up").alias("_node"))
        .agg(
            F.min("_least").alias("_least_below"),
            *(F.sum(name).alias(f"_{name}_below") for name in sum_cols),
        )
    )
    ancestors_df = state.filter(F.col("_up").isNotNull()).select(
        F.col("_node").alias("_up"), F.col("_up").alias("_further")
    )
    return (
        lookup_join(state, ancestors_df, ["_up"])
        .join(descendant_sums_df, "_node", "left")
        .select(
            *value_cols,
            "_node",
            F.col("_further").alias("_up"),
            F.least("_least", "_least_below").alias("_least"),
            *(
                (F.col(name) + zero_if_null(f"_{name}_below")).alias(name)
                for name in sum_cols
            ),
            F.col("_least_below").isNotNull().alias("_received"),
            (F.col("_least_below") < F.col("_least")).alias("_relabelled"),
        )
    )


def _recompute_cycle_sums(state: DataFrame, sum_cols: dict[str, str]) -> DataFrame:
    """Return the cycle nodes with recomputed sums, since propagating around a cycle counts values repeatedly."""
    cycle_nodes_df = state.filter("_received").drop(*sum_cols)
    cycle_labels_df = cycle_nodes_df.select(
        F.col("_node").alias("_up"), F.col("_least").alias("_loop")
    )
    totals_df = (
        lookup_join(state, cycle_labels_df, ["_up"], "inner")
        .groupBy(F.col("_loop").alias("_least"))
        .agg(*(F.sum(value_col).alias(name) for name, value_col in sum_cols.items()))
    )
    return lookup_join(cycle_nodes_df, totals_df, ["_least"], "inner")
