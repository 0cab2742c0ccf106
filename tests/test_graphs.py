"""Test graphs that are too deep, dense or skewed to validate with a recursive query."""

from itertools import permutations
from math import perm
from random import Random
from unittest.mock import patch

from pyspark.sql import functions as F

from tablewright.operators import graphs
from tablewright.operators.chains import chain_totals
from tablewright.operators.graphs import connected_components, nearest_origins
from tablewright.operators.hierarchies import resolve_paths, subtree_sums
from tests.support import assert_rows_equal, create_df, collect_tuples

EDGES_SCHEMA = "source bigint, target bigint"


def test_long_chain_and_hub_each_form_one_component(spark):
    shuffled_nodes = Random(4).sample(range(5000), 5000)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((10_000, leaf) for leaf in range(6000, 9000)),
    ]
    sizes_df = (
        connected_components(create_df(spark, edges, EDGES_SCHEMA))
        .groupBy("component")
        .count()
    )
    assert sorted(count for _, count in collect_tuples(sizes_df)) == [3001, 5000]


def test_nearest_origins_traverses_long_paths_and_breaks_ties_by_lowest_id(spark):
    edges = [
        (1, 10),
        (2, 10),
        (2, 1),
        (10, 10),
        (30, 10),
        (40, 10),
        *((node, node + 1) for node in range(10, 30)),
    ]
    result_df = nearest_origins(
        create_df(spark, edges, EDGES_SCHEMA),
        create_df(spark, [(2,), (1,), (99,)], "id bigint"),
    )
    assert_rows_equal(
        result_df,
        [
            (1, 0, 1),
            (2, 0, 2),
            (99, 0, 99),
            *((node, node - 9, 1) for node in range(10, 31)),
        ],
    )


def test_nearest_origins_samples_large_graph_once_and_drops_scratch_tables(
    spark, as_if_large
):
    edges = [
        *((node, node + 1) for node in range(10)),
        *((3, leaf) for leaf in range(100, 2000)),
    ]
    with patch.object(graphs, "hot_keys", wraps=graphs.hot_keys) as hot_keys_spy:
        result_df = nearest_origins(
            create_df(spark, edges, EDGES_SCHEMA), create_df(spark, [(0,)], "id bigint")
        )
    assert_rows_equal(
        result_df,
        [
            *((node, node, 0) for node in range(11)),
            *((leaf, 4, 0) for leaf in range(100, 2000)),
        ],
    )
    assert hot_keys_spy.call_count == 1
    assert spark.sql("SHOW TABLES LIKE 'scratch*'").isEmpty()


def test_chain_totals_on_complete_graph_match_permutation_counts(spark):
    num_nodes = 14
    counts_by_length = {
        length: perm(num_nodes - 2, length - 1) for length in range(1, num_nodes)
    }
    expected_weight = sum(
        count * 0.1**length for length, count in counts_by_length.items()
    )
    pairs = list(permutations(range(num_nodes), 2))
    totals_df = chain_totals(
        create_df(
            spark, [(*pair, 0.1) for pair in pairs], f"{EDGES_SCHEMA}, weight double"
        )
    )
    assert_rows_equal(
        totals_df,
        [(*pair, sum(counts_by_length.values()), 1, expected_weight) for pair in pairs],
    )


def test_chain_totals_counts_billions_of_paths_without_enumerating_them(spark):
    num_nodes = 36
    edges = [(src, dst, 0.5) for dst in range(num_nodes) for src in range(dst)]
    expected = [
        (src, dst, 2 ** (dst - src - 1), 1, 0.5 * 1.5 ** (dst - src - 1))
        for src, dst, _ in edges
    ]
    assert_rows_equal(
        chain_totals(create_df(spark, edges, f"{EDGES_SCHEMA}, weight double")),
        expected,
    )


def test_subtree_sums_handles_deep_tree_and_counts_cycle_nodes_once(spark):
    depth, cycle_length = 3000, 700
    chain = [(node, node - 1 if node else None) for node in range(depth)]
    cycle = [(-node, -(node % cycle_length) - 1) for node in range(1, cycle_length + 1)]
    nodes_df = create_df(
        spark, [*chain, *cycle, (-999, -5)], "node bigint, parent bigint"
    ).withColumn("one", F.lit(1))
    expected_sizes = (
        {node: depth - node for node, _ in chain}
        | {node: cycle_length + 1 for node, _ in cycle}
        | {-999: 1}
    )
    assert_rows_equal(
        subtree_sums(nodes_df, "node", "parent", ["one"]).drop("one"),
        list(expected_sizes.items()),
    )


def test_resolve_paths_handles_deep_orphaned_branch(spark):
    nodes_df = create_df(
        spark, [(node, node - 1) for node in range(300)], "node bigint, parent bigint"
    )
    expected = [
        (node, "orphaned", 0, node, list(range(node + 1))) for node in range(300)
    ]
    assert_rows_equal(resolve_paths(nodes_df, "node", "parent"), expected)
