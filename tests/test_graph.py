"""Tests for PageRank against the exact solution and for connected components on edge-case graphs."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptally.operators.graph import compute_pagerank, find_product_components
from shoptally.operators.skew import BROADCAST_BYTES_SETTING
from shoptally.plans.behaviour import PRODUCT_MOVES_SQL, product_journey_rank
from shoptally.session import using_settings
from tests.support import assert_rows_equal, connect_duckdb


def make_transitions_df(spark, transitions):
    rows = [
        {"user_id": 1, "source": source, "target": target}
        for source, target in transitions
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def assert_pagerank_matches(result, transitions):
    """Compare the result with the stationary distribution from a dense linear solve."""
    products, node_indices = np.unique(transitions, return_inverse=True)
    num_nodes = len(products)
    adjacency = np.zeros((num_nodes, num_nodes))
    np.add.at(adjacency, tuple(node_indices.reshape(-1, 2).T), 1)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    actual = result.toPandas().sort_values("product_id")
    assert list(actual.product_id) == list(products)
    assert list(actual.moves_in) == list(adjacency.sum(axis=0))
    assert list(actual.moves_out) == list(adjacency.sum(axis=1))
    assert actual.score.sum() == pytest.approx(1, abs=1e-9)
    assert np.allclose(actual.score, expected, rtol=0.001, atol=0)


def test_pagerank_on_shop_tables(spark, small_dir):
    transitions = (
        connect_duckdb(small_dir)
        .sql(f"SELECT source, target FROM ({PRODUCT_MOVES_SQL})")
        .fetchall()
    )
    assert_pagerank_matches(product_journey_rank(spark, small_dir), transitions)


def test_pagerank_with_skewed_hub_dangling_nodes_and_closed_cycle(spark, crowded):
    hub = (
        [(1, target) for target in range(10, 70)] + [(1, 10)] * 20 + [(11, 1), (12, 2)]
    )
    transitions = [*hub, (2, 3), (3, 4), (4, 2)]
    assert_pagerank_matches(
        compute_pagerank(make_transitions_df(spark, transitions)), transitions
    )


def test_total_broadcast_size_across_iterations_stays_within_limit(spark):
    transitions = [(n % 20, (n * n + n // 20 + 1) % 20) for n in range(70)]
    rank_table_bytes = 20 * 80
    with (
        using_settings(spark, {BROADCAST_BYTES_SETTING: 8 * rank_table_bytes}),
        patch.object(F, "broadcast", wraps=F.broadcast) as broadcast_spy,
    ):
        assert_pagerank_matches(
            compute_pagerank(make_transitions_df(spark, transitions), tolerance=1e-4),
            transitions,
        )
    assert (
        sum("rank" in call.args[0].columns for call in broadcast_spy.call_args_list)
        == 7
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node + 1, node) for node in range(1000, 1400)]
    star = [(999, leaf) for leaf in range(-5, 95)]
    components = find_product_components(
        make_transitions_df(spark, [*chain, *star, (2**62, 2**61)]), min_users=1
    )
    assert_rows_equal(
        components.groupBy("group_id", "group_size").count(),
        [(1000, 401, 401), (-5, 101, 101), (2**61, 2, 2)],
    )


@pytest.mark.parametrize("tolerance", [float("nan"), -0.1, 0])
def test_pagerank_rejects_invalid_tolerance(spark, tolerance):
    with pytest.raises(ValueError, match="tolerance"):
        compute_pagerank(
            spark.range(3).selectExpr("id AS source", "id + 1 AS target"),
            0.85,
            tolerance,
        )
