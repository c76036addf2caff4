"""Test iterative graph algorithms on worst-case topologies."""

import random
from unittest.mock import patch

from earworm.operators import graphs
from tests.support import create_df, rows_of

EDGE_SCHEMA = "one int, other int"


def test_connected_components_converges_quickly_on_long_chain_and_large_star(
    spark, new_tables
):
    chain = random.Random(7).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (3000, 3000),
    ]
    with patch.object(
        graphs, "_small_star", wraps=graphs._small_star
    ) as small_star_spy:
        components_df = graphs.connected_components(
            create_df(spark, edges, EDGE_SCHEMA), "one", "other"
        )
    star_nodes = [*range(1001, 1300), 2000]
    assert rows_of(components_df) == [
        *((node, 0) for node in range(1, 500)),
        *((node, 1000) for node in star_nodes),
    ]
    assert small_star_spy.call_count <= 10
    assert new_tables() == 1


def test_bipartite_core_iteratively_prunes_tail(spark):
    core = [(user, track) for user in (0, 1) for track in (0, 1)]
    tail = [(user, track) for user in range(2, 6) for track in (user - 1, user)]
    assert (
        rows_of(
            graphs.bipartite_core(
                create_df(spark, core + tail, EDGE_SCHEMA), "one", "other", 2
            )
        )
        == core
    )


def test_bipartite_core_compacts_edges_and_releases_stale_tables_on_long_tail(
    spark, new_tables
):
    core = [(user, track) for user in (0, 1) for track in (0, 1)]
    tail = [(user, track) for user in range(2, 10) for track in (user - 1, user)]
    leaf_edges = [(user, 0) for user in range(100, 400)]
    materialize_patch = patch.object(graphs, "materialize", wraps=graphs.materialize)
    with patch.object(
        graphs, "_TURNS_PER_SORT", 3
    ), materialize_patch as materialize_spy:
        assert (
            rows_of(
                graphs.bipartite_core(
                    create_df(spark, core + tail + leaf_edges, EDGE_SCHEMA),
                    "one",
                    "other",
                    2,
                )
            )
            == core
        )
    assert materialize_spy.call_count == 2 * 3
    assert new_tables() == 3


def test_bipartite_core_can_be_full_graph_or_empty(spark):
    edges = [(user, track) for user in range(3) for track in range(2)]
    assert (
        rows_of(
            graphs.bipartite_core(
                create_df(spark, edges, EDGE_SCHEMA), "one", "other", 2
            )
        )
        == edges
    )
    assert (
        rows_of(
            graphs.bipartite_core(
                create_df(spark, edges, EDGE_SCHEMA), "one", "other", 3
            )
        )
        == []
    )
