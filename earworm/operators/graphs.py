"""Iterative graph algorithms. Each iteration is materialized to truncate lineage and keep failure recovery cheap."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from earworm.operators.skew import skew_join
from earworm.sources.scratch import materialize, materialize_and_count, release

NODE = "node"
COMPONENT = "component"

# Sorting the edges costs about as much as this many full-scan iterations, and most graphs converge by then.
_TURNS_PER_SORT = 8
# Up to this many pruned nodes are inlined as an IN filter that is pushed down to the Parquet scan.
_MAX_NAMED_NODES = 256


def bipartite_core(
    edges: DataFrame, left: str, right: str, min_degree: int
) -> DataFrame:
    """Return the k-core: the largest subset of distinct `edges` in which every node has at least `min_degree` edges.

    Prunes low-degree nodes from alternating sides until none remain. Each iteration only decrements the
    degrees of the pruned nodes' neighbours and rewrites the degree table. If convergence is slow, the
    remaining edges are materialized sorted by each side, and again whenever their count halves.
    An iteration that prunes few nodes then reads only the Parquet pages containing their edges.
    """
    edges, n_edges = materialize_and_count(edges)
    edges_by_side = dict.fromkeys((left, right), edges.select(left, right))
    n_sorted = 2 * n_edges
    degrees = {
        side: edges.groupBy(side).agg(count("*").alias("degree"))
        for side in (left, right)
    }
    is_low_degree = col("degree") < min_degree

    def prune_edges(df: DataFrame) -> DataFrame:
        core_nodes = {
            side: degrees[side].filter(~is_low_degree).select(side)
            for side in (left, right)
        }
        return skew_join(
            skew_join(df, core_nodes[left], left, "left_semi"),
            core_nodes[right],
            right,
            "left_semi",
            profile=df,
        )

    degrees[right], n_low_degree = materialize_and_count(degrees[right], is_low_degree)
    for iteration, (side, other_side) in enumerate(
        cycle([(left, right), (right, left)]), start=1
    ):
        pruned_nodes = degrees[other_side].filter(is_low_degree).select(other_side)
        if n_low_degree <= _MAX_NAMED_NODES:
            removed_edges = edges_by_side[other_side].filter(
                col(other_side).isin([row[0] for row in pruned_nodes.collect()])
            )
        else:
            removed_edges = skew_join(
                edges_by_side[other_side], pruned_nodes, other_side, "left_semi"
            )
        active_degrees = (
            degrees[side] if iteration == 1 else degrees[side].filter(~is_low_degree)
        )
        degrees_with_deltas = active_degrees.unionByName(
            removed_edges.select(side, lit(-1).alias("degree"))
        )
        # Previously pruned nodes have only decrements, so their sum is negative.
        updated_degrees = (
            degrees_with_deltas.groupBy(side)
            .agg(F.sum("degree").alias("degree"))
            .filter(col("degree") >= 0)
        )
        updated_degrees, n_low_degree = materialize_and_count(
            updated_degrees, is_low_degree
        )
        may_sort = n_low_degree and iteration % _TURNS_PER_SORT == 0
        if (
            may_sort
            and 2 * (n_remaining := updated_degrees.agg(F.sum("degree")).first()[0])
            <= n_sorted
        ):
            remaining_edges = materialize(prune_edges(edges_by_side[left]))
            release(*edges_by_side.values())
            edges_by_side = {
                key: materialize(remaining_edges.orderBy(key)) for key in (left, right)
            }
            n_sorted = n_remaining
            release(remaining_edges)
        release(degrees[side])
        degrees[side] = updated_degrees
        if not n_low_degree:
            release(*edges_by_side.values())
            return prune_edges(edges)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. The smallest nodes themselves are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until each component is a star.
    A path graph converges in a logarithmic number of iterations, and the edge count never grows.
    """
    links = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    stale_tables = []
    while True:
        links = materialize(links.filter(col("high") != col("low")).distinct())
        release(*stale_tables)
        neighbours = links.select(col("high").alias(NODE), "low").unionByName(
            links.select(col("low").alias(NODE)), allowMissingColumns=True
        )
        parents = neighbours.groupBy(NODE).agg(
            F.min("low").alias(COMPONENT), count("*").alias("degree")
        )
        parents, n_internal_nodes = materialize_and_count(
            parents.filter(col(COMPONENT).isNotNull()), col("degree") > 1
        )
        if n_internal_nodes == 0:
            release(links)
            return parents.drop("degree")
        large_star_links = materialize(_large_star(links, parents))
        release(links, parents)
        links = _small_star(large_star_links)
        stale_tables = [large_star_links]


def _large_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = skew_join(
        links, parents.select(col(NODE).alias("low"), COMPONENT), "low", "left"
    )
    return joined.select("high", coalesce(COMPONENT, "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        links, links.groupBy("high").agg(F.min("low").alias("lowest")), "high"
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low"))
