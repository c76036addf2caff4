"""Exact Hamming-distance search over 64-bit fingerprints using vantage-point trees.

Each node splits fingerprints by their Hamming distance from a vantage point. By the triangle inequality,
that distance differs by at most r for two fingerprints r bits apart. If the two branches overlap by r, every
close pair therefore shares a branch, and no cross-branch comparisons are needed.

Distances between unrelated fingerprints vary so little that a four-bit overlap would leave almost nothing
to prune. Instead, each bit field has its own tree, which measures distance on that field only. For example,
a pair within four bits is within one bit on one of the first two thirds, or equal on the last.

The upper levels of the trees partition fingerprints into overlapping shards; tasks build the lower levels.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    sort_array,
)

from earworm import limits
from earworm.llm.documents import broadcast_model
from earworm.operators.skew import skew_join
from earworm.operators.tiles import assign_block, map_batches

FINGERPRINT = "fingerprint"

# Number of fingerprints searched per task; each takes about 100 bytes.
FINGERPRINTS_PER_SHARD = limits.Limit("spark.earworm.fingerprintsPerShard", 1_000_000)

_LEAF_SIZE = 256
_SAMPLED_PER_SHARD = 32
_VANTAGE_TRIALS = 4
_DISTANCES_PER_BATCH = 1 << 20


class _BitField(NamedTuple):
    """The bit mask a tree measures distance on, and the maximum number of those bits that may differ."""

    mask: np.uint64
    radius: int


class _Split(NamedTuple):
    field: _BitField
    vantage: np.uint64
    threshold: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.field.mask)
        return (
            points[distances <= self.threshold + self.field.radius],
            points[distances > self.threshold],
        )


# Either a shard id (leaf) or a tuple of a split and its two subtrees.
_Tree = int | tuple


def find_spanning_edges(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    max_sample: int = 1_000_000,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be distinct. Each task finds all close pairs in its shard, but emits at most one edge
    per fingerprint. The upper tree levels are fitted on a sample of up to about `max_sample` rows, which only
    affects shard balance. Shards that are still too large, such as dense clusters, are searched in block pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    fields = _build_bit_fields(max_distance)
    capacity = FINGERPRINTS_PER_SHARD.of(spark)
    n_partitions = limits.shuffle_partitions(spark)
    n_sampled = min(
        max_sample,
        _SAMPLED_PER_SHARD
        * max(n_partitions // len(fields), 2 * n_fingerprints // capacity),
    )
    sample = _to_fingerprint_array(
        fingerprints.select(FINGERPRINT)
        .sample(min(0.5, n_sampled / max(n_fingerprints, 1)), seed=0)
        .toArrow()
    )
    trees = broadcast_model(
        spark, [_build_shard_tree(sample, field, count()) for field in fields]
    )

    def assign_shards(batch: pa.RecordBatch) -> pa.Table:
        shards = [
            (tree_id, *shard)
            for tree_id, root in enumerate(trees.value)
            for shard in _route_to_shards(root, _to_fingerprint_array(batch))
        ]
        shard_keys = np.repeat(
            np.array([shard[:2] for shard in shards], np.int32),
            [len(shard[2]) for shard in shards],
            axis=0,
        )
        points = np.concatenate([shard[2] for shard in shards]).view(np.int64)
        return pa.table(
            {"tree": shard_keys[:, 0], "shard": shard_keys[:, 1], FINGERPRINT: points}
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        points = np.sort(_to_fingerprint_array(tile))
        roots = _find_component_roots(
            points, fields[tile["tree"][0].as_py()], max_distance
        )
        non_roots = np.flatnonzero(roots != np.arange(len(points)))
        return pa.table(
            {
                "one": points[non_roots].view(np.int64),
                "other": points[roots[non_roots]].view(np.int64),
            }
        )

    sharded = map_batches(
        fingerprints.select(FINGERPRINT),
        assign_shards,
        f"tree int, shard int, {FINGERPRINT} long",
    )
    partition_cols = ["tree", "shard"]
    if n_fingerprints > capacity:
        oversized_shards = (
            sharded.groupBy(*partition_cols).count().filter(col("count") > capacity)
        )
        n_blocks = coalesce(ceil(2 * col("count") / capacity), lit(1)).cast("int")
        replicated = skew_join(
            sharded, oversized_shards, partition_cols, "left"
        ).withColumn("met", explode(sequence(lit(0), n_blocks - 1)))
        block_pair = sort_array(array("met", assign_block(FINGERPRINT, n_blocks)))
        sharded = replicated.select(*sharded.columns, block_pair.alias("blocks"))
        partition_cols = [*partition_cols, "blocks"]
    return (
        sharded.repartition(n_partitions, *partition_cols)
        .groupBy(*partition_cols)
        .applyInArrow(find_tile_edges, "one long, other long")
    )


def _to_fingerprint_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows[FINGERPRINT].to_numpy().view(np.uint64)


def _build_bit_fields(max_distance: int) -> list[_BitField]:
    """Build bit fields such that any pair within `max_distance` bits is within the radius on at least one."""
    radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    bounds = [1 << 64 * index // len(radii) for index in range(len(radii) + 1)]
    return [
        _BitField(np.uint64(end - start), radius)
        for start, end, radius in zip(bounds, bounds[1:], radii)
    ]


def _best_split(points: np.ndarray, field: _BitField) -> _Split | None:
    """Return the split that leaves the fewest pairs to compare, or None unless it prunes more than 10%.

    Tries every threshold for a few sampled vantage points.
    """
    sample = points[:: math.ceil(len(points) / 512)]
    vantage_points = sample[:: math.ceil(len(sample) / _VANTAGE_TRIALS)]
    distances = np.bitwise_count((sample ^ vantage_points[:, None]) & field.mask)
    distance_cdf = np.cumsum(
        [np.bincount(row, minlength=65 + field.radius) for row in distances], axis=1
    ) / len(sample)
    pair_fractions = (
        distance_cdf[:, field.radius :] ** 2 + (1 - distance_cdf[:, :65]) ** 2
    )
    vantage_index, threshold = divmod(int(pair_fractions.argmin()), 65)
    return (
        _Split(field, vantage_points[vantage_index], threshold)
        if pair_fractions.min() < 0.9
        else None
    )


def _build_shard_tree(
    sample: np.ndarray, field: _BitField, shard_ids: Iterator[int]
) -> _Tree:
    if len(sample) <= _SAMPLED_PER_SHARD or not (split := _best_split(sample, field)):
        return next(shard_ids)
    return split, *(
        _build_shard_tree(branch, field, shard_ids) for branch in split.branches(sample)
    )


def _route_to_shards(
    tree: _Tree, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(tree, int):
        yield tree, points
    elif len(points):
        split, *subtrees = tree
        for subtree, branch in zip(subtrees, split.branches(points)):
            yield from _route_to_shards(subtree, branch)


def _iter_leaves(points: np.ndarray, field: _BitField) -> Iterator[np.ndarray]:
    if len(points) <= _LEAF_SIZE or not (split := _best_split(points, field)):
        yield points
    else:
        for branch in split.branches(points):
            yield from _iter_leaves(branch, field)


def _find_component_roots(
    points: np.ndarray, field: _BitField, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each point's connected component. `points` must be sorted.

    Runs union-find over the close pairs within each leaf.
    """
    parents = np.arange(len(points))

    def find(nodes: np.ndarray) -> np.ndarray:
        roots = parents[nodes]
        while (roots != (ancestors := parents[roots])).any():
            parents[roots] = parents[ancestors]
            roots = parents[roots]
        parents[nodes] = roots
        return roots

    for leaf in _iter_leaves(points, field):
        batch_size = math.ceil(_DISTANCES_PER_BATCH / len(leaf))
        for start in range(0, len(leaf), batch_size):
            remaining = leaf[start:]
            matches = np.divmod(
                np.flatnonzero(
                    np.bitwise_count(remaining[:batch_size, None] ^ remaining)
                    <= max_distance
                ),
                len(remaining),
            )
            pairs = np.searchsorted(
                points, remaining[np.array(matches)[:, matches[0] < matches[1]]]
            )
            while pairs.size:
                pairs = np.sort(find(pairs), axis=0)
                pairs = pairs[:, pairs[0] != pairs[1]]
                np.minimum.at(parents, pairs[1], pairs[0])
    return find(np.arange(len(points)))
