"""Blocked matrix multiplication of query vectors and track vectors.

Tracks are partitioned into *shards*, and each query lists the shards to search. A task holds one block of
a shard's tracks in memory, streams a block of queries against it, and emits only the top results per
query. Neither table is broadcast or collected, and the full score matrix is never materialized as rows.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from earworm import limits
from earworm.columns import FEATURES, QUERY, SCORES, TRACK, TRACKS, WANTED
from earworm.functions.scores import TIE_TOLERANCE, quantize_score
from earworm.kernels.dot_products import best_tracks
from earworm.operators.skew import spread
from earworm.operators.tiles import (
    READERS,
    TILE,
    assign_block,
    get_tile_group_size,
    stream_past,
    get_column_type,
)

SHARD, SHARDS = "shard", "shards"
FLOOR = "floor"
CLUSTER = "cluster"

# Maps each shard to its (query count, track count).
ShardSizes = dict[int, tuple[int, int]]

_MIN_SCORES_PER_TASK = 500_000
# Limits the work lost to an executor failure to a few minutes. Tracks are replicated once per this many scores.
_MAX_SCORES_PER_TASK = 200_000_000_000
# Above this many tile groups, the inputs are repartitioned first to parallelize the replication.
_MAX_GROUPS_PER_SENDER = 16


def get_shard_sizes(queries: DataFrame, tracks: DataFrame) -> ShardSizes:
    query_shards = queries.select(
        explode(SHARDS).alias(SHARD), lit(True).alias("visits")
    )
    combined = query_shards.union(tracks.select(SHARD, lit(False)))
    counts = combined.groupBy(SHARD).agg(count_if("visits"), count_if(~col("visits")))
    return {
        shard: (n_queries, n_tracks) for shard, n_queries, n_tracks in counts.collect()
    }


def collect_excluded_tracks(pairs: DataFrame) -> DataFrame:
    """Collect the excluded tracks of each query and shard into a `barred` array."""
    return pairs.groupBy(QUERY, SHARD).agg(collect_list(TRACK).alias("barred"))


def score_shards(
    queries: DataFrame,
    tracks: DataFrame,
    sizes: ShardSizes,
    exclusions: DataFrame | None = None,
    rounded: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the top `wanted` `tracks` and their `scores` for each query and each track block in its `shards`.

    If `queries` has a `floor` column, lower scores are dropped, so most blocks return very few results.
    `exclusions` is the output of `collect_excluded_tracks`; if given, each shard must be a single block.
    If `tracks` has a `cluster` column, tasks prune clusters that cannot score high enough. The `carried`
    query columns are passed through to the output and must not also exist in `tracks`.
    """
    layout = _Layout(queries.sparkSession, sizes)
    track_type = get_column_type(tracks, TRACK)
    if unused_shards := [
        shard for shard, (n_queries, _) in sizes.items() if not n_queries
    ]:
        tracks = tracks.filter(~col(SHARD).isin(unused_shards))
    if layout.n_tiles > _MAX_GROUPS_PER_SENDER * layout.group_size:
        queries, tracks = spread(queries, QUERY), spread(tracks, TRACK)
    threshold = col(FLOOR) if FLOOR in queries.columns else lit(-math.inf).alias(FLOOR)
    query_shards = queries.select(
        QUERY, FEATURES, WANTED, threshold, *carried, explode(SHARDS).alias(SHARD)
    )
    if exclusions is None:
        query_shards = query_shards.withColumn(
            "barred", lit(None).cast(f"array<{track_type}>")
        )
    else:
        query_shards = query_shards.join(
            exclusions.hint("merge"), [QUERY, SHARD], "left"
        )
    cluster = col(CLUSTER) if CLUSTER in tracks.columns else lit(0).alias(CLUSTER)
    list_schema = f"{QUERY} {get_column_type(queries, QUERY)}, {WANTED} int, {TRACKS} array<{track_type}>, {SCORES} array<double>"
    return stream_past(
        layout.tile_tracks(
            tracks.select(col(TRACK).alias("key"), FEATURES, cluster, SHARD), "key"
        ),
        layout.tile_queries(query_shards, QUERY),
        layout.n_tiles,
        partial(
            best_tracks, tie_width=TIE_TOLERANCE if rounded else 0.0, carried=carried
        ),
        ", ".join(
            [
                list_schema,
                *(f"{name} {get_column_type(queries, name)}" for name in carried),
            ]
        ),
        layout.group_size,
    )


def merge_lists(found: DataFrame, rounded: bool = False) -> DataFrame:
    """Merge the per-block results into one ranked list per query, truncated to its `wanted` length."""

    def build_entry(track: Column, score: Column) -> Column:
        sort_key = 0 - (quantize_score(score) if rounded else score)
        return struct(sort_key.alias("order"), track.alias(TRACKS), score.alias(SCORES))

    entries = sort_array(flatten(collect_list(zip_with(TRACKS, SCORES, build_entry))))
    merged = (
        found.groupBy(QUERY)
        .agg(F.slice(entries, 1, F.max(WANTED)).alias("best"))
        .filter(size("best") > 0)
    )
    return merged.select(QUERY, f"best.{TRACKS}", f"best.{SCORES}")


class _Layout:
    """Block partitioning of each shard: track blocks are sized to fit in task memory, query blocks to use all cores."""

    def __init__(self, spark: SparkSession, sizes: ShardSizes):
        block_size = limits.VECTORS_PER_BLOCK.of(spark)
        shards = range(max(sizes, default=0) + 1)
        n_queries, n_tracks = np.array(
            [sizes.get(shard, (0, 0)) for shard in shards], float
        ).T
        n_scores = n_queries * n_tracks
        scores_per_task = np.ceil(n_scores.sum() / limits.cores(spark)).clip(
            _MIN_SCORES_PER_TASK, _MAX_SCORES_PER_TASK
        )

        self.track_blocks = np.ceil(n_tracks / block_size).clip(1)
        self.query_blocks = np.ceil(
            n_scores / self.track_blocks / scores_per_task
        ).clip(1)
        tile_counts = self.query_blocks * self.track_blocks
        self.first_tiles = np.cumsum(tile_counts) - tile_counts
        self.n_tiles = int(tile_counts.sum())
        n_replicas = n_tracks @ (self.query_blocks - 1)
        self.group_size = (
            get_tile_group_size(self.n_tiles) if n_replicas > block_size else 1
        )

    def tile_queries(self, queries: DataFrame, key: str) -> DataFrame:
        """Replace `shard` with `tile`, assigning each query to one block and pairing it with every track block."""
        replicated = queries.withColumn(
            "_met", explode(sequence(lit(0), _lookup_by_shard(self.track_blocks) - 1))
        )
        tile = self._first_tile(col("_met")) + assign_block(
            key, _lookup_by_shard(self.query_blocks)
        )
        return replicated.withColumn(TILE, tile).drop(SHARD, "_met")

    def tile_tracks(self, tracks: DataFrame, key: str) -> DataFrame:
        """Replace `shard` with `tile` and `readers`, assigning each track to one block and pairing it with every query block."""
        start = self._first_tile(assign_block(key, _lookup_by_shard(self.track_blocks)))
        group_size = lit(self.group_size)
        end = start + _lookup_by_shard(self.query_blocks)
        group_start = col("_group")
        replicated = tracks.withColumn(
            "_group", explode(sequence(start - start % group_size, end - 1, group_size))
        )
        tile = greatest(start, group_start)
        reader_mask = (2 ** (least(end, group_start + group_size) - tile) - 1).cast(
            "int"
        )
        return replicated.withColumns({TILE: tile, READERS: reader_mask}).drop(
            SHARD, "_group"
        )

    def _first_tile(self, track_block: Column) -> Column:
        """Return the first tile of a track block. Its tiles are contiguous so that they can share its replicas."""
        return _lookup_by_shard(self.first_tiles) + track_block * _lookup_by_shard(
            self.query_blocks
        )


def _lookup_by_shard(values: np.ndarray) -> Column:
    return get(lit(values.astype(np.int32)), col(SHARD))
