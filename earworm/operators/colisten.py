"""Nearest-neighbour tracks by listener co-occurrence.

Computes the sparse product of the interaction matrix with itself in tiles. Each tile receives a block
of tracks and their listeners' histories, counts co-occurrences in memory and returns only each
track's top neighbours. Track pairs within a history are never exploded into rows, and no user or
track is dropped for its size: long histories are sliced, and popular tracks are split across blocks.
"""

import math
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from earworm import limits
from earworm.columns import LISTENERS, RANK, SIMILAR_TRACK, SIMILARITY, TRACK, USER
from earworm.functions.scores import TIE_TOLERANCE, quantize_score
from earworm.kernels.cooccurrence import (
    ListenerCountIndex,
    send_histories,
    shared_listeners,
)
from earworm.operators.ranking import with_row_index, top_n_per_group
from earworm.operators.skew import skew_join, spread
from earworm.operators.tiles import TILE, assign_block, group_by_tile, map_partitions
from earworm.sources.scratch import materialize

# Approximate overhead of a user's row in a tile, measured in history entries.
_ROW_COST = 2


class _Tiling(NamedTuple):
    """Tile layout. Each tile pairs one block of tracks with one slice of their listeners' histories."""

    blocks: int
    slices: int
    # Tracks with more listeners than this are split across several blocks.
    block_audience: int
    entries_per_tile: int


def colisten_neighbours(matrix: DataFrame, n: int, min_shared: int = 2) -> DataFrame:
    """Return each track's top `n` neighbours by cosine similarity, requiring at least `min_shared` shared listeners."""
    pairs = materialize(matrix.select(USER, TRACK))
    listener_counts = (
        pairs.groupBy(TRACK)
        .agg(count("*").alias(LISTENERS))
        .filter(col(LISTENERS) >= min_shared)
    )
    tracks = with_row_index(listener_counts, [desc(LISTENERS), TRACK], "track")
    # Safe to collect: there are fewer than sqrt(2 * number of pairs) distinct listener counts.
    count_boundaries = sorted(
        tracks.groupBy(LISTENERS)
        .agg(F.min("track").alias("track"))
        .select("track", LISTENERS)
        .collect()
    )
    history_lengths = materialize(
        pairs.groupBy(USER).agg(count("*").alias("breadth")).filter(col("breadth") > 1)
    )
    track_index = col("track").cast("int" if tracks.count() < 2**31 else "bigint")
    entries = materialize(
        skew_join(pairs, tracks, TRACK).select(USER, track_index, LISTENERS)
    )

    tiling = _plan_tiling(history_lengths, min_shared)
    kernel = partial(
        shared_listeners,
        audiences=ListenerCountIndex(
            *np.array(count_boundaries, np.int64).reshape(-1, 2).T
        ),
        n=n,
        min_shared=min_shared,
        whole_up_to=tiling.block_audience,
        tie_width=TIE_TOLERANCE,
    )
    send = partial(send_histories, slices=tiling.slices)
    messages = map_partitions(
        _build_histories(entries, history_lengths, tiling),
        send,
        f"{TILE} int, rows binary",
    )
    counts = group_by_tile(messages, tiling.blocks * tiling.slices).applyInArrow(
        lambda tile: kernel(tile),
        "track bigint, other bigint, audiences double, shared bigint",
    )
    if any(listeners > tiling.block_audience for _, listeners in count_boundaries):
        counts = counts.groupBy("track", "other", "audiences").agg(
            F.sum("shared").alias("shared")
        )
    similarity = col("shared") / sqrt("audiences")
    rank = F.rank().over(
        Window.partitionBy("track").orderBy(quantize_score(similarity).desc())
    )
    ranked = counts.filter(col("shared") >= min_shared).withColumn(RANK, rank)
    candidates = materialize(ranked.filter(col(RANK) <= n).drop(RANK))
    neighbour_lookup = tracks.select(
        col("track").alias("other"), col(TRACK).alias(SIMILAR_TRACK)
    )
    scored = (
        skew_join(candidates, neighbour_lookup, "other")
        .join(tracks, "track")
        .withColumn(SIMILARITY, similarity)
    )
    nearest = top_n_per_group(
        scored, ["track"], [quantize_score(SIMILARITY).desc(), SIMILAR_TRACK], n
    )
    return nearest.select(TRACK, RANK, SIMILAR_TRACK, "shared", SIMILARITY)


def _plan_tiling(history_lengths: DataFrame, min_shared: int) -> _Tiling:
    """Estimate from history lengths the tiling that minimises replication while each tile still fits in a task.

    A history is replicated to every block containing one of its tracks, and its anchors to every slice. Many blocks
    and one slice suit short histories. For long ones, similar block and slice counts replicate far less data.
    """
    spark = history_lengths.sparkSession
    max_entries = limits.HISTORY_ENTRIES_PER_TILE.of(spark)
    by_magnitude = history_lengths.groupBy(floor(log2("breadth")))
    histogram = by_magnitude.agg(
        F.sum("breadth").alias("entries"), avg("breadth").alias("breadth")
    ).collect()

    def estimate_tile_size(blocks: int, slices: int) -> float:
        size = 0.0
        for _, entries, avg_length in histogram:
            block_prob, slice_prob = (
                1 - (1 - 1 / n_parts) ** avg_length for n_parts in (blocks, slices)
            )
            size += entries * (
                block_prob / slices
                + slice_prob / blocks
                + _ROW_COST * block_prob * slice_prob / avg_length
            )
        return size

    layouts = product(
        (limits.cores(spark) << power for power in range(22)),
        (1 << power for power in range(16)),
    )
    blocks, slices = min(
        (layout for layout in layouts if math.prod(layout) < 2**31),
        key=lambda layout: (
            max(estimate_tile_size(*layout), max_entries),
            math.prod(layout) * estimate_tile_size(*layout),
        ),
    )
    return _Tiling(
        blocks,
        slices,
        max(
            min_shared, math.ceil(sum(bucket.entries for bucket in histogram) / blocks)
        ),
        max_entries,
    )


def _build_histories(
    entries: DataFrame, history_lengths: DataFrame, tiling: _Tiling
) -> DataFrame:
    """Collect each user's tracks into `anchors` (with their `blocks`) and `others` arrays.

    A history takes one row unless its replicas could exceed the tile size limit. It is then split into one row
    per slice and group of blocks, which spreads the replication across tasks. A user's rows never share a tile.
    """
    max_length = max(
        tiling.entries_per_tile // (tiling.blocks + tiling.slices),
        math.isqrt(tiling.entries_per_tile // 2),
    )
    heavy_users = history_lengths.filter(col("breadth") > max_length)
    salt = assign_block(USER, ceil(col(LISTENERS) / tiling.block_audience))
    with_blocks = entries.select(
        USER,
        "track",
        ((assign_block("track", tiling.blocks) + salt) % tiling.blocks).alias("block"),
    )

    def collect_tracks(df: DataFrame, *keys: str) -> DataFrame:
        lists = (
            spread(df, *keys)
            .groupBy(*keys)
            .agg(collect_list(struct("track", "block")).alias("own"))
        )
        sorted_lists = lists.select(*keys, sort_array("own").alias("own"))
        return sorted_lists.select(
            *keys, col("own.track").alias("anchors"), col("own.block").alias("blocks")
        )

    def build_unsplit_histories(df: DataFrame) -> DataFrame:
        return collect_tracks(df, USER).select(
            "anchors", "blocks", col("anchors").alias("others")
        )

    if heavy_users.isEmpty():
        return build_unsplit_histories(with_blocks)
    heavy_users = materialize(heavy_users)
    replicated_size = least("breadth", lit(tiling.blocks)) * (
        col("breadth") / tiling.slices
    ) + col("breadth")
    heavy_entries = skew_join(with_blocks, heavy_users, USER).withColumn(
        "senders", ceil(replicated_size / tiling.entries_per_tile)
    )
    heavy_entries = heavy_entries.withColumns(
        {"sender": col("block") % col("senders"), "slice": col("track") % tiling.slices}
    )
    all_slices = explode(sequence(lit(0), lit(tiling.slices - 1))).alias("slice")
    all_senders = explode(sequence(lit(0), col("senders") - 1)).alias("sender")
    anchors = collect_tracks(heavy_entries, USER, "sender").select("*", all_slices)
    sliced = collect_tracks(heavy_entries, USER, "senders", "slice")
    others = sliced.select(USER, "slice", all_senders, col("anchors").alias("others"))
    split_histories = anchors.join(
        others.hint("merge"), [USER, "slice", "sender"]
    ).select("anchors", "blocks", "others")
    return build_unsplit_histories(
        skew_join(with_blocks, heavy_users, USER, "left_anti")
    ).union(split_histories)
