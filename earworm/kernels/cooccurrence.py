"""Per-tile sparse matrix product that counts shared listeners for pairs of tracks.

A tile has one row per user with two ascending track lists: `anchors`, the tracks to find neighbours for, and
`others`, the candidate neighbours. Track ids are assigned by descending listener count and then by key, so
the count can be looked up from the id and the most frequent ids compress best.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earworm.kernels.arrays import (
    quantize_scores,
    list_lengths,
    group_indices_by_value,
    ranges,
    start_offsets,
    to_lists,
)
from earworm.kernels.parcels import serialize_rows, unseal

_PRODUCTS_PER_BATCH = 1 << 18


class ListenerCountIndex(NamedTuple):
    """Run-length encoded listener counts: each distinct count in `listeners` and the `first` track id with it."""

    first: np.ndarray
    listeners: np.ndarray

    def of(self, tracks: np.ndarray) -> np.ndarray:
        return self.listeners[
            np.searchsorted(self.first, tracks, side="right") - 1
        ].astype(np.float64)


def send_histories(lots: Iterable[pa.RecordBatch], slices: int) -> Iterator[pa.Table]:
    """Partition each user's `anchors` by `blocks` and `others` by slice, and serialize the `rows` of each `tile`."""
    for users in lots:
        anchor_users, blocks, anchors = _split_lists_by_partition(
            users["anchors"], users["blocks"].flatten().to_numpy()
        )
        other_users, slice_ids, others = _split_lists_by_partition(
            users["others"], users["others"].flatten().to_numpy() % slices
        )
        n_slices = np.bincount(other_users)
        slice_offsets = start_offsets(n_slices)
        for block, block_rows in group_indices_by_value(blocks).items():
            counts = n_slices[anchor_users[block_rows]]
            left, right = np.repeat(block_rows, counts), ranges(
                slice_offsets[anchor_users[block_rows]], counts
            )
            indices_by_slice = group_indices_by_value(slice_ids[right])
            tile_columns = (
                [anchors.take(left[idx]), others.take(right[idx])]
                for idx in indices_by_slice.values()
            )
            payloads = [
                serialize_rows(pa.table(columns, ["anchors", "others"]))
                for columns in tile_columns
            ]
            yield pa.table(
                {
                    "tile": block * slices + np.array(list(indices_by_slice), np.int32),
                    "rows": payloads,
                }
            )


def shared_listeners(
    parcels: pa.Table,
    audiences: ListenerCountIndex,
    n: int,
    min_shared: int,
    whole_up_to: int,
    tie_width: float,
) -> pa.Table:
    """Return each track pair's co-occurrence count (`shared`) and product of listener counts (`audiences`).

    Anchors with at most `whole_up_to` listeners have all of them in this tile, so their counts are final and
    are pruned to the candidates for the top `n` by similarity. Larger anchors return all their partial counts.
    """
    tile = pa.concat_tables(map(unseal, parcels["rows"])).combine_chunks()
    others = tile["others"].chunk(0)
    lengths = list_lengths(tile["others"])
    anchors, sizes, listeners = _group_listeners_by_anchor(
        tile["anchors"].chunk(0), lengths
    )
    listener_counts = audiences.of(anchors)
    starts = start_offsets(sizes)
    is_complete, pair_counts = listener_counts <= whole_up_to, np.add.reduceat(
        lengths[listeners], starts
    )
    stride = int(others.flatten().to_numpy().max()) + 1

    # With min_shared > 1, a single user cannot produce a neighbour. If an anchor's longest history exceeds the
    # rest combined, only probe it for candidates found in the rest, which avoids its quadratic cost.
    heaviest_users = listeners[starts + sizes - 1]
    should_probe = (
        is_complete & (min_shared > 1) & (2 * lengths[heaviest_users] > pair_counts)
    )
    pair_counts -= should_probe * lengths[heaviest_users]
    sizes -= should_probe

    def count_cooccurrences(
        batch: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        key_dtype = np.int32 if len(batch) * stride < 2**31 else np.int64
        pair_keys = np.repeat(
            np.arange(len(batch), dtype=key_dtype) * stride, pair_counts[batch]
        )
        pair_keys += (
            others.take(listeners[ranges(starts[batch], sizes[batch])])
            .flatten()
            .to_numpy()
        )
        pair_keys.sort()
        run_starts = _run_starts(pair_keys)
        shared, (batch_idx, other) = np.diff(
            run_starts, append=len(pair_keys)
        ), np.divmod(pair_keys[run_starts], stride)
        anchor = batch[batch_idx]
        probe_idx = np.flatnonzero(should_probe[anchor])
        shared[probe_idx] += _sorted_lists_contain(
            others, heaviest_users[anchor[probe_idx]], other[probe_idx]
        )
        valid_idx = np.flatnonzero((shared >= min_shared) | ~is_complete[anchor])
        valid_idx = valid_idx[anchors[anchor[valid_idx]] != other[valid_idx]]
        return anchor[valid_idx], other[valid_idx].astype(np.int64), shared[valid_idx]

    def select_neighbours(
        anchor: np.ndarray, other: np.ndarray, shared: np.ndarray
    ) -> pa.Table:
        products = listener_counts[anchor] * audiences.of(other)
        similarity = quantize_scores(shared / np.sqrt(products), tie_width)
        # Pairs arrive sorted by (anchor, other), so a stable sort keeps ties in key order when listener counts
        # match. Ties across different counts need the original keys, so they do not count against each other.
        order = np.lexsort((-similarity, anchor))
        tie_keys = anchor, similarity[order]
        ranks = (
            _positions_in_runs(anchor)
            - _positions_in_runs(*tie_keys)
            + _positions_in_runs(*tie_keys, products[order])
        )
        columns = [anchors[anchor].astype(np.int64), other, products, shared]
        return pa.table(columns, ["track", "other", "audiences", "shared"]).take(
            order[(ranks < n) | ~is_complete[anchor]]
        )

    batches = group_indices_by_value(
        start_offsets(pair_counts) // _PRODUCTS_PER_BATCH
    ).values()
    return pa.concat_tables(
        select_neighbours(*count_cooccurrences(batch)) for batch in batches
    )


def _split_lists_by_partition(
    lists: pa.ListArray, partitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Split each list by its elements' `partitions`, returning row indices, partition ids and sublists."""
    rows = np.repeat(np.arange(len(lists)), list_lengths(lists))
    order = np.lexsort((partitions, rows))
    starts = _run_starts(rows, partitions[order])
    return (
        rows[starts],
        partitions[order[starts]],
        to_lists(lists.flatten().take(order), np.diff(starts, append=len(rows))),
    )


def _group_listeners_by_anchor(
    anchors: pa.ListArray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct anchors, their listener counts, and listener rows sorted by anchor, then history length."""
    by_length = np.argsort(lengths).astype(np.int32)
    tracks = anchors.take(by_length).flatten().to_numpy()
    rows = np.repeat(by_length, list_lengths(anchors)[by_length])
    return (
        *np.unique(tracks, return_counts=True),
        rows[np.argsort(tracks, kind="stable")],
    )


def _sorted_lists_contain(
    lists: pa.ListArray, rows: np.ndarray, tracks: np.ndarray
) -> np.ndarray:
    """Check whether each `tracks[i]` is in the ascending list at `rows[i]`, using binary search."""
    entries = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy()
    low = offsets[rows]
    size = offsets[rows + 1] - offsets[rows]
    while (half := size // 2).any():
        low += half * (entries[low + half] <= tracks)
        size -= half
    return entries[low] == tracks


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_first)


def _positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    return ranges(0, np.diff(_run_starts(*columns), append=len(columns[0])))
