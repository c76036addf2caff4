"""Maximum inner product search over the query and track vectors of one tile."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earworm.kernels.arrays import (
    quantize_scores,
    list_lengths,
    group_indices_by_value,
    ranges,
    start_offsets,
    to_lists,
    to_matrix,
)

# Rounding error can make a dot product exceed the product of the two norms by up to this factor.
ROUNDING_MARGIN = 1 + 1e-12
# Approximate error of a sine computed from a cosine near 1.
_COSINE_MARGIN = 1e-6

_QUERIES_AT_ONCE = 128
_TRACKS_AT_ONCE = 2048
# A cluster's highest-norm vectors supply most top-k results, so they get their own bucket.
_LEADERS_PER_CLUSTER = 256
# Below every real score, but above the -inf used to mask excluded tracks.
_LOWEST = np.finfo(np.float64).min


class BoundingCones(NamedTuple):
    """Bounding cones for groups of vectors, as parallel arrays of unit axis, minimum cosine and maximum norm."""

    axes: np.ndarray
    cosines: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray, alignment: float = 1.0) -> np.ndarray:
        """Return an upper bound on the dot product for each query and cone, using the angular triangle inequality.

        `alignment` is the assumed maximum cosine between the off-axis components of a query and a vector; 1 is
        always safe. Near neighbours approach 1, so lower values may be used to rank cones but never to prune them.
        """
        parallel = (normalize_rows(queries) @ self.axes.T).clip(-1, 1)
        orthogonal = alignment * np.sqrt(1 - parallel**2)
        interior_max = np.hypot(parallel, orthogonal)
        boundary_max = parallel * self.cosines + orthogonal * np.sqrt(
            1 - self.cosines.clip(-1, 1) ** 2
        )
        max_cosine = np.where(
            parallel >= self.cosines * interior_max, interior_max, boundary_max
        )
        return (
            np.linalg.norm(queries, axis=1)[:, None]
            * self.longest
            * (max_cosine.clip(0) + _COSINE_MARGIN)
        )


class _NormBucket(NamedTuple):
    """Tracks from one cluster with similar norms: their indices in key order and their vectors."""

    places: np.ndarray
    vectors: np.ndarray

    def cone(self) -> tuple[np.ndarray, float, float]:
        vectors = self.vectors.astype(np.float64)
        directions = normalize_rows(vectors)
        axis = normalize_rows(directions.sum(axis=0, keepdims=True))[0]
        return axis, (directions @ axis).min(), np.linalg.norm(vectors, axis=1).max()


class _Candidates(NamedTuple):
    """Parallel arrays of query row index, track index in key order, and score."""

    rows: np.ndarray = np.empty(0, np.int64)
    places: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)


def best_tracks(
    tracks: pa.Table,
    queries: Iterable[pa.Table],
    tie_width: float,
    carried: Sequence[str] = (),
) -> Iterator[pa.Table]:
    """Yield the top `wanted` `tracks` and `scores` for each query, passing through its `carried` columns.

    Tracks in a query's `barred` list or scoring below its `floor` are excluded. Ties go to the smaller key.
    Each `cluster` is bucketed by norm, and buckets whose upper bound cannot reach a query's top k are
    pruned, so results remain exact. Buckets share one copy of the vectors in their input dtype, and only
    the rows being processed are upcast to float64.
    """
    by_key = pc.sort_indices(tracks["key"]).to_numpy()
    keys = tracks["key"].take(by_key).combine_chunks()
    norms = np.concatenate(
        [
            np.linalg.norm(chunk, axis=1)
            for chunk in _iter_feature_batches(tracks, _TRACKS_AT_ONCE)
        ]
    )
    by_norm = np.argsort(-norms[by_key])
    bucket_indices = []
    clusters = group_indices_by_value(
        tracks["cluster"].to_numpy()[by_key[by_norm]]
    ).values()
    first_bucket_size = (
        _TRACKS_AT_ONCE
        if len(clusters) == 1
        else min(_LEADERS_PER_CLUSTER, _TRACKS_AT_ONCE)
    )
    for members in clusters:
        bucket_indices += np.split(
            by_norm[members], range(first_bucket_size, len(members), _TRACKS_AT_ONCE)
        )
    by_bucket = np.concatenate(bucket_indices)
    vectors = _reorder_features(tracks, np.argsort(by_key[by_bucket]))
    track_to_row = np.argsort(by_bucket)
    buckets = list(
        map(
            _NormBucket,
            bucket_indices,
            np.split(vectors, np.cumsum(list(map(len, bucket_indices)))),
        )
    )
    cones = BoundingCones(*map(np.array, zip(*(bucket.cone() for bucket in buckets))))
    bucketed_keys = keys.take(by_bucket)

    def search_batch(batch: pa.Table) -> pa.Table:
        rows, track_idx, _ = _search_buckets(
            batch, buckets, cones.bounds(to_matrix(batch["features"])), tie_width
        )
        counts = np.bincount(rows, minlength=len(batch))
        # Rescore with a fixed summation order so scores are exactly symmetric and identical across tiles.
        matches = zip(
            to_matrix(batch["features"]), np.split(track_idx, np.cumsum(counts)[:-1])
        )
        scores = np.concatenate(
            [
                (vectors[track_to_row[idx]] * vector).sum(axis=1)
                for vector, idx in matches
            ]
        )
        top_k = _select_top_k(
            [_Candidates(rows, track_idx, scores)],
            batch["wanted"].to_numpy(),
            tie_width,
        )
        results = {
            "tracks": to_lists(keys.take(top_k.places), counts),
            "scores": to_lists(top_k.scores, counts),
        }
        passthrough = {name: batch[name] for name in carried}
        return pa.table(
            {
                "query": batch["query"],
                "wanted": batch["wanted"],
                **results,
                **passthrough,
            }
        )

    for query_batch in queries:
        excluded = pc.index_in(
            pc.list_flatten(query_batch["barred"]), bucketed_keys
        ).combine_chunks()
        query_batch = query_batch.append_column(
            "barred_in_order", to_lists(excluded, list_lengths(query_batch["barred"]))
        )
        if len(clusters) > 1:
            # Batch queries with similar directions so their highest-scoring buckets are scanned first.
            nearest = [
                (chunk @ cones.axes.T).argmax(axis=1)
                for chunk in _iter_feature_batches(query_batch, _QUERIES_AT_ONCE)
            ]
            query_batch = query_batch.take(np.argsort(np.concatenate(nearest)))
        starts = range(0, len(query_batch), _QUERIES_AT_ONCE)
        yield pa.concat_tables(
            search_batch(query_batch.slice(start, _QUERIES_AT_ONCE)) for start in starts
        )


def _iter_feature_batches(rows: pa.Table, batch_size: int) -> Iterator[np.ndarray]:
    """Yield `features` as float64 matrices of at most `batch_size` rows."""
    return (
        to_matrix(batch["features"])
        for batch in filter(len, rows.to_batches(batch_size))
    )


def _reorder_features(tracks: pa.Table, target_rows: np.ndarray) -> np.ndarray:
    """Return `features` as a matrix of the same dtype, with vector i in row `target_rows[i]`."""
    dtype = (
        np.float32
        if pa.types.is_float32(tracks["features"].type.value_type)
        else np.float64
    )
    vectors = np.empty((len(tracks), len(tracks["features"][0])), dtype)
    offset = 0
    for batch in _iter_feature_batches(tracks, _TRACKS_AT_ONCE):
        vectors[target_rows[offset : offset + len(batch)]] = batch
        offset += len(batch)
    return vectors


def _search_buckets(
    queries: pa.Table, buckets: list[_NormBucket], bounds: np.ndarray, tie_width: float
) -> _Candidates:
    """Scan the buckets for each query's top k, raising its score threshold to the k-th best score found so far."""
    vectors = to_matrix(queries["features"])
    wanted = queries["wanted"].to_numpy()
    thresholds = np.maximum(queries["floor"].to_numpy(), _LOWEST)
    excluded = queries["barred_in_order"]
    excluded_rows = np.repeat(np.arange(len(queries)), list_lengths(excluded))
    bucket_starts = start_offsets(np.array([len(bucket.places) for bucket in buckets]))
    excluded_idx = pc.list_flatten(excluded).fill_null(-1).to_numpy()
    excluded_buckets = np.searchsorted(bucket_starts, excluded_idx, side="right") - 1
    excluded_columns = excluded_idx - bucket_starts[excluded_buckets]

    candidates = [_Candidates()]
    priority = (bounds / bounds.max(axis=1, keepdims=True).clip(_COSINE_MARGIN)).max(
        axis=0
    )
    for step, bucket_id in enumerate(np.argsort(-priority, kind="stable")):
        bucket, is_active = (
            buckets[bucket_id],
            bounds[:, bucket_id] >= thresholds - tie_width,
        )
        active = np.flatnonzero(is_active)
        if not len(active):
            continue
        scores = vectors[active] @ bucket.vectors.astype(np.float64, copy=False).T
        mask = (excluded_buckets == bucket_id) & is_active[excluded_rows]
        scores[np.searchsorted(active, excluded_rows[mask]), excluded_columns[mask]] = (
            -np.inf
        )
        if step == 0 and (max_k := wanted.max()) < len(bucket.places):
            thresholds[active] = np.maximum(
                thresholds[active], np.partition(scores, -max_k, axis=1)[:, -max_k]
            )
        rows, columns = np.divmod(
            np.flatnonzero(scores >= thresholds[active, None] - tie_width),
            len(bucket.places),
        )
        candidates.append(
            _Candidates(active[rows], bucket.places[columns], scores[rows, columns])
        )
        if sum(len(batch.rows) for batch in candidates) > 2 * wanted.sum():
            top_k = _select_top_k(candidates, wanted, tie_width)
            is_kth = ranges(1, np.bincount(top_k.rows)) == wanted[top_k.rows]
            thresholds[top_k.rows[is_kth]], candidates = top_k.scores[is_kth], [top_k]
    return _select_top_k(candidates, wanted, tie_width)


def _select_top_k(
    candidates: list[_Candidates], wanted: np.ndarray, tie_width: float
) -> _Candidates:
    """Return the top `wanted` candidates per query, sorted by query and then by descending score."""
    rows, track_idx, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((track_idx, -quantize_scores(scores, tie_width), rows))
    order = order[ranges(0, np.bincount(rows)) < wanted[rows[order]]]
    return _Candidates(rows[order], track_idx[order], scores[order])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows are unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def with_nearest_axis(tracks: pa.RecordBatch, axes: np.ndarray) -> pa.Table:
    """Add each vector's nearest axis by angle (`cluster`), its `cosine` with that axis, and its norm (`length`)."""
    vectors = to_matrix(tracks["features"])
    batches = np.array_split(vectors, len(vectors) // _QUERIES_AT_ONCE + 1)
    nearest = np.concatenate(
        [(batch @ axes.T).argmax(axis=1) for batch in batches]
    ).astype(np.int32)
    new_columns = {
        "cluster": nearest,
        "cosine": (normalize_rows(vectors) * axes[nearest]).sum(axis=1),
    }
    return pa.table(
        dict(
            zip(tracks.column_names, tracks.columns),
            **new_columns,
            length=np.linalg.norm(vectors, axis=1),
        )
    )


def with_hopeful_shards(
    queries: pa.RecordBatch, cones: BoundingCones, shards: np.ndarray, alignment: float
) -> pa.Table:
    """Add a `shards` column of candidate shards. The `shards` argument gives each cone's shard, in ascending order.

    Without a `floor` column, select the shard with the highest bound. Otherwise select every shard whose
    bound reaches `floor`, except the query's `first` shard.
    """
    vectors = to_matrix(queries["features"])
    starts = np.unique(shards, return_index=True)[1]
    batches = np.array_split(vectors, len(vectors) // _QUERIES_AT_ONCE + 1)
    bounds = np.vstack(
        [
            np.maximum.reduceat(cones.bounds(batch, alignment), starts, axis=1)
            for batch in batches
        ]
    )
    if "floor" in queries.column_names:
        is_candidate = bounds >= queries["floor"].to_numpy()[:, None]
        is_candidate[np.arange(len(bounds)), queries["first"].to_numpy()] = False
    else:
        is_candidate = np.arange(len(starts)) == bounds.argmax(axis=1)[:, None]
    candidate_shards = to_lists(
        is_candidate.nonzero()[1].astype(np.int32), is_candidate.sum(axis=1)
    )
    return pa.table(queries).append_column("shards", candidate_shards)
