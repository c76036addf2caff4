"""Implicit-feedback least squares for the keys of one tile (Hu, Koren and Volinsky, 2008).

For a key that interacted with n partners, with factors Y and confidence weights w, the factor vector x solves

    (G + n * reg * I + Y' diag(w) Y) x = Y' (1 + w)

where G is the Gram matrix of all partner factors, observed or not. `pairs` has the columns `key`,
`partner`, `partner_tile` and `weight`; `fixed_factors` has one row per entry in `partners`.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from earworm.kernels.arrays import (
    group_indices_by_value,
    start_offsets,
    to_lists,
    to_matrix,
    to_vectors,
)

_PAIRS_PER_CHUNK = 1024
# Emit solutions in batches so a task never holds all outgoing copies in memory.
_PAIRS_PER_BATCH = 32_768


def encode_and_sort_pairs(pairs: pa.Table) -> pa.Table:
    """Prepare pairs for the solvers: dictionary-encode ids and group rows by key, in ascending order of pair count."""
    keys, partners = (
        pairs[name].dictionary_encode().combine_chunks() for name in ("key", "partner")
    )
    codes = keys.indices.to_numpy()
    encoded = {
        "key": keys,
        "partner": partners,
        "partner_tile": pairs["partner_tile"],
        "weight": pairs["weight"],
    }
    return (
        pa.table(encoded)
        .take(np.lexsort((codes, np.bincount(codes)[codes])))
        .combine_chunks()
    )


def decoded(pairs: pa.Table) -> pa.Table:
    """Decode the dictionary-encoded ids in the output of `encode_and_sort_pairs`."""
    return pairs.cast(
        pa.schema(
            (field.name, getattr(field.type, "value_type", field.type))
            for field in pairs.schema
        )
    )


def iter_pair_batches(pairs: pa.Table) -> Iterator[pa.Table]:
    """Split the output of `encode_and_sort_pairs` into batches, keeping each key's pairs together."""
    starts = _key_starts(pairs)
    batch_starts = starts[
        np.unique(starts // _PAIRS_PER_BATCH, return_index=True)[1]
    ].tolist()
    return (pairs[start:end] for start, end in pairwise([*batch_starts, len(pairs)]))


def distinct_partners(pairs: pa.Table) -> pa.Array:
    """Return the distinct partners in the output of `encode_and_sort_pairs`."""
    return pairs["partner"].chunk(0).dictionary


def random_vectors(pairs: pa.Table, rank: int, seed: int) -> pa.Table:
    """Return each key's random unit vector, determined only by the key and seed, and its partners' `tiles`."""
    keys = pc.unique(pairs["key"])
    hashes = pd.util.hash_array(keys.to_numpy(zero_copy_only=False))
    vectors = np.array(
        [
            np.random.default_rng([seed, key_hash]).standard_normal(rank)
            for key_hash in hashes.tolist()
        ]
    )
    key_idx = pc.index_in(pairs["key"], keys).to_numpy()
    tiles = pairs["partner_tile"].to_numpy()
    return _attach_target_tiles(
        keys, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), key_idx, tiles
    )


def solve_factors(
    pairs: pa.Table,
    partners: pa.Array,
    fixed_factors: np.ndarray,
    gram: np.ndarray,
    reg: float,
) -> Iterator[pa.Table]:
    """Yield each key's factor vector and its partners' `tiles`. All of a key's pairs must be in `pairs`.

    In the eigenbasis of G the first two terms form a diagonal matrix D, and the push-through identity gives
    x = D^-1 Y' (I + diag(w) Y D^-1 Y')^-1 (1 + w). This system is n x n instead of rank x rank, which is cheaper
    because most keys have few pairs. Keys with the same pair count are solved together.
    """
    keys, sizes, partner_idx, weights = _group_pairs_by_key(pairs, partners)
    eigenvalues, basis = np.linalg.eigh(gram)
    rank = len(gram)
    starts = start_offsets(sizes)
    tiles = pairs["partner_tile"].to_numpy()

    def solve(chunk: np.ndarray, n: int) -> np.ndarray:
        pair_idx = starts[chunk, None] + np.arange(n)
        if n >= rank:
            lhs, rhs = _build_normal_equations(
                fixed_factors, partner_idx[pair_idx], weights[pair_idx], reg
            )
            return np.linalg.solve(gram + lhs, rhs)[:, :, 0]
        y = (fixed_factors[partner_idx[pair_idx.ravel()]] @ basis).reshape(-1, n, rank)
        w = weights[pair_idx][:, :, None]
        scaled = (y * (1 / (np.maximum(eigenvalues, 0) + n * reg))).swapaxes(1, 2)
        return (scaled @ np.linalg.solve(np.eye(n) + w * (y @ scaled), 1 + w))[
            :, :, 0
        ] @ basis.T

    for batch in group_indices_by_value(starts // _PAIRS_PER_BATCH).values():
        factors = np.empty((len(batch), rank), np.float32)
        for n, size_group in group_indices_by_value(sizes[batch]).items():
            chunk_size = math.ceil(_PAIRS_PER_CHUNK / n)
            for start in range(0, len(size_group), chunk_size):
                chunk = size_group[start : start + chunk_size]
                factors[chunk] = solve(batch[chunk], n)
        key_idx = np.repeat(np.arange(len(batch)), sizes[batch])
        yield _attach_target_tiles(
            keys.take(batch),
            factors,
            key_idx,
            tiles[starts[batch[0]] :][: len(key_idx)],
        )


def build_partial_systems(
    pairs: pa.Table, partners: pa.Array, fixed_factors: np.ndarray, reg: float
) -> pa.Table:
    """Return this tile's normal equation `terms` for keys that span tiles, excluding G, right-hand side last."""
    keys, sizes, partner_idx, weights = _group_pairs_by_key(pairs, partners)
    systems = []
    for start, n in zip(start_offsets(sizes), sizes):
        key_slice = np.s_[None, start : start + n]
        systems.append(
            np.append(
                *_build_normal_equations(
                    fixed_factors, partner_idx[key_slice], weights[key_slice], reg
                )
            )
        )
    return pa.table({"key": keys, "terms": to_vectors(np.array(systems), np.float64)})


def solve_systems(systems: pa.RecordBatch, gram: np.ndarray) -> pa.Table:
    """Solve for each key's factor vector from the summed output of `build_partial_systems`."""
    terms = to_matrix(systems["terms"]).reshape(len(systems), len(gram) + 1, len(gram))
    factors = np.linalg.solve(gram + terms[:, :-1], terms[:, -1, :, None])[:, :, 0]
    return pa.table(
        {"key": systems["key"], "features": to_vectors(factors, np.float32)}
    )


def with_gram_share(vectors: pa.Table | pa.RecordBatch) -> pa.Table:
    """Add a `gram` column with the flattened Gram matrix of `features` in the first row and empty lists elsewhere."""
    matrix = to_matrix(vectors["features"])
    lengths = (np.arange(len(matrix)) == 0) * matrix.shape[1] ** 2
    return pa.table(vectors).append_column(
        "gram", to_lists((matrix.T @ matrix).ravel(), lengths)
    )


def _build_normal_equations(
    fixed_factors: np.ndarray, partner_idx: np.ndarray, weights: np.ndarray, reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build both sides of the normal equations, excluding G. `partner_idx` and `weights` have one row per key."""
    n = partner_idx.shape[1]
    lhs = n * reg * np.eye(fixed_factors.shape[1])
    rhs = 0.0
    for start in range(0, n, _PAIRS_PER_CHUNK):
        chunk = np.s_[:, start : start + _PAIRS_PER_CHUNK]
        y = fixed_factors[partner_idx[chunk]].astype(np.float64)
        w = weights[chunk][:, :, None]
        y_t = y.swapaxes(1, 2)
        lhs = lhs + y_t @ (w * y)
        rhs = rhs + y_t @ (1 + w)
    return lhs, rhs


def _key_starts(pairs: pa.Table) -> np.ndarray:
    return np.flatnonzero(np.diff(pairs["key"].chunk(0).indices.to_numpy(), prepend=-1))


def _group_pairs_by_key(
    pairs: pa.Table, partners: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their pair counts, and each pair's weight and index in `partners`.

    `pairs` must come from `encode_and_sort_pairs`. The result is ordered (keys, counts, indices, weights).
    """
    keys = pairs["key"].chunk(0)
    pair_partners = pairs["partner"].chunk(0)
    starts = _key_starts(pairs)
    partner_idx = pc.index_in(pair_partners.dictionary, partners).to_numpy()[
        pair_partners.indices.to_numpy()
    ]
    return (
        keys.take(starts).dictionary_decode(),
        np.diff(starts, append=len(keys)),
        partner_idx,
        pairs["weight"].to_numpy(),
    )


def _attach_target_tiles(
    keys: pa.Array, vectors: np.ndarray, key_idx: np.ndarray, partner_tiles: np.ndarray
) -> pa.Table:
    """Return the keys with their vectors and distinct target `tiles`, given each pair's key index and partner tile."""
    stride = int(partner_tiles.max()) + 1
    source_idx, tiles = np.divmod(
        np.sort(pd.unique(key_idx.astype(np.int64) * stride + partner_tiles)), stride
    )
    target_tiles = to_lists(tiles.astype(np.int32), np.bincount(source_idx))
    return pa.table(
        {
            "key": keys,
            "features": to_vectors(vectors, np.float32),
            "tiles": target_tiles,
        }
    )
