"""Naive single-machine reference implementations of the models and metrics, used to verify the Spark jobs."""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from earworm.kernels.least_squares import random_vectors
from earworm.settings import CollaborativeSettings


def ndcg(recommended: Sequence, relevant: Collection, k: int) -> float:
    dcg = sum(
        1 / math.log2(rank + 1)
        for rank, track in enumerate(recommended[:k], 1)
        if track in relevant
    )
    return dcg and dcg / sum(
        1 / math.log2(rank + 1) for rank in range(1, min(k, len(relevant)) + 1)
    )


def average_precision(recommended: Sequence, relevant: Collection, k: int) -> float:
    hit_ranks = [
        rank for rank, track in enumerate(recommended[:k], 1) if track in relevant
    ]
    return sum(
        hits / rank / min(k, len(relevant)) for hits, rank in enumerate(hit_ranks, 1)
    )


def mean(
    metric,
    recommendations: Mapping[int, Sequence],
    ground_truth: Mapping[int, Collection],
    k: int = 100,
) -> float:
    return float(
        np.mean(
            [
                metric(recommendations.get(user, []), tracks, k)
                for user, tracks in ground_truth.items()
            ]
        )
    )


def group_tracks_by_user(pairs: Iterable[Sequence]) -> dict[int, set]:
    """Group (user, track, ...) rows into a set of tracks per user. Users with only null tracks get an empty set."""
    tracks_by_user = defaultdict(set)
    for user, track, *_ in pairs:
        tracks_by_user[user] |= {track} - {None}
    return dict(tracks_by_user)


def solve_normal_equations(
    strengths: np.ndarray, fixed_factors: np.ndarray, settings: CollaborativeSettings
) -> np.ndarray:
    """Solve the normal equations for the loss-minimising factor vector of each row of `strengths`."""
    gram = fixed_factors.T @ fixed_factors
    factors = np.zeros((len(strengths), settings.rank))
    for row, row_strengths in enumerate(strengths):
        observed = fixed_factors[row_strengths > 0]
        extra_confidence = settings.alpha * row_strengths[row_strengths > 0]
        lhs = (
            gram
            + observed.T @ (extra_confidence[:, None] * observed)
            + settings.reg_param * len(observed) * np.eye(settings.rank)
        )
        factors[row] = np.linalg.solve(lhs, (1 + extra_confidence) @ observed)
    return factors


class DenseModel:
    """Alternating least squares on a dense matrix. Uses the library's initial factors, so results should match."""

    def __init__(
        self,
        pairs: Sequence[tuple],
        settings: CollaborativeSettings = CollaborativeSettings(),
        seed=42,
    ):
        self.settings = settings
        self.users, self.tracks = (
            sorted({pair[axis] for pair in pairs}) for axis in (0, 1)
        )
        self.strengths = self.matrix_of(pairs, self.users)
        self.user_vectors = np.zeros((0, settings.rank))
        if pairs:
            user_keys = pa.table(
                {"key": self.users, "partner_tile": [0] * len(self.users)}
            )
            self.user_vectors = np.array(
                random_vectors(user_keys, settings.rank, seed)["features"].to_pylist()
            )

    def matrix_of(self, pairs: Iterable[tuple], users: Sequence) -> np.ndarray:
        user_index, track_index = (
            {key: i for i, key in enumerate(keys)} for keys in (users, self.tracks)
        )
        strengths = np.zeros((len(user_index), len(track_index)))
        for user, track, strength in pairs:
            strengths[user_index[user], track_index[track]] = strength
        return strengths

    def step(self) -> "DenseModel":
        self.track_vectors = solve_normal_equations(
            self.strengths.T, self.user_vectors, self.settings
        )
        self.user_vectors = solve_normal_equations(
            self.strengths, self.track_vectors, self.settings
        )
        return self

    def fit(self) -> "DenseModel":
        for _ in range(self.settings.max_iter):
            self.step()
        return self

    def scores(self) -> dict[int, dict[str, float]]:
        score_matrix = self.user_vectors @ self.track_vectors.T
        return {
            user: dict(zip(self.tracks, row.tolist()))
            for user, row in zip(self.users, score_matrix)
        }

    def lists(self) -> dict[int, list[str]]:
        top_indices = np.argsort(
            -self.user_vectors @ self.track_vectors.T, axis=1, kind="stable"
        )[:, :100]
        return {
            user: [self.tracks[i] for i in indices]
            for user, indices in zip(self.users, top_indices)
        }

    def loss(self, user_vectors: np.ndarray, track_vectors: np.ndarray) -> float:
        observed = self.strengths > 0
        errors = (1 + self.settings.alpha * self.strengths) * (
            observed - user_vectors @ track_vectors.T
        ) ** 2
        l2_penalty = observed.sum(axis=1) @ (user_vectors**2).sum(
            axis=1
        ) + observed.sum(axis=0) @ (track_vectors**2).sum(axis=1)
        return errors.sum() + self.settings.reg_param * l2_penalty
