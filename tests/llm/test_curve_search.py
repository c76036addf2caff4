"""Test Hilbert curve nearest-neighbour search against brute force."""

import logging
import math
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from earworm.llm import curve_search, queries
from earworm.llm.curve_search import hilbert_keys, nearest_neighbours
from tests.support import create_df, rows_of

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(result_df, vectors, k=20):
    """Assert that each query has `k` sorted neighbours with exact scores, and return recall@k."""
    vectors, neighbours_by_query = vectors.astype(np.float64), defaultdict(list)
    for query_id, rank, neighbour_id, score in rows_of(result_df):
        neighbours_by_query[query_id].append((-score, neighbour_id))
        assert rank == len(neighbours_by_query[query_id]) and score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], rel=1e-12
        )
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-vectors @ vectors[query_id], kind="stable")[
                : k + 1
            ]
            if vec_id != query_id
        ]
        hits += len(
            set(expected_ids[:k]) & {neighbour_id for _, neighbour_id in neighbours}
        )
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_reach_target_recall_on_clustered_vectors_with_duplicates(
    spark, caplog
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 32))[rng.integers(0, 400, 30_000)] + rng.normal(
        0, 0.2, (30_000, 32)
    )
    vectors *= rng.uniform(0.95, 1, (30_000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = vectors.astype(np.float32)
    vectors[::3] = vectors[1]
    with caplog.at_level(logging.INFO, curve_search.__name__):
        result_df = nearest_neighbours(
            create_df(spark, enumerate(vectors), EMBEDDING_SCHEMA),
            col("vec_id") % 20 == 0,
            20,
        )
    assert validate_and_compute_recall(result_df, vectors) >= 0.9
    _, window_size, n_positions, n_curves = caplog.records[-1].args
    assert window_size * n_curves < 0.15 * n_positions


def test_recall_with_multi_cell_windows_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1500, 8)) * rng.lognormal(0, 0.5, (1500, 1))).astype(
        np.float32
    )
    session = spark.newSession()
    session.conf.set(curve_search.VECTORS_PER_CELL.name, 100)
    result_df = nearest_neighbours(
        create_df(session, enumerate(vectors), EMBEDDING_SCHEMA),
        col("vec_id") % 20 == 0,
        20,
    )
    assert validate_and_compute_recall(result_df, vectors) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (1, [0.0, 1.0]),
        (1, [9.0, 9.0]),
        (2, [-1.0]),
    ]
    rows.append((None, [5.0]))
    embeddings_df = create_df(
        spark, [*rows, *zip(range(20, 200, 20), invalid_vectors)], EMBEDDING_SCHEMA
    ).withColumn("score", lit("x"))
    result_df = nearest_neighbours(embeddings_df, col("vec_id") % 20 == 0, 20)
    assert rows_of(result_df) == [(0, 1, 1, 2), (0, 2, 3, 2), (0, 3, 2, -1)]
    assert (
        rows_of(
            nearest_neighbours(
                create_df(spark, rows[:1], EMBEDDING_SCHEMA), lit(True), 20
            )
        )
        == []
    )


def test_recall_on_sample_data(spark, sample_folder):
    vectors = np.array(
        pq.read_table(sample_folder / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, str(sample_folder)), vectors
        )
        >= 0.9
    )
