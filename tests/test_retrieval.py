"""Tests for vector search and co-listen similarity, checked against brute-force results."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earworm import limits
from earworm.kernels import cooccurrence, dot_products
from earworm.kernels.arrays import to_vectors
from earworm.operators import scoring
from earworm.operators.colisten import colisten_neighbours
from earworm.operators.ranking import explode_ranked_lists
from earworm.operators.retrieval import retrieve_top_n
from earworm.operators.vector_index import retrieve_top_n_indexed
from tests.support import (
    create_arrow_table,
    assert_top_n_lists,
    assert_same_rows,
    create_df,
    rows_of,
)

# Small integers produce many ties, zero vectors and duplicates.
VECTOR_STRATEGY = st.lists(st.integers(-2, 2).map(float), min_size=3, max_size=3)


def create_vector_dfs(spark, queries: np.ndarray, tracks: np.ndarray):
    return [
        create_df(
            spark,
            enumerate(vectors.tolist()),
            f"{id_col} bigint, features array<double>",
        )
        for id_col, vectors in (("query", queries), ("track_string_id", tracks))
    ]


@pytest.fixture
def scored_pairs():
    """Yield a callable that returns the number of query-track pairs each search has submitted for scoring."""
    with patch.object(scoring, "_Layout", wraps=scoring._Layout) as layout_spy:
        yield lambda: [
            sum(map(np.prod, call.args[1].values()))
            for call in layout_spy.call_args_list
        ]


@pytest.mark.usefixtures("spark")
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    queries=st.lists(
        st.tuples(
            VECTOR_STRATEGY,
            st.integers(1, 12),
            st.none() | st.lists(st.integers(0, 30)),
        ),
        min_size=1,
    ),
    tracks=st.dictionaries(st.integers(0, 30), VECTOR_STRATEGY, min_size=1),
    floor=st.sampled_from([-np.inf, -np.inf, 0.0, 3.0]),
    tie_width=st.sampled_from([0.0, 1e-9]),
    n_clusters=st.integers(1, 9),
)
def test_kernel_returns_top_non_excluded_tracks_and_breaks_ties_by_smaller_key(
    queries, tracks, floor, tie_width, n_clusters
):
    track_rows = [(key, vector, key % n_clusters) for key, vector in tracks.items()]
    query_rows = [(query_id, *query, floor) for query_id, query in enumerate(queries)]
    with patch.multiple(dot_products, _QUERIES_AT_ONCE=3, _TRACKS_AT_ONCE=4):
        (result,) = dot_products.best_tracks(
            create_arrow_table(
                track_rows, "key int, features array<float>, cluster int"
            ),
            [
                create_arrow_table(
                    query_rows,
                    "query int, features array<float>, wanted int, barred array<int>, floor double",
                )
            ],
            tie_width,
        )
    for (vector, top_n, excluded), (_, _, keys, scores) in zip(
        queries, rows_of(result), strict=True
    ):
        candidates = [
            (key, np.dot(vector, features))
            for key, features in tracks.items()
            if key not in (excluded or [])
        ]
        top_tracks = sorted(candidates, key=lambda entry: (-entry[1], entry[0]))[:top_n]
        assert list(zip(keys, scores)) == [
            (key, score) for key, score in top_tracks if score >= floor
        ]


def test_pruning_low_norm_vectors_preserves_exact_results(cramped, scored_pairs):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(40, 8))
    tracks = rng.normal(size=(900, 8)) / rng.permutation(np.arange(1, 901))[:, None]
    products = queries @ tracks.T
    # Nearly all tracks are excluded for the first query, forcing it to search the low-norm tail.
    excluded = {(0, track) for track in np.argsort(-products[0])[:880].tolist()} | {
        (1, int(products[1].argmax()))
    }

    result_df = retrieve_top_n(
        *create_vector_dfs(cramped, queries, tracks),
        5,
        create_df(cramped, excluded, "query bigint, track_string_id bigint"),
    )
    scores = {
        q: {t: score for t, score in enumerate(row) if (q, t) not in excluded}
        for q, row in enumerate(products)
    }
    assert_top_n_lists(explode_ranked_lists(result_df), scores, 5, tolerance=1e-12)
    assert sum(scored_pairs()) < 0.2 * products.size


@pytest.mark.parametrize(
    "n_tracks, noise, most_work",
    [(40_000, 0.4, 0.3), (3000, 100.0, 1.0)],
    ids=["clustered", "without structure"],
)
def test_approximate_search_maintains_recall_with_varying_norms(
    spark, scored_pairs, n_tracks, noise, most_work
):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(60, 32))
    queries, tracks = (
        centroids[rng.integers(60, size=n)] + noise * rng.normal(size=(n, 32))
        for n in (600, n_tracks)
    )
    tracks *= rng.lognormal(0, 0.5, (n_tracks, 1))
    products = queries @ tracks.T
    session = spark.newSession()
    session.conf.set(limits.VECTORS_PER_BLOCK.name, 500)

    results = rows_of(
        retrieve_top_n_indexed(*create_vector_dfs(session, queries, tracks), 10)
    )
    assert [query for query, *_ in results] == list(range(len(queries)))
    np.testing.assert_allclose(
        [scores for *_, scores in results],
        [products[query, keys] for query, keys, _ in results],
    )
    assert (
        np.mean(
            [
                np.isin(np.argsort(-products[query])[:10], keys)
                for query, keys, _ in results
            ]
        )
        >= 0.99
    )
    assert sum(scored_pairs()) <= most_work * products.size


def test_pruning_blocks_of_clustered_unit_vectors_preserves_exact_results(
    cramped, scored_pairs
):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(12, 16))
    vectors = dot_products.normalize_rows(
        centroids[rng.integers(12, size=1200)] + rng.normal(0, 0.2, (1200, 16))
    )
    result_df = retrieve_top_n_indexed(
        *create_vector_dfs(cramped, vectors, vectors), 10
    )
    scores = {
        query: dict(enumerate(row)) for query, row in enumerate(vectors @ vectors.T)
    }
    assert_top_n_lists(explode_ranked_lists(result_df), scores, 10, tolerance=1e-12)
    assert sum(scored_pairs()) < 0.4 * len(vectors) ** 2


def test_track_replication_scales_with_cores_not_query_memory(spark):
    layout = scoring._Layout(spark, {0: (10_000_000, 10_000_000)})
    assert layout.query_blocks[0] <= max(10, limits.cores(spark))


@pytest.mark.parametrize(
    "entries_per_tile, min_shared", [(1_000_000, 2), (150, 2), (400, 1), (400, 3)]
)
def test_colisten_neighbours_with_hot_track_and_hot_user(
    spark, entries_per_tile, min_shared
):
    played = np.random.default_rng(5).random((120, 60)) < 0.05
    played[0, :] = played[:, 0] = True
    overlap = played.T.astype(int) @ played
    similarity = overlap / np.sqrt(np.outer(overlap.diagonal(), overlap.diagonal()))
    expected = []
    for track, scores in enumerate(similarity):
        candidates = [
            other
            for other in np.argsort(-scores.round(9), kind="stable")
            if overlap[track, other] >= min_shared
        ]
        neighbours = [other for other in candidates if other != track][:4]
        expected += [
            (track, rank, other, overlap[track, other], scores[other])
            for rank, other in enumerate(neighbours, 1)
        ]

    session = spark.newSession()
    session.conf.set(limits.HISTORY_ENTRIES_PER_TILE.name, entries_per_tile)
    matrix_df = session.createDataFrame(
        pa.table(list(played.nonzero()), ["user_id", "track_string_id"])
    )
    assert_same_rows(colisten_neighbours(matrix_df, 4, min_shared), expected)


def test_replicated_histories_use_few_bytes_per_track():
    histories = np.cumsum(
        np.random.default_rng(8).integers(1, 40_000, (2000, 50)), axis=1
    )
    tracks = to_vectors(histories, np.int32)
    blocks = to_vectors(histories % 12, np.int32)
    user_batch = pa.record_batch(
        {"anchors": tracks, "blocks": blocks, "others": tracks}
    )
    payloads = pa.concat_tables(cooccurrence.send_histories([user_batch], slices=2))
    assert len(payloads) == 12 * 2 and payloads.nbytes < 4 * (12 + 2) * histories.size


@pytest.mark.parametrize("small, large", ["bc", "cb"])
def test_similarity_ties_break_by_smaller_key_regardless_of_listener_count(
    spark, small, large
):
    listeners_by_track = {"a": range(9), small: [0, 1, 20, 21], large: range(6, 15)}
    pairs = [
        (user, track) for track, users in listeners_by_track.items() for user in users
    ]
    result_df = colisten_neighbours(
        create_df(spark, pairs, "user_id bigint, track_string_id string"), 1
    )
    assert [row[:3] for row in rows_of(result_df)] == [
        ("a", 1, "b"),
        ("b", 1, "a"),
        ("c", 1, "a"),
    ]


def test_search_keeps_single_copy_of_track_block_in_memory():
    vectors = np.random.default_rng(9).standard_normal((60_000, 64), np.float32)
    keys = np.arange(60_000)
    tracks = pa.table(
        {
            "key": keys,
            "features": to_vectors(vectors, np.float32),
            "cluster": keys % 200,
        }
    )
    schema = "query int, features array<float>, wanted int, barred array<bigint>, floor double"
    queries = create_arrow_table([(0, vectors[0].tolist(), 10, None, -np.inf)], schema)
    tracemalloc.start()
    try:
        (result,) = dot_products.best_tracks(tracks, [queries], 0.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["tracks"].to_pylist() == [
        np.argsort(-vectors @ vectors[0])[:10].tolist()
    ]
    assert peak_bytes < 2 * vectors.nbytes
