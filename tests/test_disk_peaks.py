"""Test that large jobs share vector replicas, run in batches and release intermediate data without changing results."""

import math
import re
from contextlib import contextmanager, suppress
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from earworm import limits
from earworm.jobs import JOBS
from earworm.models.collaborative import CollaborativeModel
from earworm.operators import retrieval, scoring, turns
from earworm.operators.ranking import explode_ranked_lists
from earworm.operators.vector_index import retrieve_top_n_indexed
from earworm.sources import scratch
from tests.support import (
    assert_top_n_lists,
    assert_same_rows,
    create_df,
    rows_of,
    make_settings,
)
from tests.test_models import MATRIX_SCHEMA, SMALL_MODEL_SETTINGS, vectors
from tests.test_retrieval import create_vector_dfs


@pytest.fixture
def shuffled(spark):
    """Record the shuffle bytes written for each intermediate table."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = []

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    @contextmanager
    def measure_shuffle_bytes(_):
        existing_files = list_shuffle_files()
        yield
        sizes.append(0)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[-1] += file.stat().st_size

    with patch.object(scratch, "_dropping_shuffles", measure_shuffle_bytes):
        yield sizes


def test_large_fit_and_fold_in_share_vector_replicas_across_tiles(spark, shuffled):
    rng = np.random.default_rng(1)
    settings = replace(SMALL_MODEL_SETTINGS, rank=32)
    session = spark.newSession()
    pairs = [
        (user, f"t{track}", 1)
        for user in range(4000)
        for track in rng.choice(4000, 24, replace=False)
    ]
    session.conf.set(limits.FIT_SHUFFLE_BYTES.name, 1)
    session.conf.set(limits.PAIRS_PER_TILE.name, len(pairs) // 8)

    model = CollaborativeModel(settings).fit(create_df(session, pairs, MATRIX_SCHEMA))
    folded_in_df = model.fold_in(
        create_df(
            session, [(user + 4000, *rest) for user, *rest in pairs], MATRIX_SCHEMA
        )
    )
    assert 0 < max(shuffled) < 5 * 8000 * settings.rank * 4
    expected = vectors(
        CollaborativeModel(settings)
        .fit(create_df(spark, pairs, MATRIX_SCHEMA))
        .factors.users
    )
    np.testing.assert_allclose(vectors(model.factors.users), expected, atol=1e-5)
    np.testing.assert_allclose(vectors(folded_in_df), expected, atol=1e-5)


@pytest.fixture
def run_job(spark, awkward_folder, tmp_path_factory):
    """Return a function that runs a job with a small model and a fresh output directory."""

    def run(job_name: str, session=spark):
        models = {"collaborative_filtering": {"rank": 4, "max_iter": 1}}
        return JOBS[job_name](
            session,
            make_settings(
                awkward_folder, tmp_path_factory.mktemp("output"), models=models
            ),
        )

    return run


@pytest.fixture
def steps_in_turns(spark, run_job):
    """Return a function that asserts batching preserves a job's output and counts the steps run in two batches."""

    def count_batched_steps(job_name: str) -> int:
        session = spark.newSession()
        session.conf.set(limits.ROWS_PER_PASS.name, 1)
        materialize_patch = patch.object(
            turns, "materialize_parts", wraps=turns.materialize_parts
        )
        with patch.object(turns, "_MAX_TURNS", 2), materialize_patch as materialize_spy:
            rows = rows_of(run_job(job_name, session))
        assert rows
        assert_same_rows(
            map(flatten_row, rows), map(flatten_row, rows_of(run_job(job_name))), 1e-6
        )
        return sum(len(call.args[1:]) == 2 for call in materialize_spy.call_args_list)

    def flatten_row(row: tuple) -> tuple:
        return (*row[:-1], *row[-1]) if isinstance(row[-1], list) else row

    return count_batched_steps


@pytest.fixture
def tables_before(new_tables, run_job):
    """Return a function that counts a job's intermediate tables at its first call to `function`."""

    def count_tables(target: object, function: str, job_name: str) -> int:
        def interrupt(*_, **__):
            raise InterruptedError(new_tables())

        with patch.object(target, function, interrupt), pytest.raises(
            InterruptedError
        ) as exc_info:
            run_job(job_name)
        return exc_info.value.args[0]

    return count_tables


def test_user_blocks_share_track_replicas(spark):
    layout = scoring._Layout(spark, {0: (10_000_000, 200_000)})
    replicas = rows_of(
        layout.tile_tracks(create_df(spark, [(7, 0)], "key int, shard int"), "key")
    )
    assert len(replicas) == math.ceil(layout.n_tiles / 4)
    covered_tiles = [
        tile + offset
        for _, tile, reader_mask in replicas
        for offset in range(4)
        if reader_mask >> offset & 1
    ]
    assert covered_tiles == list(range(layout.n_tiles))


@pytest.fixture
def search_long_tail(cramped):
    """Return a function that checks a search where only the first 110 tracks (one shard) have norms large enough to rank."""
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(20, 8))
    tracks = rng.normal(size=(400, 8))
    tracks[110:] /= 1000

    def check_search(excluded_pairs=()) -> None:
        excluded_df = (
            create_df(cramped, excluded_pairs, "query bigint, track_string_id bigint")
            if excluded_pairs
            else None
        )
        top_n_df = retrieval.retrieve_top_n(
            *create_vector_dfs(cramped, queries, tracks), 5, excluded_df
        )
        scores = {
            query: dict(enumerate(query_scores))
            for query, query_scores in enumerate(queries @ tracks.T)
        }
        for query, track in excluded_pairs:
            del scores[query][track]
        assert_top_n_lists(explode_ranked_lists(top_n_df), scores, 5, tolerance=1e-12)

    return check_search


@contextmanager
def rows_given(module: object, function: str, position: int):
    """Capture the rows of the DataFrame argument at `position` on each call to `function`."""
    captured_rows = []
    original = getattr(module, function)

    def record_call(*args):
        captured_rows.append(args[position].collect())
        return original(*args)

    with patch.object(module, function, record_call):
        yield captured_rows


def test_pruned_shards_are_not_shuffled(search_long_tail):
    with rows_given(scoring, "stream_past", 0) as tracks_per_call:
        search_long_tail()
    assert [len(rows) for rows in tracks_per_call] == [110, 0]


def test_only_incomplete_lists_are_shuffled_for_merging(search_long_tail):
    with rows_given(retrieval, "merge_lists", 0) as merge_inputs:
        search_long_tail([(0, track) for track in range(108)])
    assert {row.query for rows in merge_inputs for row in rows} == {0}


def test_later_shards_receive_exclusions_only_for_incomplete_queries(search_long_tail):
    with rows_given(retrieval, "score_shards", 3) as exclusions_per_call:
        search_long_tail(
            [
                *((0, track) for track in range(108)),
                *((query, 300) for query in range(20)),
            ]
        )
    assert [row.query for row in exclusions_per_call[1]] == [0]


def test_multi_shard_search_retains_only_result_tables(search_long_tail, new_tables):
    search_long_tail()
    assert new_tables() == 2


def test_nearest_neighbor_search_runs_in_batches(spark):
    embeddings = np.random.default_rng(6).normal(size=(300, 8))
    session = spark.newSession()
    session.conf.set(limits.VECTORS_PER_BLOCK.name, 100)
    session.conf.set(limits.ROWS_PER_PASS.name, 5000)
    with patch.object(scoring, "_Layout", wraps=scoring._Layout) as layout_spy:
        top_n_df = retrieve_top_n_indexed(
            *create_vector_dfs(session, embeddings, embeddings), 10
        )
    scores = {
        query: dict(enumerate(query_scores))
        for query, query_scores in enumerate(embeddings @ embeddings.T)
    }
    assert_top_n_lists(explode_ranked_lists(top_n_df), scores, 10, tolerance=1e-12)
    assert (
        max(
            n_queries
            for call in layout_spy.call_args_list
            for n_queries, _ in call.args[1].values()
        )
        < 150
    )
