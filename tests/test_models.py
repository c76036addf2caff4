"""Test model quality, the model lifecycle and invariance to partitioning."""

import random
from dataclasses import replace

import numpy as np
import pytest

from earworm import limits
from earworm.errors import NotTrainedError
from earworm.jobs import JOBS
from earworm.models.collaborative import CollaborativeModel
from earworm.models.popularity import PopularityModel
from earworm.operators import factors
from earworm.plans.run import JobContext
from earworm.settings import CollaborativeSettings
from earworm.sources.tables import LISTEN_SCHEMA
from tests.brute_force import DenseModel, solve_normal_equations, mean, ndcg
from tests.support import (
    assert_top_n_lists,
    assert_same_rows,
    create_df,
    rows_of,
    make_settings,
    fetch_sql_rows,
)

MATRIX_SCHEMA = "user_id bigint, track_string_id string, listens bigint"
SMALL_MODEL_SETTINGS = CollaborativeSettings(
    rank=4, max_iter=2, alpha=2.5, reg_param=0.05
)


def vectors(side) -> np.ndarray:
    return np.array([features for _, features in rows_of(side)])


def assert_same_factors(model: CollaborativeModel, reference: DenseModel) -> None:
    np.testing.assert_allclose(
        vectors(model.factors.users), reference.user_vectors, atol=1e-4
    )
    np.testing.assert_allclose(
        vectors(model.factors.tracks), reference.track_vectors, atol=1e-4
    )


def make_skewed_pairs() -> list[tuple]:
    """Generate skewed interactions in which one user and one track each account for about a third of the pairs."""
    rng = random.Random(2)
    pairs = {(0, f"t{track}") for track in range(150)} | {
        (user, "t0") for user in range(150)
    }
    pairs |= {(rng.randrange(150), f"t{rng.randrange(150)}") for _ in range(150)}
    return [(user, track, rng.randint(1, 9)) for user, track in sorted(pairs)]


def test_both_solvers_converge_to_same_loss(spark, sample_folder):
    context = JobContext(spark, sample_folder)
    reference = DenseModel(fetch_sql_rows("FROM matrix", sample_folder))
    user_factors, track_factors = map(
        vectors, context.collaborative_model().fit(context.matrix).factors
    )
    loss = reference.loss(user_factors, track_factors)
    mllib_loss = reference.loss(
        *map(
            vectors,
            context.collaborative_model(solver="mllib").fit(context.matrix).factors,
        )
    )
    assert loss == pytest.approx(mllib_loss, rel=0.01)
    assert reference.loss(
        solve_normal_equations(reference.strengths, track_factors, reference.settings),
        track_factors,
    ) == pytest.approx(loss, rel=1e-6)
    assert reference.loss(
        user_factors,
        solve_normal_equations(reference.strengths.T, user_factors, reference.settings),
    ) == pytest.approx(loss, rel=0.02)


def test_skewed_user_and_track_are_split_across_tiles(cramped):
    pairs = make_skewed_pairs()
    matrix_df = create_df(cramped, pairs, MATRIX_SCHEMA)
    factorisation = factors.Factorisation(
        matrix_df.withColumnRenamed("listens", "weight"),
        SMALL_MODEL_SETTINGS.rank,
        SMALL_MODEL_SETTINGS.reg_param,
    )
    for side in (factorisation.users, factorisation.tracks):
        assert side.has_slices
        max_slice_size = max(
            size for *_, size in rows_of(side.pairs.groupBy("tile", "key").count())
        )
        assert max_slice_size <= limits.PAIRS_PER_TILE.of(cramped)

    model = CollaborativeModel(SMALL_MODEL_SETTINGS).fit(matrix_df)
    reference = DenseModel(pairs, SMALL_MODEL_SETTINGS).fit()
    assert_same_factors(model, reference)
    cloned_user_df = create_df(
        cramped, [(-1, *pair[1:]) for pair in pairs if pair[0] == 0], MATRIX_SCHEMA
    )
    np.testing.assert_allclose(
        vectors(model.fold_in(cloned_user_df)), reference.user_vectors[:1], atol=1e-4
    )


def test_user_vector_is_shuffled_once_for_all_popular_tracks(cramped):
    pairs = [
        (user, f"hit {track}", 1 + (user + track) % 3)
        for user in range(300)
        for track in range(4)
    ]
    matrix_df = create_df(cramped, pairs, MATRIX_SCHEMA)
    factorisation = factors.Factorisation(
        matrix_df.withColumnRenamed("listens", "weight"),
        SMALL_MODEL_SETTINGS.rank,
        SMALL_MODEL_SETTINGS.reg_param,
    )
    assert (
        factorisation.tracks.pairs.select("partner", "tile").distinct().count() == 300
    )
    settings = replace(SMALL_MODEL_SETTINGS, max_iter=1)
    assert_same_factors(
        CollaborativeModel(settings).fit(matrix_df), DenseModel(pairs, settings).fit()
    )


@pytest.mark.parametrize(
    "most_chained", [1, 100], ids=["written step by step", "chained"]
)
def test_multi_tile_factors_match_dense_reference(spark, most_chained):
    session = spark.newSession()
    pairs = make_skewed_pairs()
    session.conf.set(limits.PAIRS_PER_TILE.name, 160)
    session.conf.set(limits.MAX_CHAINED_TILES.name, most_chained)
    assert_same_factors(
        CollaborativeModel(SMALL_MODEL_SETTINGS).fit(
            create_df(session, pairs, MATRIX_SCHEMA)
        ),
        DenseModel(pairs, SMALL_MODEL_SETTINGS).fit(),
    )


@pytest.mark.parametrize(
    "most_chained, iterations",
    [(0, 4), (100, 11)],
    ids=["written step by step", "chained"],
)
def test_fit_retains_only_pairs_and_final_factors(
    spark, new_tables, most_chained, iterations
):
    session = spark.newSession()
    session.conf.set(limits.MAX_CHAINED_TILES.name, most_chained)
    CollaborativeModel(replace(SMALL_MODEL_SETTINGS, max_iter=iterations)).fit(
        create_df(session, make_skewed_pairs(), MATRIX_SCHEMA)
    )
    assert new_tables() == 3


def test_loss_decreases_monotonically(spark):
    pairs = make_skewed_pairs()
    settings = replace(SMALL_MODEL_SETTINGS, max_iter=3, alpha=0.0)
    reference = DenseModel(pairs, settings)
    losses = []
    for model in CollaborativeModel(settings).iterate(
        create_df(spark, pairs, MATRIX_SCHEMA)
    ):
        assert_same_factors(model, reference.step())
        losses.append(reference.loss(*map(vectors, model.factors)))
    assert len(losses) == 3 and losses == sorted(losses, reverse=True)


def test_loaded_model_recommends_preferred_genre_for_string_user_ids(spark, tmp_path):
    genres = ("jazz", "punk")
    pairs = [
        (f"{genre} fan {user}", f"{genre} {track}", 3)
        for genre in genres
        for user in range(6)
        for track in range(6)
        if user != track
    ]
    matrix_df = create_df(
        spark, pairs, "user_id string, track_string_id string, listens bigint"
    )
    settings = replace(SMALL_MODEL_SETTINGS, rank=2, max_iter=7)
    CollaborativeModel(settings).fit(matrix_df).save(str(tmp_path))

    loaded_model = CollaborativeModel(settings).load(spark, str(tmp_path))
    assert_top_n_lists(
        loaded_model.predict(6), DenseModel(pairs, settings).fit().scores(), 6
    )
    unseen_df = loaded_model.predict(1, heard=matrix_df).select(
        "user_id", "track_string_id"
    )
    assert rows_of(unseen_df) == [
        (f"{genre} fan {user}", f"{genre} {user}")
        for genre in genres
        for user in range(6)
    ]
    assert_same_rows(
        loaded_model.recommend("punk fan 2", 3),
        loaded_model.predict(3).filter("user_id = 'punk fan 2'"),
    )
    assert rows_of(loaded_model.recommend("stranger")) == []


@pytest.mark.parametrize("solver", ["tiled", "mllib"])
def test_zero_or_null_weights_produce_empty_model(spark, solver):
    model = CollaborativeModel(replace(SMALL_MODEL_SETTINGS, solver=solver)).fit(
        create_df(spark, [(1, "a", 0), (2, "a", None)], MATRIX_SCHEMA)
    )
    assert rows_of(model.predict()) == []


def test_loaded_popularity_model_returns_top_n_tracks(spark, awkward_folder, tmp_path):
    context = JobContext(spark, awkward_folder)
    PopularityModel().fit(context.train, context.catalogue).save(str(tmp_path))
    loaded_model, chart = PopularityModel().load(spark, str(tmp_path)), fetch_sql_rows(
        "FROM chart", awkward_folder
    )
    assert rows_of(loaded_model.predict(10)) == chart[:10]
    assert rows_of(loaded_model.predict(1000)) == chart


@pytest.mark.parametrize("chart", ["damped", "time_weighted"])
def test_popularity_model_uses_configured_chart(spark, awkward_folder, chart):
    context = JobContext(
        spark,
        make_settings(
            awkward_folder,
            models={"popularity": {"chart": chart}, "half_life_days": 30},
        ),
    )
    expected_df = JOBS[f"popularity_{chart}"](spark, context.settings)
    assert_same_rows(
        context.popularity_model().fit(context.train, context.catalogue).predict(),
        expected_df,
    )
