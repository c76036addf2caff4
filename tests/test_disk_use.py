"""Test that large fits keep only one iteration's shuffle files and tables on disk without changing results."""

import threading
from contextlib import ExitStack
from dataclasses import replace
from unittest.mock import patch

import pytest
from earworm.models import mllib
from earworm.models.collaborative import CollaborativeModel
from earworm.operators.factors import Factorisation
from earworm.sources import scratch
from tests.brute_force import DenseModel
from tests.support import create_df
from tests.test_models import (
    MATRIX_SCHEMA,
    SMALL_MODEL_SETTINGS,
    assert_same_factors,
    make_skewed_pairs,
)

TINY_MODEL_CONFIG = {"collaborative_filtering": {"rank": 2, "max_iter": 1}}


@pytest.fixture
def short_of_disk(spark):
    """Return a session with a one-byte shuffle budget, so every fit is treated as large."""
    session = spark.newSession()
    session.conf.set("spark.earworm.fitShuffleBytes", 1)
    return session


@pytest.fixture
def fits(new_tables):
    """Record the thread ID and intermediate table count at the start of each fit."""
    fit_calls = []
    original_fit = CollaborativeModel.fit

    def record_fit(*args):
        fit_calls.append((threading.get_ident(), new_tables()))
        return original_fit(*args)

    with patch.object(CollaborativeModel, "fit", record_fit):
        yield fit_calls


def count_half_iterations(chain_spy) -> list[int]:
    return [len(call.args[3:]) for call in chain_spy.call_args_list]


def test_large_fit_runs_at_most_one_iteration_per_query(short_of_disk, new_tables):
    pairs = make_skewed_pairs()
    settings = replace(SMALL_MODEL_SETTINGS, max_iter=3)
    with patch.object(
        Factorisation, "_chain", autospec=True, side_effect=Factorisation._chain
    ) as chain_spy:
        model = CollaborativeModel(settings).fit(
            create_df(short_of_disk, pairs, MATRIX_SCHEMA)
        )
    assert count_half_iterations(chain_spy) == [2, 2, 1, 1]
    assert new_tables() == 3
    assert_same_factors(model, DenseModel(pairs, settings).fit())


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_write_ends(spark):
    session = spark.newSession()
    with ExitStack() as first_write:
        first_write.enter_context(scratch._dropping_shuffles(session))
        with scratch._dropping_shuffles(session):
            first_write.close()
            assert session.conf.get(scratch._SHUFFLE_CLEANUP, None) == "true"
    assert session.conf.get(scratch._SHUFFLE_CLEANUP, None) is None


def test_large_mllib_fit_checkpoints_every_iteration_and_collects_garbage(
    short_of_disk,
):
    fit_patch = patch.object(
        mllib.ALS, "fit", autospec=True, side_effect=InterruptedError
    )
    gc_patch = patch.object(
        mllib, "_collecting_garbage", wraps=mllib._collecting_garbage
    )
    with fit_patch as fit_mock, gc_patch as gc_spy, pytest.raises(InterruptedError):
        CollaborativeModel(replace(SMALL_MODEL_SETTINGS, solver="mllib")).fit(
            create_df(short_of_disk, make_skewed_pairs(), MATRIX_SCHEMA)
        )
    assert fit_mock.call_args.args[0].getCheckpointInterval() == 1 and gc_spy.called
