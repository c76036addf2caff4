"""Tests of jobs against hand-computed results on a small dataset, and of statistical bounds on random splits."""

import logging
import math
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from earworm.jobs import JOBS
from earworm.sources.tables import LISTEN_SCHEMA
from tests.support import create_arrow_table, assert_same_rows, rows_of

LATEST = datetime(2023, 10, 31, 1)
HALF_LIFE_AGO = datetime(2023, 8, 2, 23)
LIST_SCHEMA = "user_id bigint, model_name string, recommendations array<struct<track_string_id: string, rating: float>>"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a callable that runs a job on the example dataset.

    Track A (recordings a1 and a2) has four listens, b has three and c has two, so the popularity ranking is A, b, c.
    """
    tracks = [
        ("a1", "A"),
        ("a1", "Z"),
        ("a2", "A"),
        ("b", None),
        ("c", None),
        ("c", None),
        (None, None),
    ]
    train = [
        (100, "a1", HALF_LIFE_AGO),
        (99, "a2", HALF_LIFE_AGO),
        (7, "a1", None),
        (None, "a1", None),
    ]
    train += [
        *[(7, "b", LATEST)] * 3,
        (100, "c", LATEST),
        (99, "c", HALF_LIFE_AGO),
        (7, "B", None),
        (None, None, None),
    ]
    test = [
        (1, "a2", None),
        (1, "c", None),
        (2, "b", None),
        (2, "b", None),
        (2, "b", None),
        (3, "unknown", None),
    ]
    submitted_lists = [
        (1, "m", [("c", 3.0), ("b", 2.0), ("A", 1.0)]),
        (2, "m", [(None, 2.0), ("b", 1.0)]),
    ]
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows, schema in [
        ("tracks", tracks, "recording_msid string, recording_mbid string"),
        ("interactions", train, LISTEN_SCHEMA),
        ("interactions_test", test, LISTEN_SCHEMA),
        ("submitted_lists", submitted_lists, LIST_SCHEMA),
    ]:
        pq.write_table(
            create_arrow_table(rows, schema), data_dir / f"{table_name}.parquet"
        )
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_user_ndcg_includes_repeat_listens_in_ideal_ranking(run):
    rank2_discount = 1 / math.log2(3)
    expected = [
        (1, 2, 2, (1 + 1 / 2) / (1 + rank2_discount)),
        (2, 3, 1, rank2_discount / (1 + rank2_discount + 1 / 2)),
        (3, 0, 0, 0.0),
    ]
    assert_same_rows(run("user_ndcg"), expected)


def test_user_average_precision_is_normalized_by_total_listens(run):
    expected = [
        ("m", 1, 2, 2, (1 / 1 + 2 / 3) / 2),
        ("m", 2, 3, 1, 1 / 2 / 3),
        ("m", 3, 0, 0, 0.0),
    ]
    assert_same_rows(run("user_average_precision"), expected)


def test_damped_popularity_favours_track_replayed_by_single_listener(run):
    expected = [
        (1, "b", 3, 1, 3 / 1.5),
        (2, "A", 4, 3, 4 / 3.5),
        (3, "c", 2, 2, 2 / 2.5),
    ]
    assert_same_rows(run("popularity_damped"), expected)


def test_time_decay_ranks_recently_played_track_higher(run):
    expected = [
        (1, "b", 3, 3.0, 0.525 + 0.3),
        (2, "A", 4, 1.0, 0.7 + 0.1),
        (3, "c", 2, 1.5, 0.35 + 0.15),
    ]
    assert_same_rows(run("popularity_time_weighted"), expected)


def test_track_id_assignment_includes_keys_dropped_by_conflict_resolution(run):
    assert rows_of(run("popularity_top_n")) == [
        (1, "A", 0, 4),
        (2, "b", 2, 3),
        (3, "c", 3, 2),
    ]


def test_user_frequency_index_breaks_ties_by_lexicographic_id(run):
    assert rows_of(run("user_frequency_index")) == [(7, 2, 1), (99, 2, 2), (100, 2, 0)]


def test_validation_report_counts(run):
    assert rows_of(run("validation_report")) == [
        ("interactions", "null_msid", 1, 11),
        ("interactions", "null_user", 2, 11),
        ("interactions", "unmatched_msid", 1, 11),
        ("interactions_test", "null_msid", 0, 6),
        ("interactions_test", "null_user", 0, 6),
        ("interactions_test", "unmatched_msid", 1, 6),
        ("tracks", "duplicate_msid", 2, 7),
        ("tracks", "null_key", 1, 7),
    ]


def test_logs_test_listen_count(run, caplog):
    with caplog.at_level(logging.INFO, "earworm"):
        run("popularity_train_evaluate")
    assert "6 test listens after track lookup" in caplog.text


@pytest.mark.parametrize(
    "name, parts", [("split_holdout", ["test"]), ("split_kfold", range(5))]
)
def test_random_split_ratios_hold_overall_and_for_most_frequent_user_and_recording(
    spark, sample_folder, name, parts
):
    assignments = set(rows_of(JOBS[name](spark, sample_folder).drop("played_at")))
    assert len(assignments) == len({row[:2] for row in assignments})
    top_keys = [
        Counter(row[col_idx] for row in assignments).most_common(1)[0][0]
        for col_idx in (0, 1)
    ]
    for subset in (
        assignments,
        *(
            {row for row in assignments if row[col_idx] == top_keys[col_idx]}
            for col_idx in (0, 1)
        ),
    ):
        split_sizes = Counter(row[2] for row in subset)
        assert all(
            abs(split_sizes[split] / len(subset) - 0.2) <= 2 / math.sqrt(len(subset))
            for split in parts
        )
