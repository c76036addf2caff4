"""Tests for refreshing a saved collaborative model without retraining from scratch."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from earworm.errors import NotTrainedError, SettingsError
from earworm.models.collaborative import CollaborativeModel
from earworm.settings import CollaborativeSettings
from tests.support import create_df, rows_of

SMALL_MODEL_SETTINGS = CollaborativeSettings(rank=4, max_iter=2)
MATRIX_SCHEMA = "user_id bigint, track_string_id string, listens bigint"
INITIAL_PAIRS = [(1, "a", 3), (1, "b", 1), (2, "b", 2)]
NEWER = [*INITIAL_PAIRS, (3, "c", 5)]
NEWEST = [*INITIAL_PAIRS, (3, "c", 5), (4, "a", 1)]
COMBINED_MATRIX_SQL = """
SELECT user_id, track_string_id, count(*)
FROM (FROM interactions UNION ALL FROM interactions_test) JOIN updated_catalogue USING (recording_msid)
WHERE user_id IS NOT NULL GROUP BY ALL
"""


def vectors(rows: list[tuple], side: str, ids: list) -> np.ndarray:
    features = {row[1]: row[-1] for row in rows if row[0] == side}
    return np.array([features[str(entity_id)] for entity_id in ids])


def sum_listens(pairs: list[tuple]) -> Counter:
    listens = Counter()
    for user, track, count in pairs:
        listens.update({("user", str(user)): count, ("track", track): count})
    return listens


def load_user_factors(spark, model_dir: Path) -> list[tuple]:
    return rows_of(
        CollaborativeModel(SMALL_MODEL_SETTINGS)
        .load(spark, str(model_dir))
        .factors.users
    )


def refresh(
    spark,
    model_dir: Path,
    pairs: list[tuple],
    settings: CollaborativeSettings = SMALL_MODEL_SETTINGS,
) -> list[tuple]:
    return rows_of(
        CollaborativeModel(settings).refresh(
            str(model_dir), create_df(spark, pairs, MATRIX_SCHEMA), iterations=1
        )
    )


@pytest.fixture
def saved(spark, tmp_path) -> Path:
    CollaborativeModel(SMALL_MODEL_SETTINGS).fit(
        create_df(spark, INITIAL_PAIRS, MATRIX_SCHEMA)
    ).save(str(tmp_path))
    return tmp_path


def test_refresh_is_skipped_only_when_input_matches_latest_refresh(
    spark, saved, new_tables, monkeypatch
):
    def get_mtimes() -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in saved.rglob("*")}

    rows = refresh(spark, saved, NEWER)
    mtimes = get_mtimes()
    with monkeypatch.context() as patch:
        patch.setattr(CollaborativeModel, "resumed", Mock(side_effect=AssertionError))
        assert refresh(spark, saved, NEWER[::-1]) == rows
    assert get_mtimes() == mtimes

    refresh(spark, saved, NEWEST)
    assert len(load_user_factors(spark, saved)) == 4
    refresh(spark, saved, NEWER)
    assert len(load_user_factors(spark, saved)) == 3
    assert new_tables() == 0


def test_previous_model_is_served_until_refresh_completes(spark, saved):
    initial_factors = load_user_factors(spark, saved)
    rows = refresh(spark, saved, NEWER)
    (success_marker,) = saved.rglob("_refreshes/*/_SUCCESS")
    success_marker.unlink()
    assert load_user_factors(spark, saved) == initial_factors

    assert refresh(spark, saved, NEWER) == rows
    new_user_recs_df = (
        CollaborativeModel(SMALL_MODEL_SETTINGS)
        .load(spark, str(saved))
        .recommend(3, n=1)
    )
    assert rows_of(new_user_recs_df.select("track_string_id")) == [("c",)]


def test_retraining_supersedes_previous_refreshes(spark, saved):
    initial_factors = load_user_factors(spark, saved)
    refresh(spark, saved, NEWER)
    CollaborativeModel(SMALL_MODEL_SETTINGS).fit(
        create_df(spark, INITIAL_PAIRS, MATRIX_SCHEMA)
    ).save(str(saved))
    assert load_user_factors(spark, saved) == initial_factors


def test_refresh_requires_saved_model_with_same_rank(spark, saved):
    with pytest.raises(NotTrainedError):
        refresh(spark, saved / "elsewhere", NEWER)
    with pytest.raises(SettingsError, match="rank"):
        refresh(spark, saved, NEWER, replace(SMALL_MODEL_SETTINGS, rank=5))
