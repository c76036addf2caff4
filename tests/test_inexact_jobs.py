"""Test approximate jobs and jobs with no SQL equivalent against exact counts and Python references."""

import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, job, rows_of, fetch_sql_rows

pytestmark = pytest.mark.parametrize("case", ["sample", "cramped", "empty"])


@job("approx_track_listeners")
def test_listener_estimates_are_within_tolerance(result, folder):
    exact = fetch_sql_rows(
        """
        SELECT track_string_id, count(*), count(DISTINCT user_id) FILTER (is_test IS NULL),
            count(DISTINCT user_id) FILTER (is_test), count(DISTINCT user_id)
        FROM (FROM train UNION ALL BY NAME SELECT *, true AS is_test FROM test)
        WHERE track_string_id IS NOT NULL GROUP BY ALL
        """,
        folder,
    )
    estimated = rows_of(result)
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    np.testing.assert_allclose(
        [row[2:] for row in estimated], [row[2:] for row in exact], rtol=0.05
    )


@job("approx_heavy_tracks")
def test_finds_heavy_hitters_and_excludes_infrequent_tracks(result, folder):
    exact = dict(fetch_sql_rows("SELECT track_string_id, listens FROM played", folder))
    estimated = dict(rows_of(result))
    total = sum(exact.values())
    assert {
        track for track, listens in exact.items() if listens > 0.001 * total
    } <= set(estimated)
    for track, estimate in estimated.items():
        assert abs(estimate - exact[track]) <= 0.0005 * total <= exact[track]


@job("approx_activity_quantiles")
def test_quantiles_are_within_rank_error_bound(result, folder):
    group_keys_by_unit = {
        "user": "user_id",
        "track": "track_string_id",
        "user_track": "user_id, track_string_id",
    }
    counts = {
        unit: [
            row[0]
            for row in fetch_sql_rows(
                f"SELECT count(*) FROM attributed GROUP BY {keys}", folder
            )
        ]
        for unit, keys in group_keys_by_unit.items()
    }
    expected = [
        (unit, pct, len(unit_counts))
        for unit, unit_counts in counts.items()
        if unit_counts
        for pct in (25, 50, 75, 90, 99)
    ]
    assert_same_rows(result.drop_columns("listens"), expected)
    for unit, percentile, n_units, listens in rows_of(result):
        ranks = np.flatnonzero(np.array(counts[unit]) == listens) + 1
        assert np.abs(ranks - n_units * percentile / 100).min() <= 0.001 * n_units + 1


@job("track_id_sparse")
def test_sparse_ids_are_distinct(result, folder):
    rows = rows_of(result)
    assert [row[:1] for row in rows] == fetch_sql_rows(
        "SELECT track_string_id FROM dictionary", folder
    )
    assert len({track_id for _, track_id in rows if track_id >= 0}) == len(rows)


@job("resolve_tracks_by_name")
def test_resolves_canonical_ids_by_normalized_name(result, folder):
    def normalize_name(name: str | None) -> str:
        return re.sub(
            r"\s+", " ", unicodedata.normalize("NFKC", name or "").lower()
        ).strip()

    rows = [
        (msid, mbid, list(map(normalize_name, names)))
        for msid, mbid, *names in fetch_sql_rows("FROM tracks", folder)
    ]
    resolved_msids = {msid for msid, mbid, _ in rows if mbid}
    candidates = defaultdict(set)
    for msid, _, name in rows:
        if msid is not None and msid not in resolved_msids:
            candidates[msid] |= {
                mbid
                for _, mbid, candidate_name in rows
                if mbid and candidate_name == name and all(name)
            }
    assert_same_rows(
        result,
        [
            (msid, len(ids), min(ids) if len(ids) == 1 else None)
            for msid, ids in candidates.items()
        ],
    )
