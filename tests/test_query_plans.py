"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from earworm.jobs import JOBS
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_folder):
    return lambda job_name: get_physical_plan(JOBS[job_name](spark, sample_folder))


def test_play_counts_prune_columns_and_aggregate_before_join(plan_of):
    plan = plan_of("track_play_counts")
    assert "ReadSchema: struct<recording_msid:string>" in plan
    assert "artist_name" not in plan
    assert plan.index("Join") < plan.index("partial_count")


def test_null_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(recording_msid)]" in plan_of(
        "interaction_matrix"
    )


def test_popularity_top_n_avoids_global_sort(plan_of):
    plan = plan_of("popularity_damped")
    assert "TakeOrderedAndProject(limit=100" in plan and "rangepartitioning" not in plan


def test_user_top_tracks_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit.*Partial",
        plan_of("user_top_tracks"),
    )


def test_random_split_avoids_shuffle(plan_of):
    assert "Exchange" not in plan_of("split_holdout")


def test_average_precision_prunes_rating_column(plan_of):
    assert "rating" not in plan_of("user_average_precision")
