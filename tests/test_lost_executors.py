"""Test that job results are unchanged when simulated executor failures remove shuffle outputs mid-run."""

from collections.abc import Iterator

import pytest

from earworm.jobs import JOBS
from tests.support import (
    assert_same_rows,
    losing_shuffle_outputs,
    get_reference_sql,
    run_sql,
)


@pytest.fixture(autouse=True)
def losses(spark) -> Iterator[None]:
    with losing_shuffle_outputs(spark):
        yield


@pytest.mark.parametrize(
    "name", ["apply_track_mapping", "split_by_time", "min_interactions_core"]
)
def test_ids_salts_and_counts_are_unaffected_by_executor_loss(
    cramped, awkward_folder, name
):
    assert_same_rows(
        JOBS[name](cramped, awkward_folder),
        run_sql(get_reference_sql(name), awkward_folder),
    )
