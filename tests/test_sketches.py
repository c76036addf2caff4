"""Tests that sketches stay within their error bounds when cardinality is too high for them to count exactly."""

import numpy as np
import pytest
from pyspark.sql.functions import length

from earworm.operators import sketches
from tests.support import rows_of


def create_listens_df(spark, start: int, end: int, recording_expr: str):
    """Create one listen per user in `[start, end)`, deriving the recording from a SQL expression over `id`."""
    users_df = spark.range(start, end, numPartitions=6)
    return users_df.selectExpr(
        "id AS user_id", f"string({recording_expr}) AS recording_msid"
    )


def create_catalogue_df(spark, size: int, track_expr: str = "id"):
    return spark.range(size).selectExpr(
        "string(id) AS recording_msid", f"string({track_expr}) AS track_string_id"
    )


def test_compact_sketches_estimate_union_of_overlapping_listeners(spark):
    train_df, test_df = (
        sketches.listener_sketches(
            create_listens_df(spark, start, end, "0"), create_catalogue_df(spark, 1)
        )
        for start, end in ((0, 300_000), (200_000, 350_000))
    )
    ((_, listens, *listener_counts),) = rows_of(
        sketches.estimate_distinct_listeners(train_df, test_df)
    )
    assert listens == 450_000
    assert listener_counts == pytest.approx([300_000, 150_000, 350_000], rel=0.05)
    assert train_df.select(length(sketches.SKETCH)).first()[0] < 5_000


def test_finds_heavy_hitters_spread_across_many_long_tail_recordings(spark):
    total = 400_000
    track_expr = "CASE WHEN id % 10 = 0 THEN -1 WHEN id % 900 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3 ELSE id END"
    result_df = sketches.find_heavy_hitters(
        create_listens_df(spark, 0, total, "id"),
        create_catalogue_df(spark, total, track_expr),
    )
    assert dict(rows_of(result_df)) == pytest.approx(
        {"-1": total / 10, "-2": total / 900}, abs=0.00025 * total
    )


def test_quantiles_of_high_cardinality_counts_are_within_tolerance(spark):
    total = 200_000
    matrix_df = spark.range(total).selectExpr(
        "id AS user_id", "'hit' AS track_string_id", "id + 1 AS listens"
    )
    user_quantiles = rows_of(
        sketches.estimate_activity_quantiles(matrix_df)
        .filter("unit = 'user'")
        .select("percentile", "listens")
    )
    percentiles, listens = np.transpose(user_quantiles)
    np.testing.assert_allclose(listens, percentiles * total / 100, atol=0.001 * total)
