"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
)

from earworm.columns import LISTENS, RECORDING, TRACK, USER
from earworm.operators.catalogue import attach_tracks
from earworm.operators.cohorts import IS_TEST, union_periods

SKETCH = "sketch"

# 2**12 HyperLogLog registers give a standard error of 1.6 percent.
_LOG_REGISTERS = 12
# The frequent-items sketch's count error is at most this factor times the row count divided by the number of counters.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
# Per-task sketches are first merged in this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 512
_QUANTILE_ACCURACY = 10_000


def listener_sketches(listens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each track's exact `listens` and a HyperLogLog sketch of its listeners (at most a few kilobytes)."""
    return (
        attach_tracks(listens.select(USER, RECORDING), catalogue)
        .groupBy(TRACK)
        .agg(
            count("*").alias(LISTENS),
            hll_sketch_agg(USER, _LOG_REGISTERS).alias(SKETCH),
        )
    )


def estimate_distinct_listeners(
    train_sketches: DataFrame, test_sketches: DataFrame
) -> DataFrame:
    """Estimate distinct listeners per track for each period and for both combined, using only the sketches."""

    def estimate(sketch: Column) -> Column:
        return coalesce(hll_sketch_estimate(sketch), lit(0))

    return (
        union_periods(train_sketches, test_sketches, TRACK, LISTENS, SKETCH)
        .groupBy(TRACK)
        .agg(
            F.sum(LISTENS).alias(LISTENS),
            F.max(estimate(when(~col(IS_TEST), col(SKETCH)))).alias("train_listeners"),
            F.max(estimate(when(col(IS_TEST), col(SKETCH)))).alias("test_listeners"),
            estimate(hll_union_agg(SKETCH)).alias("all_listeners"),
        )
    )


def find_heavy_hitters(
    listens: DataFrame, catalogue: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return every track with more than `min_share` of the matched listens, and none with less than half that.

    `est_listens` never underestimates, and overestimates by at most `min_share` / 4 of all listens.
    """
    n_counters = math.ceil(4 * _FREQUENT_ITEMS_ERROR_FACTOR / min_share)
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine({SKETCH}, {n_counters}), {math.ceil(2 / min_share)})"
    )
    return (
        attach_tracks(listens.select(RECORDING), catalogue)
        .withColumn("merger", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate({TRACK}, {n_counters})").alias(SKETCH),
            count("*").alias(LISTENS),
        )
        # Unlike a global aggregate, grouping by a constant returns no row when there is no sketch to merge.
        .groupBy(lit(True))
        .agg(frequent_items.alias("frequent"), F.sum(LISTENS).alias("total"))
        .select(inline("frequent").alias(TRACK, "est_listens"), "total")
        .filter(col("est_listens") >= min_share * col("total"))
        .drop("total")
    )


def estimate_activity_quantiles(
    matrix: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of listens per user, track and user-track pair, with a relative rank error of at most 0.0001."""
    unit = (
        when(grouping(TRACK) == 1, "user")
        .when(grouping(USER) == 1, "track")
        .otherwise("user_track")
    )
    counts = matrix.groupingSets([(USER,), (TRACK,), (USER, TRACK)], USER, TRACK).agg(
        unit.alias("unit"), F.sum(LISTENS).alias(LISTENS)
    )
    quantiles = percentile_approx(
        LISTENS, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        counts.groupBy("unit")
        .agg(
            count("*").alias("n_units"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
        )
        .select("*", explode("values").alias("percentile", LISTENS))
        .select("unit", "percentile", "n_units", LISTENS)
    )
