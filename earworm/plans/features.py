"""Jobs that compute exact and sketch-based features for users, tracks and listens."""

from pyspark.sql import DataFrame, SparkSession

from earworm.operators import features, sketches
from earworm.plans.run import JobContext, SettingsSource
from earworm.sources import tables


def user_features(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Compute each user's listen count, distinct track count and first and last listen timestamps.

    Returns `listens`, `n_tracks`, `first_listen` and `last_listen` per user, from listens of known tracks.
    """
    ctx = JobContext(spark, source)
    return features.user_features(ctx.train, ctx.catalogue)


def track_features(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Count the recordings, listens and listeners of every track, including unplayed tracks.

    Returns `recordings`, `listens` and `listeners` per track. Anonymous listens count in `listens` but not `listeners`.
    """
    ctx = JobContext(spark, source)
    return features.track_features(ctx.train, ctx.catalogue)


def user_track_features(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Compute frequency and recency features for each user-track pair.

    Returns `listens`, their recency-weighted sum (`decayed`), their share of the user's total listens
    (`user_share`) and `last_listen` per pair.
    """
    ctx = JobContext(spark, source)
    return features.pair_features(ctx.train, ctx.catalogue, ctx.models.half_life_days)


def listen_history_features(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Compute point-in-time counts for each listen, to avoid leaking future data into ranker training.

    Returns every listen that has a timestamp, user and known track, with `user_before`, `track_before` and
    `pair_before`. Counts include only listens with a strictly earlier timestamp.
    """
    ctx = JobContext(spark, source)
    return features.history_features(ctx.train, ctx.catalogue)


def approx_track_listeners(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Save a listener sketch per track and period, and estimate distinct listeners per period and overall.

    Distinct counts are not additive across periods, but the sketches in `listener_sketches` can be merged.
    Returns exact `listens` and estimated `train_listeners`, `test_listeners` and `all_listeners`
    per track.
    """
    ctx = JobContext(spark, source)
    train_sketches = tables.save(
        sketches.listener_sketches(ctx.train, ctx.catalogue),
        ctx.output("listener_sketches/train"),
    )
    test_sketches = tables.save(
        sketches.listener_sketches(ctx.test, ctx.catalogue),
        ctx.output("listener_sketches/test"),
    )
    return sketches.estimate_distinct_listeners(train_sketches, test_sketches)


def approx_heavy_tracks(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Find heavy hitters (tracks with over 0.1% of all listens) using a fixed number of counters.

    Returns `track_string_id` and `est_listens`. Tracks just below the threshold may be included.
    """
    ctx = JobContext(spark, source)
    return sketches.find_heavy_hitters(ctx.train, ctx.catalogue)


def approx_activity_quantiles(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Estimate percentiles of listens per user, track and user-track pair, to help tune thresholds and weights.

    Returns exact `n_units` and approximate `listens` per `unit` and `percentile`.
    """
    return sketches.estimate_activity_quantiles(JobContext(spark, source).matrix)
