"""Jobs that rank tracks by popularity."""

import logging

from pyspark.sql import DataFrame, SparkSession

from earworm.columns import LISTENS, RANK, TRACK, TRACK_ID
from earworm.operators import popularity
from earworm.operators.catalogue import with_track_ids
from earworm.operators.evaluation import evaluate
from earworm.operators.unheard import get_popular_unheard_tracks
from earworm.plans.run import JobContext, SettingsSource
from earworm.sources.scratch import materialize

log = logging.getLogger(__name__)


def track_play_counts(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Count training listens per track. Unmatched listens are grouped under a null track to preserve the total.

    Returns `track_string_id` and `listens`.
    """
    ctx = JobContext(spark, source)
    return popularity.play_counts(ctx.train, ctx.catalogue, keep_unmatched=True)


def popularity_top_n(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Rank the top tracks by listen count and attach their numeric ids.

    This ranking serves as the popularity model. Returns `rank`, `track_string_id`, `track_id` and `listens`.
    """
    ctx = JobContext(spark, source)
    return with_track_ids(materialize(ctx.chart), ctx.tracks).select(
        RANK, TRACK, TRACK_ID, LISTENS
    )


def popularity_damped(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Rank tracks by damped listens per listener, which favours tracks with repeat listens.

    Returns the chart with `listens`, `listeners` and `score` = listens / (listeners + `damping_factor`).
    """
    ctx = JobContext(spark, source)
    settings = ctx.models.popularity
    stats_df = popularity.compute_audience_stats(ctx.train, ctx.catalogue)
    return popularity.top_tracks_by_damped_score(
        stats_df, settings.n_recommendations, settings.damping_factor
    )


def popularity_time_weighted(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Rank tracks by a weighted blend of all-time and time-decayed listen counts.

    This lets trending tracks outrank formerly popular ones. Returns the chart with `listens`, their
    recency-weighted sum `decayed` and the `score`, in which `decayed` is weighted by `time_weight`.
    """
    ctx = JobContext(spark, source)
    settings = ctx.models.popularity
    counts_df = materialize(
        popularity.decayed_play_counts(
            ctx.train, ctx.catalogue, ctx.models.half_life_days
        )
    )
    return popularity.get_time_weighted_chart(
        counts_df, settings.n_recommendations, settings.time_weight
    )


def popularity_unheard(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Recommend to each training user the most popular tracks they have not listened to.

    This is the baseline for discovery. Returns user, `rank`, track and the track's overall `listens`.
    """
    ctx = JobContext(spark, source)
    return get_popular_unheard_tracks(
        ctx.train, ctx.catalogue, ctx.models.popularity.n_recommendations
    )


def user_top_tracks(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Rank each user's most-played tracks as a baseline for personalised recommenders.

    Returns user, `rank`, track and the user's `listens` for that track.
    """
    ctx = JobContext(spark, source)
    return popularity.get_user_top_tracks(
        ctx.matrix, ctx.models.popularity.n_recommendations
    )


def popularity_predict_requests(
    spark: SparkSession, source: SettingsSource
) -> DataFrame:
    """Train the popularity model once and return the requested number of tracks for each request.

    Returns `request_id`, user, `rank` and track. All users get the same ranking, capped at the trained list length.
    """
    ctx = JobContext(spark, source)
    return (
        ctx.popularity_model()
        .fit(ctx.train, ctx.catalogue)
        .answer(ctx.table("list_requests"))
    )


def popularity_train_evaluate(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Train the popularity model and evaluate its recommendations for all test users at every cut-off.

    Returns one row per `k` with the number of `users`, `mean_ndcg` and `mean_ap`.
    """
    ctx = JobContext(spark, source)
    model = ctx.popularity_model().fit(ctx.train, ctx.catalogue)
    # The track lookup keeps unmatched listens and never fans out, so the count does not require running the join.
    log.info("Scoring against %d test listens after track lookup", ctx.test.count())
    return evaluate(ctx.truth, model.predict(), ctx.evaluation.k_values)
