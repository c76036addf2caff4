"""Streaming jobs. Each processes all available data, stops and returns its output table.

Each job stores its table and checkpoint in its own subdirectory of the output directory. Rerunning
with the same output directory resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from earworm.plans.run import JobContext, SettingsSource
from earworm.sources.scratch import materialize
from earworm.sources.streams import stream_table
from earworm.sources.tables import LISTEN_SCHEMA, UPDATE_SCHEMA
from earworm.streaming.catalogue import StreamingCatalogue
from earworm.streaming.counts import (
    StreamingChart,
    StreamingDailyCharts,
    StreamingInteractionMatrix,
)
from earworm.streaming.ingest import StreamingListens
from earworm.streaming.live_table import StreamingTable
from earworm.streaming.users import StreamingListScores, StreamingUserWarmup


def _process_available_data(
    ctx: JobContext,
    sink: StreamingTable,
    table_name: str = "interactions",
    schema: str = LISTEN_SCHEMA,
) -> DataFrame:
    path = ctx.settings.data.path_of(table_name)
    return sink.catch_up(
        stream_table(ctx.spark, path, schema, ctx.settings.streaming, sink.folder)
    )


def stream_clean_listens(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Ingest listens: quarantine invalid rows, deduplicate, and append the rest to daily partitions.

    Returns the table in `live_listens`: each distinct listen that has a user, a timestamp and a known track,
    with that track and the partition column `played_on`.
    """
    ctx = JobContext(spark, source)
    return _process_available_data(
        ctx,
        StreamingListens(spark, ctx.output("live_listens"), materialize(ctx.catalogue)),
    )


def stream_popularity_top_n(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Update the top-N most popular tracks as listens arrive.

    Returns the chart in `live_chart`: `rank`, track and `listens`.
    """
    ctx = JobContext(spark, source)
    top_n = ctx.models.popularity.n_recommendations
    return _process_available_data(
        ctx,
        StreamingChart(
            spark, ctx.output("live_chart"), materialize(ctx.catalogue), top_n
        ),
    )


def stream_daily_charts(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Maintain a chart for each day, updating past days when late listens arrive.

    Returns the charts in `live_daily_charts`: `played_on`, `rank`, track and that day's `listens`.
    """
    ctx = JobContext(spark, source)
    folder = ctx.output("live_daily_charts")
    top_n = ctx.settings.streaming.chart_length
    return _process_available_data(
        ctx, StreamingDailyCharts(spark, folder, materialize(ctx.catalogue), top_n)
    )


def stream_interaction_matrix(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Update the interaction matrix as listens arrive, so it is always ready for retraining.

    Returns the table in `live_matrix`: user, track, `listens` and `last_listen`.
    """
    ctx = JobContext(spark, source)
    return _process_available_data(
        ctx,
        StreamingInteractionMatrix(
            spark, ctx.output("live_matrix"), materialize(ctx.catalogue)
        ),
    )


def stream_user_warmup(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Track each user's listen count and record when they leave cold start.

    Serving can then switch them to personalized recommendations. Returns the table in `live_warmup`: user,
    `listens`, `is_cold` and `warm_at`, the time at which their timestamped listens reached the threshold.
    """
    ctx = JobContext(spark, source)
    return _process_available_data(
        ctx,
        StreamingUserWarmup(
            spark, ctx.output("live_warmup"), ctx.evaluation.cold_start.min_interactions
        ),
    )


def stream_list_evaluation(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Update per-user hits and NDCG for the submitted recommendations as test listens arrive.

    This exposes an underperforming model before the test period ends. Returns the table in `live_list_scores`:
    model, user, `n_tracks` played so far, `hits` and `ndcg`.
    """
    ctx = JobContext(spark, source)
    folder = ctx.output("live_list_scores")
    sink = StreamingListScores(
        spark, folder, materialize(ctx.catalogue), ctx.submitted, ctx.evaluation.k
    )
    return _process_available_data(ctx, sink, "interactions_test")


def stream_catalogue_upsert(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Maintain the latest state of each recording from out-of-order catalogue updates.

    Returns the table in `live_catalogue`: each recording's latest update, by timestamp and then by ID, with
    the derived `track_string_id`.
    """
    ctx = JobContext(spark, source)
    return _process_available_data(
        ctx,
        StreamingCatalogue(spark, ctx.output("live_catalogue")),
        "track_updates",
        UPDATE_SCHEMA,
    )
