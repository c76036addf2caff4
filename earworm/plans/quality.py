"""Data quality jobs that validate and clean the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from earworm.columns import TRACK
from earworm.operators import cohorts, submissions, validation
from earworm.operators.catalogue import attach_tracks, distinct_track_keys
from earworm.operators.validation import REASON
from earworm.plans.run import JobContext, SettingsSource
from earworm.sources import tables


def validation_report(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Count the listen and catalogue rows that fail each validation rule.

    Run this before training: a spike in unmatched listens usually means a stale catalogue. Returns
    `table_name`, `rule_name`, `failing_rows` and `total_rows` for every rule, including rules with no
    failures. An input row may fail several rules.
    """
    ctx = JobContext(spark, source)
    return validation.validation_report(
        {"interactions": ctx.train, "interactions_test": ctx.test}, ctx.tracks
    )


def clean_interactions(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Save valid training listens and quarantine invalid ones, tagged with the first rule they fail.

    A listen is valid if it has a user id and its recording is in the catalogue. Writes the partitions
    `checked_interactions/status=clean` and `status=quarantine`, and returns the clean rows.
    """
    ctx = JobContext(spark, source)
    listens_df = attach_tracks(ctx.train, ctx.catalogue, keep_unmatched=True)
    validated_df = listens_df.withColumn(REASON, validation.rejection_reason()).drop(
        TRACK
    )
    status = when(col(REASON).isNull(), "clean").otherwise("quarantine")
    # Write both outputs as partitions of one table so they take a single pass and are overwritten together.
    saved_df = tables.save(
        validated_df.withColumn("status", status),
        ctx.output("checked_interactions"),
        partition_by="status",
    )
    return saved_df.filter(col("status") == "clean").select(*ctx.train.columns)


def unmatched_recordings(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """List played recordings that are missing from the catalogue, with their listen counts.

    This tells the catalogue team what to backfill. Returns `train_listens`, `test_listens` and distinct
    `listeners` across both periods for each `recording_msid`.
    """
    ctx = JobContext(spark, source)
    return validation.find_unmatched_recordings(ctx.train, ctx.test, ctx.tracks)


def validate_submitted_lists(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Count duplicate, null and unknown tracks and invalid ratings in each submitted list.

    This helps submitters diagnose low scores. Returns one row per model and user with counts of `entries`,
    `null_tracks`, `repeats`, `unknown_tracks` and `bad_ratings`, plus a `refused` flag for lists that
    contain duplicates.
    """
    ctx = JobContext(spark, source)
    return submissions.count_list_errors(ctx.submitted, distinct_track_keys(ctx.tracks))


def train_test_overlap(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Measure train/test overlap for listens, users, tracks and user-track pairs.

    Returns one row per `unit` (listen, user, track, user_track) with the count of distinct, fully non-null keys
    `in_test` and how many are `also_in_train`. Leaked listens inflate every metric, while unseen users
    and tracks limit the achievable scores.
    """
    ctx = JobContext(spark, source)
    return cohorts.compute_split_overlap(ctx.train, ctx.test, ctx.catalogue)
