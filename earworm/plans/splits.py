"""Jobs that split listens into training and test sets and group users into cohorts."""

from pyspark.sql import DataFrame, SparkSession

from earworm.columns import USER
from earworm.operators import cohorts, splits
from earworm.plans.run import JobContext, SettingsSource


def split_holdout(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Hold out a reproducible random fraction of user-recording pairs as the test set.

    Returns every listen with its `side`. Repeat listens stay in the same split to prevent leakage.
    """
    ctx = JobContext(spark, source)
    return splits.holdout(ctx.train, ctx.training.test_size, ctx.training.random_state)


def split_kfold(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Assign user-recording pairs to reproducible random folds.

    Returns every listen with its `fold`, which depends only on the seed, the user and the recording.
    """
    ctx = JobContext(spark, source)
    return splits.folds(ctx.train, ctx.training.n_folds, ctx.training.random_state)


def split_by_time(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Hold out each user's latest listens as the test set to prevent per-user temporal leakage.

    Returns every listen with its `side`. The test count is rounded down, so short histories stay entirely in training.
    """
    ctx = JobContext(spark, source)
    return splits.holdout_latest(ctx.train, ctx.training.test_size)


def distinct_users(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """List the distinct users with at least one training listen.

    Returns `user_id` for every non-cold-start user, whether or not their tracks are in the catalogue.
    """
    return cohorts.distinct_users(JobContext(spark, source).train)


def cold_start_users(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Find the test users with no training listens.

    Returns `user_id`. Personalised models cannot serve these users, so they are evaluated separately.
    """
    ctx = JobContext(spark, source)
    return cohorts.find_cold_start_users(ctx.train, ctx.test).select(USER)


def cold_start_interactions(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Filter the test listens to users with no training listens.

    Returns the rows unchanged, as a test set for evaluating a cold-start fallback.
    """
    ctx = JobContext(spark, source)
    return cohorts.filter_to_cold_start_users(ctx.test, ctx.train)


def cold_start_min_history(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Find the test users with too few training listens for personalisation.

    Returns `user_id` and `train_listens`, which is below `evaluation.cold_start.min_interactions`.
    """
    ctx = JobContext(spark, source)
    return cohorts.find_cold_start_users(
        ctx.train, ctx.test, ctx.evaluation.cold_start.min_interactions
    )


def cohort_sizes(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Count the users and listens in the training, test, returning, cold-start and lapsed cohorts.

    This shows how much of the user base a model can cover. Returns `users`, `train_listens` and
    `test_listens` for each `cohort`, with zeros for empty cohorts.
    """
    ctx = JobContext(spark, source)
    return cohorts.cohort_sizes(ctx.train, ctx.test)
