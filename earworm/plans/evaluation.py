"""Jobs that evaluate ranked lists against the test listens."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earworm.columns import MODEL, RANK, TRACK, USER
from earworm.functions import metrics
from earworm.operators import cohorts, evaluation, popularity, submissions
from earworm.operators.catalogue import build_catalogue_with_ids, distinct_track_keys
from earworm.operators.evaluation import HIT_RANKS, TRUTH_LISTENS
from earworm.operators.expansion import explode_values, explode_distinct_values
from earworm.operators.ranking import collect_ranked_lists
from earworm.operators.reports import stack
from earworm.plans.run import JobContext, SettingsSource
from earworm.sources import tables
from earworm.sources.scratch import materialize

log = logging.getLogger(__name__)

_MEANS = ("users", "mean_ndcg", "mean_ap")


def _match_submitted(ctx: JobContext, ground_truth: DataFrame, k: int) -> DataFrame:
    """Match submissions to `ground_truth`, returning a row per user and model even if no list was submitted."""
    truth_per_model = explode_distinct_values(ground_truth, ctx.submitted, MODEL)
    return evaluation.match_recommendations(
        truth_per_model,
        submissions.filter_valid_submissions(ctx.submitted),
        k,
        [MODEL],
        profile=ctx.test,
    )


def ground_truth_lists(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Export each test user's listens as a sorted array of track ids, for evaluators that need arrays.

    Returns user, `ground_truth` with one id per listen, and `n_tracks`. The other evaluation jobs do not use it.
    """
    ctx = JobContext(spark, source)
    return evaluation.build_ground_truth_arrays(
        ctx.test, build_catalogue_with_ids(ctx.tracks)
    )


def user_ndcg(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Compute each test user's NDCG for the popularity baseline, counting repeat listens in the ideal ranking length.

    Returns user, `truth_listens`, `hits` and `ndcg`, to identify users for whom the baseline performs poorly.
    """
    ctx = JobContext(spark, source)
    k = ctx.evaluation.k
    ndcg = metrics.ndcg(col(HIT_RANKS), col(TRUTH_LISTENS), k)
    return evaluation.match_recommendations(ctx.truth, ctx.chart, k).select(
        USER, TRUTH_LISTENS, evaluation.hits(), ndcg.alias("ndcg")
    )


def user_average_precision(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Compute average precision per test user and submitted model, normalized by the user's total listens.

    Returns model, user, `truth_listens`, `hits` and `ap`. Unlike in `mean_ap`, the denominator is not capped at k.
    """
    ctx = JobContext(spark, source)
    ap = metrics.average_precision(col(HIT_RANKS), col(TRUTH_LISTENS))
    matched = _match_submitted(ctx, ctx.truth, ctx.evaluation.k)
    return matched.select(MODEL, USER, TRUTH_LISTENS, evaluation.hits(), ap.alias("ap"))


def evaluate_submitted_lists(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Evaluate each submitted model at every cutoff, rejecting lists with duplicate tracks.

    Returns `users`, `users_with_list`, `mean_ndcg` and `mean_ap` per model and `k`. All models are
    averaged over the same users, so skipping difficult users gives no advantage. Rejections are written to
    `refused_lists.parquet`.
    """
    ctx = JobContext(spark, source)
    path = ctx.output("refused_lists.parquet")
    if n_rejected := tables.save(submissions.refused(ctx.submitted), path).count():
        log.warning(
            "Refused %d lists that name a track twice; they are listed in %s",
            n_rejected,
            path,
        )
    k_values = ctx.evaluation.k_values
    return evaluation.mean_metrics(
        _match_submitted(ctx, ctx.truth, max(k_values)), k_values, MODEL
    )


def evaluate_cold_start(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Evaluate each submitted model on cold-start users, with and without a popularity fallback for missing lists.

    Returns `users`, `mean_ndcg` and `mean_ap` per model and `fallback`; the difference measures the
    lift from the fallback.
    """
    ctx = JobContext(spark, source)
    k = ctx.evaluation.k
    ground_truth = evaluation.build_ground_truth(
        materialize(cohorts.filter_to_cold_start_users(ctx.test, ctx.train)),
        ctx.catalogue,
    )
    matched = evaluation.with_fallback(
        _match_submitted(ctx, ground_truth, k),
        evaluation.match_recommendations(ground_truth, ctx.chart, k),
    )
    return evaluation.mean_metrics(matched, [k], MODEL, "fallback").select(
        MODEL, "fallback", *_MEANS
    )


def evaluate_by_history_size(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Evaluate each submitted model by users' training history size: none, sparse, regular or heavy.

    An overall mean hides differences between cohorts. Returns `users`, `mean_ndcg` and `mean_ap` per
    model and `band`.
    """
    ctx = JobContext(spark, source)
    k = ctx.evaluation.k
    bucket = cohorts.activity_bucket(ctx.evaluation.cold_start.min_interactions)
    matched = cohorts.with_train_listens(
        _match_submitted(ctx, ctx.truth, k), ctx.train
    ).withColumn("band", bucket)
    return evaluation.mean_metrics(matched, [k], MODEL, "band").select(
        MODEL, "band", *_MEANS
    )


def evaluate_replay_baseline(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Evaluate the baseline that recommends each user's most-played tracks.

    Repeat listens are common, so this is a strong baseline. Returns `users`, `users_with_list`,
    `mean_ndcg` and `mean_ap` per `k`.
    """
    ctx = JobContext(spark, source)
    lists = collect_ranked_lists(
        popularity.get_user_top_tracks(
            ctx.matrix, ctx.models.popularity.n_recommendations
        ),
        USER,
    )
    return evaluation.evaluate(
        ctx.truth, lists, ctx.evaluation.k_values, profile=ctx.test
    )


def compare_popularity_variants(
    spark: SparkSession, source: SettingsSource
) -> DataFrame:
    """Compare the plain, damped and time-weighted popularity baselines.

    Returns `users`, `mean_ndcg` and `mean_ap` per `variant` and `k`.
    """
    ctx = JobContext(spark, source)
    settings = ctx.models.popularity
    statistics = materialize(
        popularity.track_statistics(ctx.train, ctx.catalogue, ctx.models.half_life_days)
    )
    charts = {
        "plain": popularity.top_tracks_by_listens(
            statistics, settings.n_recommendations
        ),
        "damped": popularity.top_tracks_by_damped_score(
            statistics, settings.n_recommendations, settings.damping_factor
        ),
        "time_weighted": popularity.get_time_weighted_chart(
            statistics, settings.n_recommendations, settings.time_weight
        ),
    }
    lists = stack(
        {name: chart.select(RANK, TRACK) for name, chart in charts.items()}, "variant"
    )
    ground_truth = explode_values(ctx.truth, "variant", list(charts), "string")
    return evaluation.evaluate(
        ground_truth, lists, ctx.evaluation.k_values, by=["variant"]
    )


def compare_models_paired(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Compare per-user NDCG for each pair of submitted models, to distinguish real differences from noise.

    Returns `users`, `wins`, `losses`, `mean_diff` and its `std_error` for `model_a` versus `model_b`.
    """
    ctx = JobContext(spark, source)
    k = ctx.evaluation.k
    return evaluation.paired_differences(_match_submitted(ctx, ctx.truth, k), k, MODEL)


def list_coverage_report(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Report catalogue coverage and popularity bias for each submitted model.

    Accuracy alone rewards recommending only popular tracks. Returns, per model and `k`, the number of
    `entries`, the distinct catalogue tracks among them (`n_tracks`), the catalogue `coverage` and the
    `popular_share` of the entries.
    """
    ctx = JobContext(spark, source)
    return submissions.coverage(
        ctx.submitted,
        distinct_track_keys(ctx.tracks),
        ctx.chart,
        ctx.evaluation.k_values,
    )
