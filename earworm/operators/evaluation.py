"""Evaluate ranked recommendations against ground-truth listens.

A *chart* is shared by all users and has one row per entry, with `rank` and track. *Personalised lists*
have one row per user, with a `tracks` array. Both are first *matched* against the ground truth, giving
one compact row per user and list. All metrics at all cut-offs are derived from these rows, so the
listens are read once and user histories are never collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_repeat,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
)

from earworm.columns import LISTENS, RANK, RECORDING, TRACK, TRACK_ID, TRACKS, USER
from earworm.functions import metrics
from earworm.functions.scores import TIE_TOLERANCE
from earworm.operators.catalogue import attach_tracks
from earworm.operators.cohorts import TRAIN_LISTENS, with_train_listens
from earworm.operators.expansion import explode_values
from earworm.operators.skew import skew_join
from earworm.operators.turns import run_in_chunks
from earworm.settings import EvaluationSettings
from earworm.sources.scratch import materialize

N_TRACKS = "n_tracks"
TRUTH_LISTENS = "truth_listens"
HAS_LIST = "has_list"
HIT_RANKS = "hit_ranks"
COHORT = "cohort"


def build_ground_truth(test: DataFrame, catalogue: DataFrame, *by: str) -> DataFrame:
    """Count `listens` grouped by the `by` columns, user and track.

    Unmatched listens are kept with a null track, so users with only unmatched listens are still scored.
    """
    listens = test.filter(col(USER).isNotNull()).select(*by, USER, RECORDING)
    with_tracks = attach_tracks(listens, catalogue, keep_unmatched=True)
    return with_tracks.groupBy(*by, USER, TRACK).agg(count("*").alias(LISTENS))


def build_ground_truth_arrays(
    test: DataFrame, catalogue_with_ids: DataFrame
) -> DataFrame:
    """Build a sorted array per user with one `track_id` per listen, as MLlib's evaluators expect.

    Repeat listens are shuffled as counts and only expanded in the final output row.
    """
    listens = test.filter(col(USER).isNotNull()).select(USER, RECORDING)
    track_counts = sort_array(
        collect_list(when(col(TRACK_ID).isNotNull(), struct(TRACK_ID, "count")))
    )
    track_ids = flatten(
        transform(
            "runs", lambda run: array_repeat(run[TRACK_ID], run["count"].cast("int"))
        )
    )
    return (
        attach_tracks(listens, catalogue_with_ids, keep_unmatched=True)
        .groupBy(USER, TRACK_ID)
        .count()
        .groupBy(USER)
        .agg(track_counts.alias("runs"))
        .select(
            USER,
            track_ids.alias("ground_truth"),
            size("runs").cast("bigint").alias(N_TRACKS),
        )
    )


def match_recommendations(
    ground_truth: DataFrame,
    recommendations: DataFrame,
    k: int,
    by: Sequence[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Match lists of distinct tracks against `ground_truth`, returning one row per ground-truth user and `by` group.

    `n_tracks` and `truth_listens` count the user's ground-truth tracks and listens, and `hit_ranks` holds the
    ranks of hits up to `k`. For personalised lists, `has_list` flags users with recommendations. Pass the
    source listens as `profile` to avoid recomputing the ground truth when detecting skewed user keys.
    """
    aggregates = [
        count(TRACK).alias(N_TRACKS),
        F.sum(when(col(TRACK).isNotNull(), col(LISTENS)).otherwise(0)).alias(
            TRUTH_LISTENS
        ),
        sort_array(collect_list(when(col(RANK).between(1, k), col(RANK)))).alias(
            HIT_RANKS
        ),
    ]
    if USER not in recommendations.columns:
        return (
            _with_chart_rank(ground_truth, recommendations, k, by)
            .groupBy(USER, *by)
            .agg(*aggregates)
        )
    joined = skew_join(
        ground_truth,
        recommendations.select(*by, USER, TRACKS),
        [*by, USER],
        "left",
        profile,
        bulky=True,
    )
    rank = array_position(TRACKS, col(TRACK)).cast("int")
    ranked = joined.withColumns(
        {RANK: rank, HAS_LIST: coalesce(array_size(TRACKS) > 0, lit(False))}
    )
    return ranked.groupBy(USER, *by).agg(*aggregates, F.max(HAS_LIST).alias(HAS_LIST))


def match_recommendations_in_passes(
    ground_truth: DataFrame, recommendations: DataFrame, k: int
) -> DataFrame:
    """Run `match_recommendations` on materialized ground truth and personalised lists, shuffling one chunk at a time."""
    return run_in_chunks(
        lambda *chunks: match_recommendations(*chunks, k),
        USER,
        recommendations.count() * k,
        ground_truth,
        recommendations,
    )


def _with_chart_rank(
    ground_truth: DataFrame, charts: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Add each ground-truth track's chart rank, up to `k`.

    A single chart has at most `k` rows and is broadcast. With `by`, the number of charts may depend
    on the data, so `skew_join` checks their size.
    """
    top_k = charts.filter(col(RANK) <= k).select(*by, TRACK, RANK)
    if by:
        return skew_join(ground_truth, materialize(top_k), [*by, TRACK], "left")
    return ground_truth.join(broadcast(top_k), TRACK, "left")


def hits() -> Column:
    """Count the hits in a matched row."""
    return size(HIT_RANKS).cast("bigint").alias("hits")


def _metric_aggregates(max_k: int) -> list[Column]:
    """Aggregates over matched rows with a cut-off `k` of at most `longest`. A track is relevant once."""
    hit_ranks = metrics.hits_at_k(col(HIT_RANKS), col("k"))
    n_relevant = least(N_TRACKS, "k")
    return [
        avg(metrics.ndcg(hit_ranks, n_relevant, max_k)).alias("mean_ndcg"),
        avg(metrics.average_precision(hit_ranks, n_relevant)).alias("mean_ap"),
    ]


def mean_metrics(matched: DataFrame, k_values: Sequence[int], *by: str) -> DataFrame:
    """Compute `users`, `mean_ndcg` and `mean_ap` per `by` group and `k`, plus `users_with_list` for personalised lists."""
    coverage_aggregates = (
        [count_if(HAS_LIST).alias("users_with_list")]
        if HAS_LIST in matched.columns
        else []
    )
    exploded = explode_values(matched, "k", k_values, "int")
    return exploded.groupBy(*by, "k").agg(
        count("*").alias("users"),
        *coverage_aggregates,
        *_metric_aggregates(max(k_values))
    )


def evaluate(
    ground_truth: DataFrame,
    recommendations: DataFrame,
    k_values: Sequence[int],
    by: Sequence[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute mean NDCG and MAP for a chart or personalised lists at every cut-off."""
    return mean_metrics(
        match_recommendations(
            ground_truth, recommendations, max(k_values), by, profile
        ),
        k_values,
        *by
    )


def cohort_metrics(
    matched: DataFrame, train: DataFrame, settings: EvaluationSettings, *by: str
) -> DataFrame:
    """Compute mean metrics per `cohort`: all users at every cut-off and, if enabled, cold-start users at `settings.k`."""

    def build_group_key(cohort: str, k: int) -> Column:
        return struct(lit(cohort).alias(COHORT), lit(k).alias("k"))

    group_keys = array(*(build_group_key("all", k) for k in settings.k_values))
    if settings.cold_start.enabled:
        matched = with_train_listens(matched, train)
        with_cold_start = array_append(
            group_keys, build_group_key("cold_start", settings.k)
        )
        group_keys = when(col(TRAIN_LISTENS) == 0, with_cold_start).otherwise(
            group_keys
        )
    exploded = matched.select("*", inline(group_keys))
    return exploded.groupBy(*by, COHORT, "k").agg(
        count("*").alias("users"), *_metric_aggregates(max(settings.k_values))
    )


def with_fallback(personal_matches: DataFrame, chart_matches: DataFrame) -> DataFrame:
    """Emit each row of `personal_matches` with `fallback` off and on. When on, users with no list get the chart's hits."""
    joined = personal_matches.join(
        chart_matches.select(USER, col(HIT_RANKS).alias("_shared_ranks")), USER
    )
    use_fallback = col("fallback") & ~col(HAS_LIST)
    return (
        explode_values(joined, "fallback", [False, True], "boolean")
        .withColumn(
            HIT_RANKS,
            when(use_fallback, col("_shared_ranks")).otherwise(col(HIT_RANKS)),
        )
        .drop("_shared_ranks", HAS_LIST)
    )


def paired_differences(matched: DataFrame, k: int, label: str) -> DataFrame:
    """Compare per-user NDCG for each pair of labels, returning wins, losses, mean difference and standard error."""
    scores = matched.select(
        USER, label, metrics.ndcg(col(HIT_RANKS), col(N_TRACKS), k).alias("ndcg")
    )
    per_user = scores.groupBy(USER).agg(
        sort_array(collect_list(struct(label, "ndcg"))).alias("scores")
    )
    exploded = per_user.select("scores", posexplode("scores").alias("position", "a"))
    pairs = exploded.select(
        "a", explode(F.slice("scores", col("position") + 2, size("scores"))).alias("b")
    )
    difference = col("a.ndcg") - col("b.ndcg")
    return pairs.groupBy(
        col("a")[label].alias("model_a"), col("b")[label].alias("model_b")
    ).agg(
        count("*").alias("users"),
        count_if(difference > TIE_TOLERANCE).alias("wins"),
        count_if(difference < -TIE_TOLERANCE).alias("losses"),
        avg(difference).alias("mean_diff"),
        (stddev_samp(difference) / sqrt(count("*"))).alias("std_error"),
    )
