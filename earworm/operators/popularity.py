"""Track popularity scores and the charts derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lead,
    posexplode,
    trunc,
    when,
)

from earworm.columns import (
    DECAYED,
    LISTENERS,
    LISTENS,
    PLAYED_AT,
    RANK,
    RECORDING,
    SCORE,
    TRACK,
    USER,
)
from earworm.functions.recency import latest_listen_date, recency_weight
from earworm.functions.scores import quantize_score, ratio_or_zero
from earworm.operators.catalogue import attach_tracks
from earworm.operators.ranking import top_n, top_n_per_group
from earworm.operators.splits import FOLD

MONTH = "month_start"


def popularity_sort_order() -> list[Column]:
    return [desc(LISTENS), asc(TRACK)]


def _aggregate_by_track(
    per_recording: DataFrame, catalogue: DataFrame, group_cols: Sequence[str], how: str
) -> DataFrame:
    """Roll up per-recording totals to track level. Pre-aggregating avoids hot keys in the join."""
    totals = [
        F.sum(name).alias(name)
        for name in per_recording.columns
        if name not in (*group_cols, RECORDING)
    ]
    return (
        per_recording.join(catalogue, RECORDING, how)
        .groupBy(*group_cols, TRACK)
        .agg(*totals)
    )


def play_counts(
    listens: DataFrame,
    catalogue: DataFrame,
    *group_cols: str,
    keep_unmatched: bool = False
) -> DataFrame:
    """Count `listens` by `group_cols` and track. With `keep_unmatched`, unmatched listens count under a null track."""
    per_recording = listens.groupBy(*group_cols, RECORDING).agg(
        count("*").alias(LISTENS)
    )
    return _aggregate_by_track(
        per_recording, catalogue, group_cols, "left" if keep_unmatched else "inner"
    )


def decayed_play_counts(
    listens: DataFrame, catalogue: DataFrame, half_life_days: float
) -> DataFrame:
    """Compute `listens` and `decayed` (the sum of recency weights) for each played track."""
    totals = count("*").alias(LISTENS), F.sum("weight").alias(DECAYED)
    return _aggregate_by_track(
        _with_recency_weight(listens, half_life_days).groupBy(RECORDING).agg(*totals),
        catalogue,
        (),
        "inner",
    )


def _with_recency_weight(listens: DataFrame, half_life_days: float) -> DataFrame:
    return listens.select(
        USER,
        RECORDING,
        recency_weight(latest_listen_date(listens), half_life_days).alias("weight"),
    )


def _audience_aggregates() -> list[Column]:
    return [count("*").alias(LISTENS), count_distinct(USER).alias(LISTENERS)]


def compute_audience_stats(listens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the `listens` and distinct `listeners` of each played track."""
    return (
        attach_tracks(listens.select(USER, RECORDING), catalogue)
        .groupBy(TRACK)
        .agg(*_audience_aggregates())
    )


def track_statistics(
    listens: DataFrame, catalogue: DataFrame, half_life_days: float
) -> DataFrame:
    """Compute `listens`, `listeners` and `decayed` in one pass, for reuse across several chart types."""
    weighted = attach_tracks(_with_recency_weight(listens, half_life_days), catalogue)
    return weighted.groupBy(TRACK).agg(
        *_audience_aggregates(), F.sum("weight").alias(DECAYED)
    )


def with_damped_score(audiences: DataFrame, damping: Column | float) -> DataFrame:
    """Add damped listens per listener as `score`. Higher `damping` reduces the influence of a few heavy listeners."""
    return audiences.withColumn(SCORE, col(LISTENS) / (col(LISTENERS) + damping))


def top_tracks_by_listens(counts: DataFrame, n: int) -> DataFrame:
    """Return the top `n` tracks by `listens`."""
    return top_n(counts, popularity_sort_order(), n)


def top_tracks_by_damped_score(
    audiences: DataFrame, n: int, damping: float
) -> DataFrame:
    """Return the top `n` tracks by the damped ratio of `listens` to `listeners`."""
    return top_n(with_damped_score(audiences, float(damping)), [desc(SCORE), TRACK], n)


def get_time_weighted_chart(counts: DataFrame, n: int, time_weight: float) -> DataFrame:
    """Return the top `n` tracks by a weighted average of `listens` and `decayed`, each normalized by its maximum.

    `counts` is read for the maxima and again for the scores, so it should be materialized.
    """

    def normalize_by_max(col_name: str) -> Column:
        return ratio_or_zero(col(col_name), counts.select(F.max(col_name)).scalar())

    score = (1 - time_weight) * normalize_by_max(
        LISTENS
    ) + time_weight * normalize_by_max(DECAYED)
    return top_n(
        counts.withColumn(SCORE, score), [quantize_score(SCORE).desc(), TRACK], n
    )


def get_user_top_tracks(matrix: DataFrame, n: int) -> DataFrame:
    """Return each user's `n` most-played tracks."""
    return top_n_per_group(matrix, [USER], popularity_sort_order(), n).select(
        USER, RANK, TRACK, LISTENS
    )


def get_out_of_fold_charts(counts: DataFrame, n: int, n_folds: int) -> DataFrame:
    """Build a chart for each `fold` from the `listens` in the other folds, in a single pass over `counts`."""
    out_of_fold_listens = array(
        *(F.sum(when(col(FOLD) != fold, col(LISTENS))) for fold in range(n_folds))
    )
    totals = (
        counts.filter(col(TRACK).isNotNull())
        .groupBy(TRACK)
        .agg(out_of_fold_listens.alias("outside"))
        .select(TRACK, posexplode("outside").alias(FOLD, LISTENS))
    )
    return top_n_per_group(
        totals.filter(col(LISTENS) > 0), [FOLD], popularity_sort_order(), n
    )


def with_month_start(listens: DataFrame) -> DataFrame:
    """Add `month_start`, dropping listens that have no timestamp."""
    dated = listens.filter(col(PLAYED_AT).isNotNull())
    return dated.withColumn(MONTH, trunc(col(PLAYED_AT).cast("date"), "month"))


def get_charts_before_month(
    listens: DataFrame, catalogue: DataFrame, n: int
) -> DataFrame:
    """Build a chart for each `month_start` in `listens` from all listens before that month.

    Running totals never decrease, so a track can appear in a later chart only if it was in the top `n`
    for the last month in which it was played. Only those tracks are carried forward.
    """
    track_window = Window.partitionBy(TRACK).orderBy(MONTH)
    running_totals = play_counts(listens, catalogue, MONTH).select(
        TRACK,
        col(MONTH).alias("since"),
        lead(MONTH).over(track_window).alias("until"),
        F.sum(LISTENS).over(track_window).alias(LISTENS),
    )
    top_tracks = top_n_per_group(running_totals, ["since"], popularity_sort_order(), n)
    valid_months = F.filter(
        "months",
        lambda month: (month > col("since")) & (month <= coalesce("until", month)),
    )
    candidates = top_tracks.withColumn(
        "months", listens.select(collect_set(MONTH)).scalar()
    ).select(explode(valid_months).alias(MONTH), TRACK, LISTENS)
    return top_n_per_group(candidates, [MONTH], popularity_sort_order(), n)
