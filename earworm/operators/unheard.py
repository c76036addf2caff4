"""Recommend the most popular tracks that each user has not heard yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
)

from earworm.columns import LISTENS, RANK, RECORDING, TRACK, USER
from earworm.operators.catalogue import attach_tracks
from earworm.operators.matrix import attributed_listens
from earworm.operators.popularity import popularity_sort_order, play_counts
from earworm.operators.ranking import with_row_index, top_n, top_n_per_group
from earworm.operators.skew import skew_join, spread
from earworm.sources.scratch import materialize

_CHART_POSITION = "place"


def get_popular_unheard_tracks(
    listens: DataFrame, catalogue: DataFrame, n: int, extra_candidates: int = 900
) -> DataFrame:
    """Return the `n` most popular tracks that each user has not played, with their overall `listens`.

    Most users only need the top `n + extra_candidates` tracks, so the chart positions they have heard fit
    in a small set. Users who have heard more than `extra_candidates` of those tracks fall back to the
    full chart, so a list is shorter than `n` only when there are too few unheard tracks.
    """
    counts = play_counts(listens, catalogue)
    top_tracks = materialize(
        top_n(counts, popularity_sort_order(), n + extra_candidates).withColumnRenamed(
            RANK, _CHART_POSITION
        )
    )
    top_recordings = catalogue.join(broadcast(top_tracks), TRACK).select(
        RECORDING, _CHART_POSITION
    )
    user_listens = listens.filter(col(USER).isNotNull()).select(USER, RECORDING)
    heard_positions = materialize(
        attach_tracks(user_listens, materialize(top_recordings), keep_unmatched=True)
        .groupBy(USER)
        .agg(collect_set(_CHART_POSITION).alias("places"))
    )

    has_enough_candidates = size("places") <= extra_candidates
    unheard_positions = F.slice(
        array_except(sequence(lit(1), size("places") + n), "places"), 1, n
    )
    recommendations = (
        spread(heard_positions.filter(has_enough_candidates), USER)
        .select(USER, posexplode(unheard_positions).alias("position", _CHART_POSITION))
        .join(broadcast(top_tracks), _CHART_POSITION)
        .select(USER, (col("position") + 1).alias(RANK), TRACK, LISTENS)
    )
    fallback_users = heard_positions.filter(~has_enough_candidates).select(USER)
    if fallback_users.isEmpty():
        return recommendations
    fallback_history = attributed_listens(
        skew_join(user_listens, fallback_users, USER, "left_semi"), catalogue
    ).distinct()
    return recommendations.unionByName(
        _recommend_from_full_chart(
            materialize(fallback_history), counts, n, n + extra_candidates
        )
    )


def _recommend_from_full_chart(
    heard_tracks: DataFrame, counts: DataFrame, n: int, page_size: int
) -> DataFrame:
    """Return the top `n` unheard tracks from the full chart for each user in `heard_tracks`.

    A user who has heard h tracks only needs the first h + `n` chart positions. These are split into
    pages to distribute users with long histories across many tasks.
    """
    chart = with_row_index(counts, popularity_sort_order(), _CHART_POSITION)
    search_depths = heard_tracks.groupBy(USER).agg((count("*") + n).alias("depth"))
    start = col("start")
    pages = search_depths.select(
        USER, explode(sequence(lit(0), col("depth") - 1, lit(page_size))).alias("start")
    )
    positions = spread(pages, USER, "start").select(
        USER, explode(sequence(start, start + page_size - 1)).alias(_CHART_POSITION)
    )
    unheard_tracks = skew_join(positions, chart, _CHART_POSITION).join(
        heard_tracks, [USER, TRACK], "left_anti"
    )
    return top_n_per_group(unheard_tracks, [USER], [_CHART_POSITION], n).select(
        USER, RANK, TRACK, LISTENS
    )
