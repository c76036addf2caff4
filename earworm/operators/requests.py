"""Batch serving of recommendation requests, each with its own list length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence, size

from earworm.columns import RANK, SCORES, TRACK, TRACKS, USER, WANTED
from earworm.operators.ranking import explode_ranked_lists
from earworm.operators.skew import skew_join, spread

REQUEST = "request_id"


def resolve_request_lengths(
    requests: DataFrame, default_length: int, max_length: int
) -> DataFrame:
    """Return the distinct requests with a positive list length, as `wanted`, capped at `max_length`."""
    length = least(
        coalesce("n_recommendations", lit(default_length)), lit(max_length)
    ).cast("int")
    return (
        requests.select(REQUEST, USER, length.alias(WANTED))
        .filter(col(WANTED) > 0)
        .distinct()
    )


def serve_from_chart(requests: DataFrame, chart: DataFrame) -> DataFrame:
    """Return the first `wanted` entries of the global chart for each request."""
    request_ranks = spread(requests, REQUEST).select(
        REQUEST, USER, explode(sequence(lit(1), WANTED)).alias(RANK)
    )
    return skew_join(request_ranks, chart.select(RANK, TRACK), RANK)


def serve_from_user_lists(requests: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Return the first `wanted` entries of the user's list for each request. Users without a list get no rows."""
    truncated_arrays = [
        F.slice(name, 1, least(WANTED, size(name))).alias(name)
        for name in (TRACKS, SCORES)
    ]
    return explode_ranked_lists(
        skew_join(requests, user_lists, USER, bulky=True).select(
            REQUEST, USER, *truncated_arrays
        )
    )
