"""Feature tables for users, tracks, user-track pairs and individual listens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from earworm.columns import DECAYED, LISTENERS, LISTENS, PLAYED_AT, TRACK, USER
from earworm.operators.matrix import attributed_listens, build_decayed_matrix
from earworm.operators.popularity import compute_audience_stats
from earworm.operators.running import rows_before
from earworm.operators.skew import skew_join
from earworm.sources.scratch import materialize


def user_features(listens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute listen count, distinct track count and first and last listen time for each user with a catalogued listen."""
    return (
        attributed_listens(listens, catalogue, PLAYED_AT)
        .groupBy(USER)
        .agg(
            count("*").alias(LISTENS),
            count_distinct(TRACK).alias("n_tracks"),
            F.min(PLAYED_AT).alias("first_listen"),
            F.max(PLAYED_AT).alias("last_listen"),
        )
    )


def track_features(listens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count recordings, listens and listeners for every track, including unplayed tracks."""
    recording_counts = catalogue.groupBy(TRACK).agg(count("*").alias("recordings"))
    return recording_counts.join(
        compute_audience_stats(listens, catalogue), TRACK, "left"
    ).fillna(0, [LISTENS, LISTENERS])


def pair_features(
    listens: DataFrame, catalogue: DataFrame, half_life_days: float
) -> DataFrame:
    """Compute each pair's raw and time-decayed listen counts, share of the user's listens and last listen time."""
    pairs = materialize(build_decayed_matrix(listens, catalogue, half_life_days))
    user_totals = pairs.groupBy(USER).agg(F.sum(LISTENS).alias("total"))
    user_share = (col(LISTENS) / col("total")).alias("user_share")
    return skew_join(pairs, user_totals, USER).select(
        USER, TRACK, LISTENS, DECAYED, user_share, "last_listen"
    )


def history_features(listens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each timestamped listen, count strictly earlier listens with the same user, track and user-track pair."""
    features = stored_listens = materialize(
        attributed_listens(
            listens.filter(col(PLAYED_AT).isNotNull()), catalogue, PLAYED_AT
        )
    )
    # Compute pair counts right after user counts, since the shuffle by user already co-locates each pair.
    for column, keys in (
        ("user_before", [USER]),
        ("pair_before", [USER, TRACK]),
        ("track_before", [TRACK]),
    ):
        features = rows_before(
            features, keys, [PLAYED_AT], column, profile=stored_listens
        )
    return features.select(
        USER, TRACK, PLAYED_AT, "user_before", "track_before", "pair_before"
    )
