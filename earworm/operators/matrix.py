"""The sparse user-by-track matrix of listen counts, and its frequency indexes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from earworm.columns import (
    DECAYED,
    LISTENERS,
    LISTENS,
    PLAYED_AT,
    RECORDING,
    TRACK,
    USER,
)
from earworm.functions.recency import latest_listen_date, recency_weight
from earworm.operators.catalogue import attach_tracks
from earworm.operators.ranking import with_row_index
from earworm.operators.skew import skew_join
from earworm.operators.turns import run_in_chunks
from earworm.sources.scratch import kept, materialize, temporary_tables

USER_IDX = "user_idx"
TRACK_IDX = "track_idx"


def attributed_listens(
    listens: DataFrame, catalogue: DataFrame, *carried: Column | str
) -> DataFrame:
    """Return the user, track and pass-through `carried` columns of listens that have both a user and a track."""
    with_user = listens.filter(col(USER).isNotNull()).select(USER, RECORDING, *carried)
    return attach_tracks(with_user, catalogue.select(RECORDING, TRACK)).select(
        USER, TRACK, *with_user.columns[2:]
    )


def interaction_matrix(listens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the `listens` of each observed user-track pair."""
    return (
        attributed_listens(listens, catalogue)
        .groupBy(USER, TRACK)
        .agg(count("*").alias(LISTENS))
    )


def build_decayed_matrix(
    listens: DataFrame, catalogue: DataFrame, half_life_days: float
) -> DataFrame:
    """Build the interaction matrix with each pair's `decayed` count (sum of recency weights) and `last_listen`."""
    return _build_weighted_matrix(
        listens, catalogue, recency_weight(latest_listen_date(listens), half_life_days)
    )


@temporary_tables()
def stored_timed_matrix(
    listens: DataFrame, catalogue: DataFrame, half_life_days: float
) -> DataFrame:
    """Materialize the same matrix as `build_decayed_matrix`, without `last_listen`, one chunk of users at a time."""
    weight = recency_weight(latest_listen_date(listens), half_life_days)
    catalogue = materialize(catalogue.select(RECORDING, TRACK))

    def aggregate_chunk(chunk: DataFrame) -> DataFrame:
        return _build_weighted_matrix(chunk, catalogue, weight).select(
            USER, TRACK, LISTENS, DECAYED
        )

    return kept(run_in_chunks(aggregate_chunk, USER, listens.count(), listens))


def _build_weighted_matrix(
    listens: DataFrame, catalogue: DataFrame, weight: Column
) -> DataFrame:
    return (
        attributed_listens(listens, catalogue, PLAYED_AT)
        .withColumn("weight", weight)
        .groupBy(USER, TRACK)
        .agg(
            count("*").alias(LISTENS),
            F.sum("weight").alias(DECAYED),
            F.max(PLAYED_AT).alias("last_listen"),
        )
    )


def _build_frequency_index(
    matrix: DataFrame, entity_col: str, frequency_col: str, index_col: str
) -> DataFrame:
    """Index entities in the same order as MLlib's StringIndexer, without collecting all labels on one machine."""
    frequencies = matrix.groupBy(entity_col).agg(count("*").alias(frequency_col))
    return with_row_index(
        frequencies, [desc(frequency_col), col(entity_col).cast("string")], index_col
    )


def user_index(matrix: DataFrame) -> DataFrame:
    """Index users from 0 by descending track count, breaking ties by user id as a string."""
    return _build_frequency_index(matrix, USER, "n_tracks", USER_IDX)


def track_index(matrix: DataFrame) -> DataFrame:
    """Index tracks from 0 by descending listener count, breaking ties by track key."""
    return _build_frequency_index(matrix, TRACK, LISTENERS, TRACK_IDX)


@dataclass(frozen=True)
class MatrixIndex:
    """User and track lookup tables that map between original ids and matrix indexes."""

    users: DataFrame
    tracks: DataFrame

    def encode(self, pairs: DataFrame) -> DataFrame:
        """Add `user_idx` and `track_idx` to rows with original ids. Rows with unknown ids are dropped."""
        return self._translate(pairs, USER, TRACK)

    def decode(self, pairs: DataFrame) -> DataFrame:
        """Add the original ids to rows with `user_idx` and `track_idx`."""
        return self._translate(pairs, USER_IDX, TRACK_IDX)

    def _translate(self, pairs: DataFrame, user_col: str, track_col: str) -> DataFrame:
        with_users = skew_join(pairs, self.users.select(USER, USER_IDX), user_col)
        return skew_join(
            with_users, self.tracks.select(TRACK, TRACK_IDX), track_col, profile=pairs
        )
