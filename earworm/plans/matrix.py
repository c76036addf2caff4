"""Jobs that build, index, prune and maintain the user-track interaction matrix."""

from pyspark.sql import DataFrame, SparkSession

from earworm.columns import LISTENS, TRACK, USER
from earworm.operators import matrix
from earworm.operators.graphs import bipartite_core
from earworm.operators.incremental import (
    MatrixStore,
    batch_fingerprint,
    rekey_corrections,
)
from earworm.plans.run import JobContext, SettingsSource
from earworm.sources import tables
from earworm.sources.scratch import materialize


def interaction_matrix(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Count listens per user and track to build the training input for collaborative filtering.

    Returns `user_id`, `track_string_id` and `listens`. Listens with a null user or unmatched track are dropped.
    """
    return JobContext(spark, source).matrix


def user_frequency_index(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Assign each user in the matrix a zero-based index, ordered by descending track count.

    Returns `user_id`, `n_tracks` and `user_idx`. Ties are broken by the id as a string, as in MLlib's StringIndexer.
    """
    return matrix.user_index(JobContext(spark, source).matrix)


def track_frequency_index(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Assign each track in the matrix a zero-based index, ordered by descending listener count.

    Returns `track_string_id`, `listeners` and `track_idx`, for tools that address tracks by position.
    """
    return matrix.track_index(JobContext(spark, source).matrix)


def indexed_matrix_round_trip(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Save the frequency-indexed matrix and both lookup tables, then decode it back to the original ids.

    This exports the matrix for tools that need compact integer ids and shows that the encoding is lossless.
    Returns `user_idx`, `track_idx` and `listens` for each pair, with the ids decoded from the saved tables.
    """
    ctx = JobContext(spark, source)
    matrix_df = materialize(ctx.matrix)
    index = matrix.MatrixIndex(
        tables.save(matrix.user_index(matrix_df), ctx.output("user_index.parquet")),
        tables.save(matrix.track_index(matrix_df), ctx.output("track_index.parquet")),
    )
    encoded_df = index.encode(matrix_df).select(
        matrix.USER_IDX, matrix.TRACK_IDX, LISTENS
    )
    return index.decode(tables.save(encoded_df, ctx.output("indexed_matrix.parquet")))


def interaction_matrix_merge(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Incrementally merge the test period into the saved training matrix, without recomputing it.

    The matrix is stored in `merged_matrix`. Batches are identified by content fingerprint, so merges are idempotent.
    Returns every pair with its updated `listens` and the number `added` by the batch.
    """
    ctx = JobContext(spark, source)
    store = MatrixStore(spark, ctx.output("merged_matrix"))
    store.merge(ctx.matrix, "initial")
    batch_df = materialize(matrix.interaction_matrix(ctx.test, ctx.catalogue))
    store.merge(batch_df, batch_fingerprint(ctx.test))
    return store.read(batch_df)


def interaction_matrix_rekey(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """List the matrix entries that change when catalogue updates add, merge or split tracks.

    These corrections avoid a full recompute. Returns user, track, `listens_before` and `listens_after`.
    """
    ctx = JobContext(spark, source)
    return rekey_corrections(ctx.train, ctx.catalogue, ctx.table("track_updates"))


def min_interactions_core(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Prune the matrix to its k-core, where every user has at least k tracks and every track at least k users.

    Users and tracks with very little data add cost and noise to training. The threshold k is
    `evaluation.cold_start.min_interactions`. Returns the remaining rows of the matrix.
    """
    ctx = JobContext(spark, source)
    return bipartite_core(
        ctx.matrix, USER, TRACK, ctx.evaluation.cold_start.min_interactions
    )
