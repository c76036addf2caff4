"""Exact maximum inner product search over track vectors.

Queries have `query` and `features` columns; tracks have a track key and `features`. Both are read more than
once, so they should be materialized. The result has one row per query with `tracks` and `scores` arrays.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    floor,
    get,
    least,
    lit,
    sequence,
)

from earworm import limits
from earworm.columns import FEATURES, QUERY, SCORES, TRACK, TRACKS, WANTED
from earworm.functions.scores import TIE_TOLERANCE, vector_norm
from earworm.kernels.dot_products import ROUNDING_MARGIN
from earworm.operators.ranking import with_row_index
from earworm.operators.scoring import (
    FLOOR,
    SHARD,
    SHARDS,
    collect_excluded_tracks,
    merge_lists,
    score_shards,
    get_shard_sizes,
)
from earworm.operators.skew import skew_join
from earworm.operators.turns import run_in_chunks
from earworm.sources.scratch import (
    kept,
    materialize,
    materialize_parts,
    temporary_tables,
)


def retrieve_top_n(
    queries: DataFrame,
    tracks: DataFrame,
    n: int,
    barred: DataFrame | None = None,
    rounded: bool = False,
) -> DataFrame:
    """Return each query's top `n` tracks by dot product, breaking ties by ascending track key.

    An optional `wanted` column in `queries` lowers the limit per query. `barred` holds query-track pairs to
    exclude, which do not count towards the limit. `rounded` compares scores at nine decimal places.
    """
    list_length = least(WANTED, lit(n)) if WANTED in queries.columns else lit(n)
    queries = queries.withColumns({WANTED: list_length, SHARDS: array(lit(0))})
    single_shard = tracks.withColumn(SHARD, lit(0))
    sizes = get_shard_sizes(queries, single_shard)
    block_size = limits.VECTORS_PER_BLOCK.of(queries.sparkSession)
    if any(n_tracks > block_size for _, n_tracks in sizes.values()):
        return _score_with_norm_pruning(queries, tracks, block_size, barred, rounded)
    barred = (
        None
        if barred is None
        else collect_excluded_tracks(barred.withColumn(SHARD, lit(0)))
    )
    return score_shards(queries, single_shard, sizes, barred, rounded).drop(WANTED)


def exclude_self_matches(ranked_lists: DataFrame, n: int) -> DataFrame:
    """Return the first `n` tracks other than the query itself. Input lists should have one extra entry."""
    others = F.slice(
        F.filter(arrays_zip(TRACKS, SCORES), lambda entry: entry[TRACKS] != col(QUERY)),
        1,
        n,
    )
    return ranked_lists.select(QUERY, others.alias("others")).select(
        QUERY, f"others.{TRACKS}", f"others.{SCORES}"
    )


@temporary_tables()
def _score_with_norm_pruning(
    queries: DataFrame,
    tracks: DataFrame,
    block_size: int,
    barred: DataFrame | None,
    rounded: bool,
) -> DataFrame:
    """Score tracks sharded by descending norm, an upper bound on their dot product with a unit vector.

    Every query is scored against the first shard, and the last score in its list becomes its threshold (`floor`).
    Shards whose maximum norm cannot reach that threshold are pruned. Rarely played tracks have the smallest
    norms, so most lists are final after the first shard and are never shuffled.
    """
    ordered = with_row_index(
        tracks.withColumn("length", vector_norm(FEATURES)),
        [desc("length"), TRACK],
        "place",
    )
    sharded = ordered.withColumn(SHARD, floor(col("place") / block_size).cast("int"))
    max_norms = np.array(
        [norm for _, norm in sorted(sharded.groupBy(SHARD).max("length").collect())]
    )

    def get_exclusions(active_queries: DataFrame, shard_tracks: DataFrame) -> DataFrame:
        def collect_chunk(pairs: DataFrame, query_ids: DataFrame) -> DataFrame:
            active_pairs = skew_join(pairs, query_ids, QUERY, "left_semi")
            return collect_excluded_tracks(
                skew_join(
                    active_pairs,
                    shard_tracks.select(TRACK, SHARD),
                    TRACK,
                    profile=pairs,
                )
            )

        n_pairs = barred.count() * active_queries.count() // max(1, queries.count())
        return run_in_chunks(
            collect_chunk, QUERY, n_pairs, barred, active_queries.select(QUERY)
        )

    def score_queries(
        active_queries: DataFrame, shard_filter: Column, *carried: str
    ) -> DataFrame:
        shard_tracks = sharded.filter(shard_filter)
        exclusions = (
            None if barred is None else get_exclusions(active_queries, shard_tracks)
        )
        return score_shards(
            active_queries,
            shard_tracks,
            get_shard_sizes(active_queries, shard_tracks),
            exclusions,
            rounded,
            carried,
        )

    def can_reach_threshold(shard: Column | int) -> Column:
        return get(lit(max_norms * ROUNDING_MARGIN), shard) * col("length") >= col(
            FLOOR
        )

    threshold = coalesce(
        get(SCORES, col(WANTED) - 1) - (TIE_TOLERANCE if rounded else 0), lit(-math.inf)
    )
    spark = queries.sparkSession
    is_first_shard = col(SHARD) == 0
    with_norms = queries.withColumn("length", vector_norm(FEATURES))
    # Materialize, or the optimizer would inline both bounds into the filter lambda and recompute them for every shard.
    first_pass = kept(
        materialize_parts(
            spark,
            lambda: score_queries(with_norms, is_first_shard, "length").withColumn(
                FLOOR, threshold
            ),
        )
    )
    completed = first_pass.filter(~can_reach_threshold(1)).select(QUERY, TRACKS, SCORES)
    pending = first_pass.filter(can_reach_threshold(1))
    candidate_shards = F.filter(
        sequence(lit(1), lit(len(max_norms) - 1)), can_reach_threshold
    ).alias(SHARDS)
    pending_queries = materialize(
        queries.drop(SHARDS).join(pending.select(QUERY, FLOOR, candidate_shards), QUERY)
    )
    partial_lists = pending.drop("length", FLOOR).unionByName(
        score_queries(pending_queries, ~is_first_shard)
    )
    return completed.unionByName(kept(materialize(merge_lists(partial_lists, rounded))))
