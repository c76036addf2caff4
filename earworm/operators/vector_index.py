"""Vector search indexed by direction and norm, for catalogues too large for brute-force scoring.

The n track vectors are grouped by direction into about sqrt(n) clusters, which are stored consecutively
in shards of one block each. A cluster's *bounding cone* gives an upper bound on the scores of its tracks.
Each query probes its most promising shard first, then only the shards and clusters whose bounds could
still improve its results. Pruning effectiveness depends on how tightly the tracks are clustered.
"""

import math
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, desc, floor, get, lit

from earworm import limits
from earworm.columns import FEATURES, QUERY, SCORES, TRACK, WANTED
from earworm.kernels.dot_products import (
    BoundingCones,
    normalize_rows,
    with_hopeful_shards,
    with_nearest_axis,
)
from earworm.operators.ranking import with_row_index
from earworm.operators.scoring import (
    CLUSTER,
    FLOOR,
    SHARD,
    SHARDS,
    merge_lists,
    score_shards,
    get_shard_sizes,
)
from earworm.operators.tiles import map_batches
from earworm.operators.turns import run_in_chunks
from earworm.sources.scratch import materialize, release

_KMEANS_ITERATIONS = 5
# One high-norm vector loosens its whole cone's bound, so index those above this multiple of the mean norm separately.
_HIGH_NORM_RATIO = 2


def retrieve_top_n_indexed(
    queries: DataFrame, tracks: DataFrame, n: int, seed: int = 0
) -> DataFrame:
    """Return exactly the same results as `retrieve_top_n` using an index. The clustering `seed` only affects pruning."""
    centroids = _fit_centroids(tracks, seed)
    schema = f"{tracks.schema.toDDL()}, {CLUSTER} int, cosine double, length double"
    clustered = materialize(
        map_batches(tracks, partial(with_nearest_axis, axes=centroids), schema)
    )
    has_typical_norm = col("length") <= _HIGH_NORM_RATIO * (
        clustered.agg(avg("length")).first()[0] or 0.0
    )
    ordered = with_row_index(
        clustered, [has_typical_norm, CLUSTER, desc("length"), TRACK], "place"
    )
    release(clustered)
    block_size = limits.VECTORS_PER_BLOCK.of(tracks.sparkSession)
    sharded = ordered.withColumn(SHARD, floor(col("place") / block_size).cast("int"))
    cone_bounds = sorted(
        sharded.groupBy(SHARD, CLUSTER).agg(F.min("cosine"), F.max("length")).collect()
    )
    shards, clusters, min_cosines, max_norms = map(
        np.array, zip(*cone_bounds or [(0, 0, 0.0, 0.0)])
    )

    def route_queries(query_vectors: DataFrame, alignment: float) -> DataFrame:
        cones = BoundingCones(centroids[clusters], min_cosines, max_norms)
        route = partial(
            with_hopeful_shards, cones=cones, shards=shards, alignment=alignment
        )
        return materialize(
            map_batches(
                query_vectors,
                route,
                f"{query_vectors.schema.toDDL()}, {SHARDS} array<int>",
            )
        )

    def score_queries(routed_queries: DataFrame) -> DataFrame:
        shard_sizes = get_shard_sizes(routed_queries, sharded)
        return score_shards(
            routed_queries.withColumn(WANTED, lit(n)), sharded, shard_sizes
        )

    def search_chunk(query_chunk: DataFrame) -> DataFrame:
        # The widest cone has the highest bound but rarely the best tracks, so the first probe ignores cone width.
        routed_queries = route_queries(query_chunk, 0.0)
        initial_results = materialize(score_queries(routed_queries))
        score_threshold = coalesce(get(SCORES, n - 1), lit(-math.inf)).alias(FLOOR)
        second_pass_queries = routed_queries.join(initial_results, QUERY).select(
            QUERY, FEATURES, score_threshold, col(SHARDS)[0].alias("first")
        )
        return merge_lists(
            initial_results.unionByName(
                score_queries(route_queries(second_pass_queries, 1.0))
            )
        )

    if not shards.any():
        return score_queries(queries.withColumn(SHARDS, array(lit(0)))).drop(WANTED)
    # In the worst case, a query is replicated to every shard and each shard returns `n` results.
    return run_in_chunks(
        search_chunk,
        QUERY,
        queries.count() * n * int(shards.max() + 1),
        queries.select(QUERY, FEATURES),
    )


def _fit_centroids(tracks: DataFrame, seed: int) -> np.ndarray:
    """Fit k-means on the normalized track vectors and return unit-norm centroids."""
    if not (n_tracks := tracks.count()):
        return np.empty((0, 0))
    vectors = tracks.select(array_to_vector(col(FEATURES)).alias("vector"))
    unit_vectors = Normalizer(inputCol="vector", outputCol=FEATURES).transform(vectors)
    # Use random initialization: the default (k-means||) clusters its candidates on the driver in quadratic time.
    kmeans = KMeans(
        k=math.isqrt(n_tracks) + 1,
        initMode="random",
        maxIter=_KMEANS_ITERATIONS,
        seed=seed,
    )
    return _order_centroids_by_similarity(
        normalize_rows(np.array(kmeans.fit(unit_vectors).clusterCenters()))
    )


def _order_centroids_by_similarity(axes: np.ndarray) -> np.ndarray:
    """Order centroids by recursive bisection along their first principal component, so similar clusters share a shard."""
    if len(axes) <= 2:
        return axes
    principal_axis = np.linalg.svd(axes - axes.mean(axis=0), full_matrices=False)[2][0]
    return np.vstack(
        [
            _order_centroids_by_similarity(half)
            for half in np.array_split(axes[np.argsort(axes @ principal_axis)], 2)
        ]
    )
