"""Approximate nearest neighbours by inner product, using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

For each curve, the vectors are projected onto a few random directions, shifted, and ordered along a Hilbert
curve by a range-partitioned sort. A query is scored exactly against the vectors in a window around its
position on every curve, and the top candidates from all windows are merged.

The window size is calibrated by running a brute-force search for a sample of queries and measuring how far
away their true neighbours are on the curves. Windows are narrow for clustered vectors. For unstructured
vectors they grow with the dataset, and the search is then no cheaper than scoring all pairs.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    broadcast,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from earworm import limits
from earworm.kernels.arrays import list_lengths, ranges, to_lists
from earworm.operators.ranking import with_row_index, top_n_per_group
from earworm.operators.skew import skew_join, spread
from earworm.operators.tiles import assign_block, map_batches
from earworm.sources.scratch import (
    kept,
    materialize,
    materialize_and_count,
    temporary_tables,
)

log = logging.getLogger(__name__)

# Number of curve positions whose vectors one task holds. The task receives at most about three times as many queries.
VECTORS_PER_CELL = limits.Limit("spark.earworm.vectorsPerCell", 20_000)

# Number of projection directions in a Hilbert key, and bits per direction.
_DIRECTIONS, _BITS = 12, 5
_SCORES_PER_BATCH = 1 << 21
_CANDIDATES_SCHEMA = "probe long, found array<struct<distance: double, id: long>>"


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    n_curves: int = 8,
    recall: float = 0.95,
    n_sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return up to `k` approximate neighbours by inner product for each row whose `vec_id` satisfies `is_query`.

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact inner product of the two `embedding`
    arrays in double precision. Ties go to the smaller id. All rows are indexed, but a query never matches itself.
    A sample of at most `n_sample_queries` queries is used to centre the curves and size the windows for `recall`.

    A row is ignored if its id is null, or its vector is null, zero or has a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    spark = embeddings.sparkSession
    with temporary_tables():
        vectors = materialize(
            _clean_embeddings(embeddings)
            .withColumn("asks", is_query)
            .withColumnRenamed("vec_id", "id")
        )
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        max_exprs = F.max(F.size("vector")), sqrt(F.max(squared_norm))
        size, max_norm, n_queries = vectors.agg(*max_exprs, count_if("asks")).first()
        if not n_queries:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score double"
            )

        # Queries with identical vectors share a probe. Among identical vectors, only the first k + 1 can be returned.
        queries = vectors.filter("asks").select(col("id").alias("query_id"), "vector")
        probes = queries.groupBy("vector").agg(F.min("query_id").alias("probe"))
        query_probes = materialize(skew_join(queries, probes, "vector"))
        entries = top_n_per_group(vectors, ["vector"], ["id"], k + 1).select(
            "id", "vector", lit(False).alias("asks")
        )
        probe_points = query_probes.filter(col("query_id") == col("probe")).select(
            "probe", "vector", lit(True)
        )
        points, n_points = materialize_and_count(entries.union(probe_points))

        sampled_queries = query_probes.orderBy(xxhash64("query_id", lit(seed))).limit(
            n_sample_queries
        )
        sample = sampled_queries.select(col("probe").alias("id"), "vector").toArrow()
        indexed_points = materialize(
            _add_curve_positions(
                points,
                _CurveProjections(sample, size, max_norm, n_curves, seed),
                n_points,
            )
        )
        radius = max(
            _estimate_search_radius(indexed_points, sample, size, k + 1, recall),
            2 * (k + 1),
        )
        log.info(
            "Recall %.2f takes windows of %d of %d places on %d curves",
            recall,
            2 * radius,
            n_points,
            n_curves,
        )
        candidates = _merged(
            _search_windows(indexed_points, n_points, radius, size, k + 1), k + 1
        )

        top_k = F.slice(
            F.filter("found", lambda candidate: candidate.id != col("query_id")), 1, k
        )
        neighbours = skew_join(query_probes.drop("vector"), candidates, "probe").select(
            "query_id", posexplode(top_k)
        )
        rank = col("pos") + 1
        score = 0 - col("col.distance")
        ranked = neighbours.select(
            "query_id",
            rank.alias("rank"),
            col("col.id").alias("vec_id"),
            score.alias("score"),
        )
        return kept(materialize(ranked))


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below 2 ** `bits`, using Skilling's transform (2004)."""
    axes = coords.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


class _CurveProjections:
    """Random orthogonal projections per curve, with the centre and scale fitted to the sampled queries.

    Indexed vectors get an extra component that brings them all to the maximum norm, and queries are scaled
    to that norm. The largest inner products are then the smallest distances (Neyshabur and Srebro, 2015).
    """

    def __init__(
        self, sample: pa.Table, size: int, max_norm: float, n_curves: int, seed: int
    ):
        self.size, self.longest = size, max_norm
        rng = np.random.default_rng(seed)
        self.directions = np.linalg.qr(
            rng.normal(size=(n_curves, size + 1, min(_DIRECTIONS, size + 1)))
        ).Q
        projected = self._projected(sample["vector"], np.ones(len(sample), bool))
        self.spread = projected.std(axis=1).mean() or size**-0.5
        shifts = rng.uniform(-0.5, 0.5, (n_curves, 1, projected.shape[2]))
        self.centres = projected.mean(axis=1, keepdims=True) + self.spread * shifts

    def keys(self, points: pa.RecordBatch) -> pa.Table:
        """Return `id`, `asks`, `curve` and `key` per point and curve. The grid is finest where points are densest."""
        projected = self._projected(points["vector"], np.asarray(points["asks"]))
        quantiles = (1 + np.tanh(0.85 * (projected - self.centres) / self.spread)) / 2
        coords = np.minimum(quantiles * 2**_BITS, 2**_BITS - 1).reshape(
            -1, projected.shape[2]
        )
        curve_ids, row_indices = np.divmod(np.arange(len(coords)), len(points))
        point_columns = {
            name: points[name].take(row_indices) for name in ("id", "asks")
        }
        return pa.table(
            {**point_columns, "curve": curve_ids, "key": hilbert_keys(coords, _BITS)}
        )

    def _projected(self, vectors: pa.Array, is_query: np.ndarray) -> np.ndarray:
        matrix = _to_padded_matrix(vectors, self.size)
        matrix /= np.where(is_query, np.linalg.norm(matrix, axis=1), self.longest)[
            :, None
        ]
        return (
            np.column_stack([matrix, np.sqrt((1 - (matrix**2).sum(axis=1)).clip(0))])
            @ self.directions
        )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    non_null_df = embeddings.select(col("vec_id").cast("long"), "embedding").dropna()
    valid_df = non_null_df.filter(is_finite & exists("embedding", lambda x: x != 0))
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def _add_curve_positions(
    points: DataFrame, projections: _CurveProjections, n_points: int
) -> DataFrame:
    """Add `places`: the point's 0-based position on each curve. Only the keys are sorted, not the vectors."""
    keys = map_batches(
        points, projections.keys, "id long, asks boolean, curve long, key long"
    )
    sorted_keys = with_row_index(keys, ["curve", "key", "id", "asks"], "place")
    positions = transform(
        sort_array(collect_list("place")), lambda row_index: row_index % n_points
    )
    return points.join(
        sorted_keys.groupBy("id", "asks").agg(positions.alias("places")), ["id", "asks"]
    )


def _estimate_search_radius(
    indexed_points: DataFrame, sample: pa.Table, size: int, k: int, recall: float
) -> int:
    """Return the radius covering a fraction `recall` of the sampled queries' true neighbours on at least one curve."""
    entries = indexed_points.filter(~col("asks"))
    ground_truth = _merged(
        map_batches(
            entries.select("id", "vector"),
            partial(_select_top_k, sample, size=size, k=k),
            _CANDIDATES_SCHEMA,
        ),
        k,
    )
    sample_ids = indexed_points.sparkSession.createDataFrame(
        sample.select(["id"])
    ).toDF("probe")
    probe_positions = indexed_points.filter("asks").select(
        col("id").alias("probe"), col("places").alias("origins")
    )
    pairs = ground_truth.join(
        broadcast(probe_positions.join(broadcast(sample_ids), "probe")), "probe"
    )
    pairs = pairs.select("probe", "origins", explode("found.id").alias("id")).filter(
        col("id") != col("probe")
    )
    min_distance = array_min(
        zip_with("origins", "places", lambda origin, position: F.abs(origin - position))
    )
    return math.ceil(
        entries.join(broadcast(pairs), "id")
        .agg(percentile(min_distance, recall))
        .first()[0]
        or 0
    )


def _search_windows(
    indexed_points: DataFrame, n_points: int, radius: int, size: int, k: int
) -> DataFrame:
    """Partition the curves into cells and score each probe against the cells that overlap its windows."""
    cell_size = min(radius, VECTORS_PER_CELL.of(indexed_points.sparkSession))
    n_blocks = math.ceil(radius / cell_size)
    point_radius = col("asks").cast("long") * radius
    bounds = greatest(col("place") - point_radius, lit(0)), least(
        col("place") + point_radius, lit(n_points - 1)
    )
    all_blocks = sequence(lit(0), lit(n_blocks - 1))
    blocks = when(col("asks"), array(assign_block("id", n_blocks))).otherwise(
        all_blocks
    )
    tiled_points = (
        indexed_points.select(
            "id", "asks", "vector", posexplode("places").alias("curve", "place")
        )
        .withColumn(
            "cell", explode(sequence(*(floor(bound / cell_size) for bound in bounds)))
        )
        .withColumn("block", explode(blocks))
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _select_top_k(
            tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"])), size, k
        )

    tile_keys = ("curve", "cell", "block")
    return (
        spread(tiled_points.drop("place"), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search_tile, _CANDIDATES_SCHEMA)
    )


def _merged(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct candidates per probe, aggregating in two stages so no group collects every list."""
    top_k = F.slice(
        array_distinct(sort_array(flatten(collect_list("found")))), 1, k
    ).alias("found")
    return (
        candidates.groupBy("probe", spark_partition_id() % 64)
        .agg(top_k)
        .groupBy("probe")
        .agg(top_k)
    )


def _select_top_k(
    probes: pa.Table, entries: pa.Table | pa.RecordBatch, size: int, k: int
) -> pa.Table:
    """Return the top `k` entries for each probe, with the negated inner product as `distance`."""
    probe_matrix = _to_padded_matrix(probes["vector"], size)
    entry_matrix = _to_padded_matrix(entries["vector"], size)
    ids = entries["id"].to_numpy()
    k = min(k, len(entry_matrix))
    batch_size = _SCORES_PER_BATCH // max(len(entry_matrix), 1) + 1
    tolerance = (
        1e-12
        * np.linalg.norm(probe_matrix, axis=1)
        * np.linalg.norm(entry_matrix, axis=1).max(initial=0)
    )
    distances = np.empty((len(probe_matrix), k))
    neighbour_ids = np.empty((len(probe_matrix), k), np.int64)
    for start in range(0, len(probe_matrix) if k else 0, batch_size):
        scores = probe_matrix[start : start + batch_size] @ entry_matrix.T
        thresholds = (
            np.partition(scores, -k, axis=1)[:, -k]
            - tolerance[start : start + batch_size]
        )
        for row, is_candidate in enumerate(scores >= thresholds[:, None], start):
            # Rescore with a fixed summation order so a pair gets an identical score in every window that contains it.
            candidate_indices = np.flatnonzero(is_candidate)
            exact_distances = 0 - (
                entry_matrix[candidate_indices] * probe_matrix[row]
            ).sum(axis=1)
            order = np.lexsort((ids[candidate_indices], exact_distances))[:k]
            distances[row], neighbour_ids[row] = (
                exact_distances[order],
                ids[candidate_indices[order]],
            )
    candidates = pa.StructArray.from_arrays(
        [distances.ravel(), neighbour_ids.ravel()], ["distance", "id"]
    )
    return pa.table(
        {
            "probe": probes["id"],
            "found": to_lists(candidates, np.full(len(probe_matrix), k)),
        }
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), size))
    matrix.ravel()[ranges(size * np.arange(len(vectors)), list_lengths(vectors))] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
