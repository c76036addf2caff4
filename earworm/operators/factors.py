"""Implicit-feedback alternating least squares (ALS) on DataFrames.

Users and tracks are each partitioned into tiles. A half-iteration shuffles every vector of one side to
its partners' tiles, cogroups it with the pairs there, and solves for the other side. Between steps, a
side's vectors are a table of `key`, `features` and destination `tiles`. Fewer tiles mean less vector
replication, so each tile stores its vectors only once and is as large as that allows.
In a large fit, a small group of adjacent tiles also shares a single copy.

MLlib's ALS minimises the same loss, but it cannot warm-start from existing vectors, which early stopping,
fold-in and refreshing need. It also accepts only 32-bit ids and processes all listeners of a popular
track in a single task.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    posexplode,
    sequence,
    sign,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from earworm import limits
from earworm.columns import FEATURES, TRACK, USER
from earworm.kernels.least_squares import (
    encode_and_sort_pairs,
    solve_factors,
    decoded,
    iter_pair_batches,
    build_partial_systems,
    distinct_partners,
    random_vectors,
    solve_systems,
    with_gram_share,
)
from earworm.kernels.parcels import (
    ReceivedVectors,
    receive_vectors,
    serialize_rows,
    send_rows,
    send_vectors,
    unpack,
    unseal,
)
from earworm.operators.skew import skew_join
from earworm.operators.tiles import (
    READERS,
    TILE,
    assign_block,
    get_tile_group_size,
    map_batches,
    map_partitions,
    stream_past,
    get_column_type,
)
from earworm.sources.scratch import (
    kept,
    materialize,
    materialize_and_count,
    materialize_parts,
    release,
    select_materialized,
    temporary_tables,
)

WEIGHT = "weight"

_GRAM_SCHEMA = "gram array<double>"
_MIN_PAIRS_PER_TILE = 20_000
# A key too large for one tile is split into slices. Several slices fit in a tile, which keeps tiles balanced.
_SLICES_PER_TILE = 4
# Approximate shuffle size of one row of a slice's partial normal equations, measured in vectors.
_VECTORS_PER_ROW = 4
# Caps the number of iterations that must be recomputed after an executor is lost.
_MAX_CHAINED_ITERATIONS = 5
# Approximate shuffle size of one pair plus a vector's key.
_VECTOR_OVERHEAD_BYTES = 60


class Factors(NamedTuple):
    """User and track `features` vectors, keyed by their original ids."""

    users: DataFrame
    tracks: DataFrame


class _StoredFactors(NamedTuple):
    """The materialized vectors of one side and their Gram matrix."""

    vectors: DataFrame
    gram: np.ndarray


def iterations_per_checkpoint(
    spark: SparkSession, n_pairs: int, rank: int, max_iterations: int
) -> int:
    """Return how many iterations fit in the shuffle disk budget, clamped between 1 and `max_iterations`.

    Assumes the worst case, in which an iteration shuffles one vector per pair in each direction.
    """
    bytes_per_iteration = (
        2
        * max(1, n_pairs)
        * (rank * np.dtype(np.float32).itemsize + _VECTOR_OVERHEAD_BYTES)
    )
    return max(
        1,
        min(max_iterations, limits.FIT_SHUFFLE_BYTES.of(spark) // bytes_per_iteration),
    )


class _TiledPairs:
    """Pairs keyed by either user or track, serialized for the solver as one row per tile.

    The first `n_tiles` tiles hold keys that fit in a tile; the next `n_tiles` hold the slices of larger keys.
    """

    def __init__(
        self,
        tiles: DataFrame,
        name: str,
        key_type: str,
        partner_type: str,
        n_tiles: int,
        has_slices: bool,
    ):
        self.name, self.has_slices = name, has_slices
        self.tiles = tiles.filter(col("side") == name).drop("side")
        self.is_slice = col(TILE) >= n_tiles

        self.key = f"key {key_type}"
        self.pair_schema = f"{self.key}, partner {partner_type}, partner_tile int, {WEIGHT} double, {TILE} int"
        self.vector_schema = f"{self.key}, {FEATURES} array<float>, tiles array<int>"
        self.parcel_schema = (
            f"{TILE} int, key array<{key_type}>, values array<binary>, {READERS} int"
        )

    @property
    def pairs(self) -> DataFrame:
        """One row per pair, with `key`, `partner`, their tiles and the weight."""
        return self._rows(self.tiles)

    @property
    def sliced_pairs(self) -> DataFrame:
        return self._rows(self.tiles.filter(self.is_slice))

    def named(self, vectors: DataFrame) -> DataFrame:
        return select_materialized(vectors, col("key").alias(self.name), FEATURES)

    def _rows(self, tiles: DataFrame) -> DataFrame:
        def deserialize_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for batch in batches:
                for tile, pairs in zip(batch[TILE], map(unseal, batch["pairs"])):
                    yield decoded(pairs).append_column(
                        TILE, pa.repeat(tile, len(pairs))
                    )

        return map_partitions(tiles, deserialize_pairs, self.pair_schema)


class Factorisation:
    """ALS solver for distinct user-track `pairs`, where `weight` is each pair's additional confidence.

    Each solve needs the Gram matrix of the other side. With few tiles, partial Gram matrices are shuffled
    with the vectors, so full iterations can be *chained* into one Spark query. Shuffle files are retained
    until the query ends, so more pairs mean shorter chains. With many tiles, or a key that spans several,
    each half-iteration runs as its own query and aggregates the Gram matrix during the write.
    """

    @temporary_tables()
    def __init__(self, pairs: DataFrame, rank: int, reg_param: float):
        self.rank = rank
        self.reg_param = reg_param
        spark = pairs.sparkSession
        stored_pairs, self.n_pairs = materialize_and_count(
            pairs.select(USER, TRACK, col(WEIGHT).cast("double"))
        )
        max_tile_size = limits.PAIRS_PER_TILE.of(spark)
        max_pairs_per_key = min(max_tile_size, limits.PAIRS_PER_KEY.of(spark))
        n_tiles = limits.task_count(
            spark, self.n_pairs, _MIN_PAIRS_PER_TILE, max_tile_size
        )
        self.chain_length = iterations_per_checkpoint(
            spark, self.n_pairs, rank, _MAX_CHAINED_ITERATIONS
        )
        # The query plan branches per tile in a group at every half-iteration, so only single-iteration chains use groups.
        self.group_size = get_tile_group_size(n_tiles) if self.chain_length == 1 else 1
        self.n_tiles = math.ceil(n_tiles / self.group_size) * self.group_size

        tiled = stored_pairs.withColumns(
            {f"{side}_tile": assign_block(side, self.n_tiles) for side in (USER, TRACK)}
        )
        directions = ((USER, TRACK), (TRACK, USER))
        sliced_sides = set()
        if self.n_pairs > max_pairs_per_key:
            for side, partner in directions:
                hot_keys, n_hot_keys = materialize_and_count(
                    stored_pairs.groupBy(side)
                    .count()
                    .filter(col("count") > max_pairs_per_key)
                )
                if n_hot_keys:
                    tiled = materialize(
                        self._slice(tiled, side, partner, hot_keys, max_pairs_per_key)
                    )
                    sliced_sides.add(side)
        build_user_tiles, build_track_tiles = (
            partial(_serialize_tiles, tiled, side, partner, self.n_tiles)
            for side, partner in directions
        )
        tiles = kept(materialize_parts(spark, build_user_tiles, build_track_tiles))
        self.users, self.tracks = (
            _TiledPairs(
                tiles,
                side,
                get_column_type(tiled, side),
                get_column_type(tiled, partner),
                self.n_tiles,
                side in sliced_sides,
            )
            for side, partner in directions
        )

    def alternate(
        self, seed: int, stride: int, start: DataFrame | None = None
    ) -> Iterator[Factors]:
        """Run ALS lazily, yielding the factors after every `stride` iterations.

        User vectors are initialised from `start` where present, otherwise randomly. Tracks are solved first.
        Intermediate tables are released; only those backing the yielded factors are retained.
        """
        users = self._random(self.users, seed)
        if start is not None:
            warm_start = start.select(
                col(USER).alias("key"), col(FEATURES).alias("given")
            ).hint("merge")
            users = (
                users.join(warm_start, "key", "left")
                .withColumn(FEATURES, coalesce("given", FEATURES))
                .drop("given")
            )
        has_slices = self.users.has_slices or self.tracks.has_slices
        can_chain = (
            self.n_tiles <= limits.MAX_CHAINED_TILES.of(users.sparkSession)
            and not has_slices
        )
        for user_vectors, track_vectors in (
            self._in_chains if can_chain else self._step_by_step
        )(users, stride):
            yield Factors(
                self.users.named(user_vectors), self.tracks.named(track_vectors)
            )

    def users_for(self, tracks: DataFrame) -> DataFrame:
        """Solve for user vectors given the fixed vectors in `tracks`, which must cover every track in the pairs."""
        routed_vectors = tracks.withColumnRenamed(TRACK, "key").join(
            _build_routing_table(self.tracks.pairs), "key", "left"
        )
        return self.users.named(
            self._step(
                self._store_given(routed_vectors), self.tracks, self.users
            ).vectors
        )

    def _in_chains(
        self, users: DataFrame, stride: int
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        length = self.chain_length
        *leading_chains, last_chain = (
            [self.users, self.tracks] * min(length, stride - offset)
            for offset in range(0, stride, length)
        )
        while True:
            stale_tables = []
            for sides in leading_chains:
                users = materialize(self._chain(users, *sides, self.users))
                release(*stale_tables)
                stale_tables = [users]
            tracks = materialize(self._chain(users, *last_chain))
            release(*stale_tables)
            users = materialize(self._chain(tracks, self.tracks, self.users))
            yield users, tracks

    def _step_by_step(
        self, initial_users: DataFrame, stride: int
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        users = self._store_given(initial_users)
        stale_tables = [users.vectors]
        while True:
            for _ in range(stride):
                tracks = self._step(users, self.users, self.tracks)
                release(*stale_tables)
                users = self._step(tracks, self.tracks, self.users)
                stale_tables = [users.vectors, tracks.vectors]
            yield users.vectors, tracks.vectors
            stale_tables = []

    def _chain(
        self, vectors: DataFrame, source: _TiledPairs, *sides: _TiledPairs
    ) -> DataFrame:
        """Solve each of `sides` in order, starting from the `vectors` of `source`, and return the last side's vectors."""
        reg = self.reg_param
        send = partial(
            send_vectors, gram_tiles=self.n_tiles, group_size=self.group_size
        )

        def solve(pairs: pa.Table, received: ReceivedVectors) -> Iterator[pa.Table]:
            return solve_factors(pairs, *received, reg)

        def solve_and_send(
            pairs: pa.Table, received: ReceivedVectors
        ) -> Iterator[pa.Table]:
            return send(solve(pairs, received))

        messages = map_partitions(vectors, send, source.parcel_schema)
        *intermediate_sides, last_side = sides
        for side in intermediate_sides:
            messages = self._deliver(
                side.tiles, messages, solve_and_send, side.parcel_schema
            )
        return self._deliver(last_side.tiles, messages, solve, last_side.vector_schema)

    def _step(
        self, fixed_factors: _StoredFactors, source: _TiledPairs, side: _TiledPairs
    ) -> _StoredFactors:
        """Run one half-iteration, solving for `side` given the `fixed_factors` of `source`."""
        rank, reg, (vectors, gram) = self.rank, self.reg_param, fixed_factors

        def solve(pairs: pa.Table, received: ReceivedVectors) -> Iterator[pa.Table]:
            return map(
                with_gram_share,
                solve_factors(pairs, received.keys, received.vectors, gram, reg),
            )

        def solve_merged(systems: pa.RecordBatch) -> pa.Table:
            return with_gram_share(solve_systems(systems, gram))

        def build_partials(
            pairs: pa.Table, received: ReceivedVectors
        ) -> Iterator[pa.Table]:
            yield build_partial_systems(pairs, received.keys, received.vectors, reg)

        messages = map_partitions(
            vectors,
            partial(send_vectors, gram_tiles=0, group_size=self.group_size),
            source.parcel_schema,
        )
        unsliced_inputs, sliced_inputs = (
            (side.tiles.filter(condition), messages.filter(condition))
            for condition in (~side.is_slice, side.is_slice)
        )
        unsliced = self._deliver(
            *unsliced_inputs, solve, f"{side.vector_schema}, {_GRAM_SCHEMA}"
        )
        if not side.has_slices:
            return self._store(unsliced)
        partials = self._deliver(
            *sliced_inputs, build_partials, f"{side.key}, terms array<double>"
        )
        sliced = map_batches(
            _sum_partial_systems(partials, rank),
            solve_merged,
            f"{side.key}, {FEATURES} array<float>, {_GRAM_SCHEMA}",
        )
        return self._store(
            unsliced.unionByName(
                sliced.join(_build_routing_table(side.sliced_pairs), "key")
            )
        )

    def _deliver(
        self,
        tiles: DataFrame,
        messages: DataFrame,
        kernel: Callable[[pa.Table, ReceivedVectors], Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Apply `kernel` to each tile's pairs and the vectors routed to that tile in `messages`."""
        rank = self.rank

        def apply_kernel(
            tile: pa.Table, tile_messages: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            pairs = unseal(tile["pairs"][0])
            return kernel(
                pairs,
                receive_vectors(tile_messages, len(distinct_partners(pairs)), rank),
            )

        return stream_past(
            tiles, messages, self.n_tiles, apply_kernel, schema, self.group_size
        )

    def _store(self, vectors: DataFrame) -> _StoredFactors:
        """Materialize the vectors, summing the partial Gram matrices in `gram` during the write."""
        if not self.n_pairs:
            return _StoredFactors(
                vectors.drop("gram"), np.zeros((self.rank, self.rank))
            )
        observation = Observation()
        gram_sum = Summarizer.sum(array_to_vector(col("gram")), sign(size("gram")))
        stored_vectors = materialize(
            vectors.observe(observation, vector_to_array(gram_sum).alias("gram")).drop(
                "gram"
            )
        )
        return _StoredFactors(
            stored_vectors, np.reshape(observation.get["gram"], (self.rank, self.rank))
        )

    def _store_given(self, vectors: DataFrame) -> _StoredFactors:
        return self._store(
            map_batches(
                vectors,
                with_gram_share,
                f"{vectors.schema.toNullable().toDDL()}, {_GRAM_SCHEMA}",
            )
        )

    def _random(self, side: _TiledPairs, seed: int) -> DataFrame:
        init_vectors = partial(random_vectors, rank=self.rank, seed=seed)

        def init_unsliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for batch in batches:
                for pairs in map(unseal, batch["pairs"]):
                    yield from (
                        init_vectors(decoded(chunk))
                        for chunk in iter_pair_batches(
                            pairs.select(["key", "partner_tile"])
                        )
                    )

        unsliced = map_partitions(
            side.tiles.filter(~side.is_slice), init_unsliced, side.vector_schema
        )
        if not side.has_slices:
            return unsliced
        routes = side.sliced_pairs.select("key", "partner_tile").distinct()
        return unsliced.unionByName(
            routes.groupBy("key").applyInArrow(
                lambda group: init_vectors(group), side.vector_schema
            )
        )

    def _slice(
        self,
        tiled: DataFrame,
        side: str,
        partner: str,
        hot_keys: DataFrame,
        max_pairs_per_key: int,
    ) -> DataFrame:
        """Redistribute the pairs of the `hot_keys` of `side` across the tiles reserved for slices.

        The most popular keys are all split by partner tile, so each partner vector is shuffled once for all
        of them. This is cheaper when a key's partner vectors in one tile are larger than its normal equations.
        """
        original_tile = col(f"{side}_tile")
        salt = assign_block(
            partner, ceil(col("count") * _SLICES_PER_TILE / max_pairs_per_key)
        )
        is_popular = col("count") > _VECTORS_PER_ROW * (self.rank + 1) * self.n_tiles
        tile_offset = when(is_popular, assign_block(partner, self.n_tiles)).otherwise(
            (original_tile + salt) % self.n_tiles
        )
        tile = coalesce(self.n_tiles + tile_offset, original_tile)
        return (
            skew_join(tiled, hot_keys, side, "left")
            .withColumn(f"{side}_tile", tile)
            .drop("count")
        )


def _serialize_tiles(
    tiled: DataFrame, side: str, partner: str, n_tiles: int
) -> DataFrame:
    """Serialize each tile of `side` into one binary `pairs` value. Rows are large, so each gets its own task and file."""

    def serialize_tile(tile_messages: pa.Table) -> pa.Table:
        return pa.table(
            {
                TILE: tile_messages[TILE][:1],
                "pairs": [serialize_rows(encode_and_sort_pairs(unpack(tile_messages)))],
            }
        )

    column_mapping = {
        side: "key",
        partner: "partner",
        f"{side}_tile": TILE,
        f"{partner}_tile": "partner_tile",
    }
    pairs = tiled.withColumnsRenamed(column_mapping)
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in pairs.dtypes if name != TILE
    )
    messages = map_batches(
        pairs, send_rows, f"{TILE} int, {array_fields}"
    ).repartitionById(n_tiles, TILE)
    return (
        messages.groupBy(TILE)
        .applyInArrow(serialize_tile, f"{TILE} int, pairs binary")
        .withColumn("side", lit(side))
    )


def _build_routing_table(pairs: DataFrame) -> DataFrame:
    """Map each key to the `tiles` that need its vector."""
    return pairs.groupBy("key").agg(collect_set("partner_tile").alias("tiles"))


def _sum_partial_systems(systems: DataFrame, rank: int) -> DataFrame:
    """Sum `terms` element-wise per key. Each equation row is summed separately to spread hot keys across tasks."""
    rows = transform(
        sequence(lit(0), lit(rank)), lambda i: F.slice("terms", i * rank + 1, rank)
    )
    return (
        systems.select("key", posexplode(rows).alias("place", "row"))
        .groupBy("key", "place")
        .agg(vector_to_array(Summarizer.sum(array_to_vector(col("row")))).alias("row"))
        .groupBy("key")
        .agg(
            flatten(sort_array(collect_list(struct("place", "row")))["row"]).alias(
                "terms"
            )
        )
    )
