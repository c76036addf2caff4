"""Helpers for applying a NumPy kernel to each tile of a large matrix."""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    pmod,
    when,
    xxhash64,
)

from earworm import limits

TILE = "tile"
PASSES = "passes"
READERS = "readers"

# Each tile reads its group's entire shuffle partition, so larger groups save disk but increase network I/O.
_MAX_TILES_PER_GROUP = 4
# Above this tile count, adjacent tiles rarely need the same row.
_MAX_GROUPED_TILES = 128


def assign_block(key: Column | str, n_blocks: Column | int) -> Column:
    """Hash a key to a zero-based block index."""
    return pmod(xxhash64(key), lit(n_blocks)).cast("int")


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def get_tile_group_size(n_tiles: int) -> int:
    """Return the number of adjacent tiles that should share one shuffled copy of a row."""
    return (
        max(1, min(_MAX_TILES_PER_GROUP, n_tiles // 2))
        if n_tiles <= _MAX_GROUPED_TILES
        else 1
    )


def repartition_by_tile(
    df: DataFrame, n_tiles: int, tile: Column | str = TILE
) -> DataFrame:
    """Assign tiles to partitions round-robin by the int column `tile`; hashing so few keys would leave tasks idle.

    The partition count is capped at the session's parallelism, beyond which a task processes several tiles in sequence.
    """
    max_partitions = max(
        limits.shuffle_partitions(df.sparkSession), limits.cores(df.sparkSession)
    )
    return df.repartitionById(min(n_tiles, max_partitions), tile)


def group_by_tile(df: DataFrame, n_tiles: int) -> GroupedData:
    return repartition_by_tile(df, n_tiles).groupBy(TILE)


def repartition_by_tile_group(
    df: DataFrame, n_tiles: int, group_size: int
) -> DataFrame:
    """Repartition like `repartition_by_tile`, allowing a row to go to multiple tiles.

    A row goes to `tile` + i for each set bit i of the `readers` bitmask, or only to `tile` if the mask is null.
    Each group holds `group_size` consecutive tiles, starting at 0, and a row's tiles must all be in the same
    group. The row is shuffled once, and each tile's task selects its rows from the group's partition.
    """
    group_start = col(TILE) - col(TILE) % group_size
    grouped = repartition_by_tile(
        df, math.ceil(n_tiles / group_size), (group_start / group_size).cast("int")
    )
    reader_mask = call_function(
        "shiftleft", coalesce(READERS, lit(1)), col(TILE) - group_start
    )

    def select_tile_rows(offset: int) -> DataFrame:
        # Use explode because a filter would be pushed below the shuffle, preventing exchange reuse across tiles.
        tile = explode(
            when(getbit(reader_mask, lit(offset)) == 1, array(group_start + offset))
        )
        return grouped.withColumn(TILE, tile).drop(READERS)

    return reduce(
        lambda acc, tile_rows: acc.union(tile_rows),
        map(select_tile_rows, range(group_size)),
    )


def stream_past(
    buffered: DataFrame,
    streamed: DataFrame,
    n_tiles: int,
    kernel: Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]],
    schema: str,
    group_size: int = 1,
) -> DataFrame:
    """Apply `kernel` per tile, loading all `buffered` rows into memory and `streamed` rows one batch at a time.

    If `group_size` exceeds 1, one side must have a `readers` bitmask; see `repartition_by_tile_group`.
    """

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, bool], pa.Table]]:
        for batch in filter(len, batches):
            tile_side_keys = 2 * batch[TILE].to_numpy().astype(np.int64) + np.asarray(
                batch[PASSES]
            )
            for key, start, size in zip(
                *np.unique(tile_side_keys, return_index=True, return_counts=True)
            ):
                yield divmod(key, 2), pa.table(batch.slice(start, size))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_tile = buffered_rows = None
        for (tile, is_streamed), group in groupby(
            split_batches(batches), key=lambda item: item[0]
        ):
            tables = (rows for _, rows in group)
            if not is_streamed:
                buffered_tile = tile
                buffered_rows = pa.concat_tables(tables)
            elif tile == buffered_tile:
                for result in kernel(buffered_rows, tables):
                    yield from result.to_batches()

    sides = buffered.withColumn(PASSES, lit(False)), streamed.withColumn(
        PASSES, lit(True)
    )
    combined = sides[0].unionByName(sides[1], allowMissingColumns=True)
    tiled = (
        repartition_by_tile_group(combined, n_tiles, group_size)
        if group_size > 1
        else repartition_by_tile(combined.drop(READERS), n_tiles)
    )
    return tiled.sortWithinPartitions(TILE, PASSES).mapInArrow(apply_kernel, schema)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each partition without a shuffle. It consumes Arrow batches and yields Arrow tables."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in filter(len, kernel(filter(len, batches))):
            yield from result.to_batches()

    return df.mapInArrow(apply_kernel, schema)


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply `kernel` to each non-empty Arrow batch of `df` without a shuffle."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from kernel(batch).to_batches()

    return df.mapInArrow(apply_kernel, schema)
