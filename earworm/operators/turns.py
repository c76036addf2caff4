"""Run large transformations one chunk of keys at a time, so only that chunk's shuffle files are on disk."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32

from earworm import limits
from earworm.operators.tiles import assign_block
from earworm.sources.scratch import materialize_parts

# Each chunk rescans the input tables, so cap the chunk count regardless of input size.
_MAX_TURNS = 8


def run_in_chunks(
    transform: Callable[..., DataFrame], key: str, n_rows: int, *tables: DataFrame
) -> DataFrame:
    """Run `transform(*tables)` in chunks split by `key` and materialize the result.

    `transform` must process each key independently. `n_rows` is the estimated total number of rows it shuffles.
    """
    spark = tables[0].sparkSession
    n_chunks = min(_MAX_TURNS, math.ceil(n_rows / limits.ROWS_PER_PASS.of(spark)))
    if n_chunks <= 1:
        return materialize_parts(spark, partial(transform, *tables))
    # Cast to string so keys hash consistently across types. CRC32 keeps chunks independent of tiles and partitions.
    chunk_id = assign_block(crc32(col(key).cast("string")), n_chunks)
    chunks = (
        [table.filter(chunk_id == index) for table in tables]
        for index in range(n_chunks)
    )
    return materialize_parts(spark, *(partial(transform, *chunk) for chunk in chunks))
