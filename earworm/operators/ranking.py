"""Top-N ranking and row numbering that never sort a whole table or a skewed group in a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from earworm.columns import RANK, SCORE, SCORES, TRACK, TRACKS
from earworm.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows in `order` with a 1-based `rank`. The window runs over only those `n` rows."""
    return (
        df.orderBy(*order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order)).alias(RANK), "*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group in `order` with a 1-based `rank`.

    Each partition is limited to its top `n` per group before the shuffle, which keeps skewed groups
    small. Spark does this automatically up to a threshold; a larger `n` needs an explicit first pass.
    """

    def rank_and_limit(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn(RANK, rank).filter(col(RANK) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), [*keys, "_part"]
        ).drop("_part", RANK)
    return rank_and_limit(df, keys)


def explode_ranked_lists(ranked_lists: DataFrame) -> DataFrame:
    """Explode the `tracks` and `scores` arrays into one row per entry with its rank, track and score."""
    key_cols = [name for name in ranked_lists.columns if name not in (TRACKS, SCORES)]
    entries = ranked_lists.select(
        *key_cols, posexplode(arrays_zip(TRACKS, SCORES)).alias("position", "entry")
    )
    rank = col("position") + 1
    entry = col("entry")
    return entries.select(
        *key_cols,
        rank.alias(RANK),
        entry[TRACKS].alias(TRACK),
        entry[SCORES].alias(SCORE)
    )


def collect_ranked_lists(entries: DataFrame, *key_cols: str) -> DataFrame:
    """Collect ranked rows into arrays, reversing `explode_ranked_lists`. Ranks must have no gaps; the score is optional."""
    array_cols = {
        name: array_col
        for name, array_col in ((TRACK, TRACKS), (SCORE, SCORES))
        if name in entries.columns
    }
    ordered = entries.groupBy(*key_cols).agg(
        sort_array(collect_list(struct(RANK, *array_cols))).alias("entries")
    )
    return ordered.select(
        *key_cols,
        *(
            col("entries")[name].alias(array_col)
            for name, array_col in array_cols.items()
        )
    )


def with_row_index(df: DataFrame, order: SortOrder, index_col: str) -> DataFrame:
    """Add `index_col` with each row's 0-based position in `order`, which must have no ties.

    After a distributed sort, rows are numbered within each range partition and offset by the cumulative partition sizes.
    The sorted rows are materialized first because a second sort could choose different range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    local_index = col(index_col) % 2**_ROW_BITS
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )
    return sorted_df.withColumn(
        index_col, get(lit(offsets), partition_id) + local_index
    )
