"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Here the
dimension is usually an aggregate on the join key, so hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from earworm import limits

SALT = "_salt"
SLICES = "_slices"

_SAMPLED_ROWS_PER_HOT_KEY = 100


def is_broadcastable(df: DataFrame, n_partitions: int = 1) -> bool:
    """Return whether the optimizer's size estimate for `df`, divided by `n_partitions`, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold * n_partitions
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small data before it expands, with an explicit partition count so that Spark does not coalesce it."""
    return df.repartition(limits.shuffle_partitions(df.sparkSession), *keys)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. `slices` maps each key's hash to its number of salt buckets.

    There are at most as many hot keys as shuffle partitions, and at most three times that many buckets.
    """

    keys: Sequence[str]
    slices: dict[int, int]
    rows_per_slice: float

    def __bool__(self) -> bool:
        return bool(self.slices)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the `SLICES` column with the key's salt bucket count, which is 1 for keys that are not hot."""
        hashes = pa.array(self.slices.keys(), pa.int64())
        counts = pa.array(self.slices.values(), pa.int32())
        hot_keys = broadcast(
            df.sparkSession.createDataFrame(
                pa.table({"_key_hash": hashes, SLICES: counts})
            )
        )
        joined = df.join(hot_keys, xxhash64(*self.keys) == col("_key_hash"), "left")
        return joined.select(*df.columns, coalesce(SLICES, lit(1)).alias(SLICES))

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add `SALT`, assigning each row to one of its key's salt buckets.

        Hashing the partition id spreads identical rows across buckets. Unlike a random salt it is
        deterministic, so a task retry neither drops nor duplicates rows.
        """
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), col(SLICES)).cast(
            "int"
        )
        return self.mark(df).select(
            *df.columns, when(col(SLICES) > 1, salt).otherwise(0).alias(SALT)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add `SALT`, replicating each row once per salt bucket of its key."""
        salts = explode(sequence(lit(0), col(SLICES) - 1))
        return self.mark(df).select(*df.columns, salts.alias(SALT))


_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], HotKeys]] = (
    WeakKeyDictionary()
)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys, including null, have more rows than `spark.earworm.hotKeyRows`.

    The sample only affects partitioning, never results. A key outside the most frequent few has
    fewer rows than an average partition, so it needs no salting.
    Even small files are sampled, since any number of duplicate rows compress to almost nothing.
    The result is cached for the lifetime of `df`, so a run samples each table once per join key.
    """
    cached = _hot_keys_cache.setdefault(df, {})
    if tuple(keys) not in cached:
        cached[tuple(keys)] = _sample_hot_keys(df, keys)
    return cached[tuple(keys)]


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    spark = df.sparkSession
    threshold = limits.HOT_KEY_ROWS.of(spark)
    n_partitions = limits.shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .agg((count("*") / fraction).alias("rows"))
        .filter(col("rows") > threshold)
        .orderBy(desc("rows"))
        .take(n_partitions)
    )
    rows_per_bucket = max(
        threshold, sum(key.rows for key in top_keys) / (2 * n_partitions)
    )
    bucket_counts = {
        key.key_hash: math.ceil(key.rows / rows_per_bucket)
        for key in top_keys
        if key.rows > rows_per_bucket
    }
    return HotKeys(keys, bucket_counts, rows_per_bucket)


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Join `facts`, which may have hot keys, to `dimension`, which has few rows per key.

    `how` is inner, left, left_semi or left_anti. A small dimension is broadcast. Otherwise both sides
    are shuffled and hot keys are salted. If `facts` is expensive to compute twice, pass `profile` to
    sample for hot keys instead: a table with at least one of the join keys and the same skew.

    Set `bulky` if the dimension is far larger in memory than on disk, to force a sort-merge join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    profile = facts if profile is None else profile

    def with_join_hint(df: DataFrame) -> DataFrame:
        if bulky:
            return df.hint("merge")
        # If a partition of the dimension fits in memory, a shuffle hash join avoids sorting the fact table.
        fits_in_memory = is_broadcastable(
            dimension, limits.shuffle_partitions(facts.sparkSession)
        )
        return df.hint("shuffle_hash") if fits_in_memory else df

    if not bulky and is_broadcastable(dimension):
        joined = facts.join(broadcast(dimension), join_keys, how)
    elif hot_keys := find_hot_keys(
        profile, [key for key in join_keys if key in profile.columns]
    ):
        joined = (
            hot_keys.scatter(facts)
            .join(
                with_join_hint(hot_keys.replicate(dimension)), [*join_keys, SALT], how
            )
            .drop(SALT)
        )
    else:
        joined = facts.join(with_join_hint(dimension), join_keys, how)
    return joined.select(
        *facts.columns, *(name for name in joined.columns if name not in facts.columns)
    )
