"""MLlib ALS backend for the collaborative model, selected with `solver: mllib`.

Produces factors of the same quality as the default solver. Suitable for data with fewer than 2**31 users
and tracks, where the vectors for any one track's listeners or any one user's tracks fit in a single task.
"""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earworm import limits
from earworm.columns import FEATURES, TRACK, USER
from earworm.operators.factors import Factors, iterations_per_checkpoint
from earworm.operators.matrix import (
    TRACK_IDX,
    USER_IDX,
    MatrixIndex,
    track_index,
    user_index,
)
from earworm.settings import CollaborativeSettings
from earworm.sources.scratch import (
    materialize,
    materialize_and_count,
    create_scratch_dir,
)

_MIN_PAIRS_PER_BLOCK = 2_000
_MAX_PAIRS_PER_BLOCK = 5_000_000
_MAX_CHECKPOINT_INTERVAL = 5
# Lower bounds on the interval between GC runs: in seconds, and as a multiple of the last run's duration.
_MIN_PAUSE, _PAUSE_PER_COLLECTION = 1.0, 20


def fit_with_mllib(
    matrix: DataFrame, strength_col: str, settings: CollaborativeSettings, seed: int
) -> Factors:
    spark = matrix.sparkSession
    pairs, n_pairs = materialize_and_count(
        matrix.filter(col(strength_col) > 0).select(USER, TRACK, strength_col)
    )
    if n_pairs == 0:
        null_features = lit(None).cast("array<float>").alias(FEATURES)
        return Factors(
            pairs.select(USER, null_features), pairs.select(TRACK, null_features)
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_dir(spark))

    # ALS assigns indexes to blocks round-robin, so indexing by frequency balances the load across blocks.
    index = MatrixIndex(user_index(pairs), track_index(pairs))
    n_blocks = limits.task_count(
        spark, n_pairs, _MIN_PAIRS_PER_BLOCK, _MAX_PAIRS_PER_BLOCK
    )
    checkpoint_interval = iterations_per_checkpoint(
        spark, n_pairs, settings.rank, settings.max_iter
    )
    als = ALS(
        implicitPrefs=True,
        rank=settings.rank,
        regParam=settings.reg_param,
        alpha=settings.alpha,
        maxIter=settings.max_iter,
        seed=seed,
        userCol=USER_IDX,
        itemCol=TRACK_IDX,
        ratingCol=strength_col,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        checkpointInterval=min(checkpoint_interval, _MAX_CHECKPOINT_INTERVAL),
    )
    with (
        _collecting_garbage(spark)
        if checkpoint_interval < settings.max_iter
        else nullcontext()
    ):
        model = als.fit(index.encode(pairs))

    def decode_ids(
        vectors: DataFrame, dictionary: DataFrame, index_col: str, key_col: str
    ) -> DataFrame:
        return materialize(
            vectors.withColumnRenamed("id", index_col)
            .join(dictionary, index_col)
            .select(key_col, FEATURES)
        )

    user_factors = decode_ids(model.userFactors, index.users, USER_IDX, USER)
    return Factors(
        user_factors, decode_ids(model.itemFactors, index.tracks, TRACK_IDX, TRACK)
    )


@contextmanager
def _collecting_garbage(spark: SparkSession) -> Iterator[None]:
    """Periodically trigger garbage collection in the driver JVM while the context is active.

    Emulates a short `spark.cleaner.periodicGC.interval`, which cannot be set on a running session.
    MLlib's checkpoints make the shuffle files of earlier iterations obsolete, but Spark only removes
    them once the objects that reference them have been garbage-collected.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        interval = _MIN_PAUSE
        while not stop_event.wait(interval):
            start = time.monotonic()
            spark._jvm.System.gc()
            interval = max(
                _MIN_PAUSE, _PAUSE_PER_COLLECTION * (time.monotonic() - start)
            )

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()
