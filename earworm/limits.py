"""Per-task workload limits.

These are Spark properties rather than job settings because they depend on executor size.
They control how work is partitioned and never affect the result.
"""

import math
from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key with more rows than this is split across several tasks in joins and running counts.
HOT_KEY_ROWS = Limit("spark.earworm.hotKeyRows", 250_000)
# User-track pairs per task in matrix factorisation; 200 to 450 bytes each at rank 100.
PAIRS_PER_TILE = Limit("spark.earworm.pairsPerTile", 1_750_000)
# A user or track with more pairs than this, or than fit in a tile, has its equations built by several tasks.
PAIRS_PER_KEY = Limit("spark.earworm.pairsPerKey", 500_000)
# Shuffle file budget for a fit. Caps the number of iterations between shuffle cleanups; at least one always runs.
FIT_SHUFFLE_BYTES = Limit("spark.earworm.fitShuffleBytes", 2_000_000_000)
# Maximum tile count at which a factorisation exchanges partial Gram matrices (80 kB each at rank 100) all-to-all.
MAX_CHAINED_TILES = Limit("spark.earworm.chainedTiles", 128)
# Track vectors per task when scoring users; about 2 kB each at rank 100.
VECTORS_PER_BLOCK = Limit("spark.earworm.vectorsPerBlock", 200_000)
# Listening history entries per task when counting shared listeners; about 20 bytes each.
HISTORY_ENTRIES_PER_TILE = Limit("spark.earworm.historyEntriesPerTile", 12_000_000)
# Joins with more listens or list entries than this are split by key into up to eight passes.
ROWS_PER_PASS = Limit("spark.earworm.rowsPerTurn", 2_000_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return the task count for `n_rows`, as a multiple of the core count where the per-task row bounds allow."""
    min_tasks = math.ceil(n_rows / max_rows)
    waves = math.ceil(min_tasks / cores(spark))
    return max(1, min_tasks, min(waves * cores(spark), n_rows // min_rows))
