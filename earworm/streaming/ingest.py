"""Ingest listens into a plain Parquet table partitioned by day."""

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, every, lit, xxhash64
from pyspark.sql.types import StructType

from earworm import limits
from earworm.columns import PLAYED_AT, PLAYED_ON, RECORDING, TRACK, USER
from earworm.operators.catalogue import attach_tracks
from earworm.operators.skew import find_hot_keys
from earworm.operators.validation import REASON, rejection_reason
from earworm.sources import files, tables
from earworm.sources.scratch import cached, materialize
from earworm.streaming.live_table import StreamingTable

_CLEAN_SCHEMA = f"{tables.LISTEN_SCHEMA}, {TRACK} string, {PLAYED_ON} date"
_IDENTITY = [USER, RECORDING, PLAYED_AT]
# Maximum number of late-arriving listens to broadcast; about 100 bytes each.
_MAX_LATE_LISTENS = 500_000
# Maximum number of candidate duplicate hashes to broadcast; about 30 bytes each.
_MAX_SUSPECTS = 2_000_000
# Bounds on the number of listens each task sorts and writes; about 200 bytes each.
_MIN_LISTENS_PER_TASK = 50_000
_MAX_LISTENS_PER_TASK = 500_000

# Row counts keyed by date string.
_DailyRowCounts = dict[str | None, int]


def _listen_date() -> Column:
    return col(PLAYED_AT).cast("date")


def _with_day_and_hash(listens_df: DataFrame) -> DataFrame:
    """Add a `day` string and a `hash` of the deduplication key that is independent of the input column types."""
    key_columns = (
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(tables.LISTEN_SCHEMA)
    )
    return listens_df.withColumns(
        {"day": _listen_date().cast("string"), "hash": xxhash64(*key_columns)}
    )


def _count_rows_by_day(df: DataFrame) -> _DailyRowCounts:
    return dict(df.groupBy("day").count().collect())


def _split_days_by_size(
    counts: _DailyRowCounts, max_rows: int
) -> tuple[list[str], list[str]]:
    """Return the smallest days whose combined row count fits within `max_rows`, and the remaining days."""
    days = sorted(counts, key=lambda day: (counts[day], day))
    split_index = sum(total <= max_rows for total in accumulate(map(counts.get, days)))
    return days[:split_index], days[split_index:]


class StreamingListens(StreamingTable):
    """Deduplicated valid listens in `<folder>/listens`. Invalid listens are quarantined with `reason` and `copies`.

    Duplicates always share a date, so each batch is checked only against the existing partitions
    for its dates. This detects arbitrarily late duplicates without keeping every listen in
    Spark's state store, and makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame):
        super().__init__(spark, folder)
        self.catalogue = catalogue
        self.path = f"{folder}/listens"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = _count_rows_by_day(_with_day_and_hash(batch_df))
        if find_hot_keys(batch_df, _IDENTITY):
            counted_df = materialize(
                batch_df.groupBy(*_IDENTITY).agg(count("*").alias("copies"))
            )
        else:
            counted_df = batch_df.select(
                *_IDENTITY, lit(1).cast("bigint").alias("copies")
            )
        df = attach_tracks(
            counted_df, self.catalogue, keep_unmatched=True, profile=batch_df
        )
        for existing_df in self._earlier(_with_day_and_hash(counted_df), counts):
            df = df.unionByName(existing_df, allowMissingColumns=True)
        # A single range shuffle by time co-locates duplicates, keeps small days in 1-2 files and splits large days.
        n_tasks = limits.task_count(
            self.spark,
            sum(counts.values()),
            _MIN_LISTENS_PER_TASK,
            _MAX_LISTENS_PER_TASK,
        )
        grouped = df.repartitionByRange(n_tasks, PLAYED_AT, USER, RECORDING).groupBy(
            RECORDING, USER, PLAYED_AT
        )
        is_new = every(col("copies").isNotNull()).alias("is_new")
        new_df = grouped.agg(
            F.sum("copies").alias("copies"), F.max(TRACK).alias(TRACK), is_new
        ).filter("is_new")
        with cached(
            new_df.withColumn(REASON, rejection_reason(require_time=True))
        ) as checked_df:
            rejected_df = checked_df.filter(col(REASON).isNotNull()).select(
                *_IDENTITY, REASON, "copies"
            )
            tables.save(rejected_df, f"{self.folder}/quarantine/batch={batch_id}")
            valid_df = checked_df.filter(col(REASON).isNull()).select(
                *_IDENTITY, TRACK, _listen_date().alias(PLAYED_ON)
            )
            valid_df.write.mode("append").parquet(
                self.path, partitionBy=PLAYED_ON, compression="zstd"
            )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_CLEAN_SCHEMA).parquet(self.path)

    def create(self, empty_df: DataFrame) -> None:
        if not files.exists(self.spark, self.path):
            self.spark.createDataFrame([], _CLEAN_SCHEMA).write.parquet(
                self.path, partitionBy=PLAYED_ON
            )

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def _earlier(
        self, hashed_df: DataFrame, counts: _DailyRowCounts
    ) -> Iterator[DataFrame]:
        """Yield a superset of the existing listens duplicated in `hashed_df`, listing only its date partitions.

        Existing partitions are semi-joined with broadcast hashes to avoid shuffling their listens. For the days
        with the fewest batch rows (late-arriving data), all batch hashes are broadcast. For high-volume days, a
        hash-only join first narrows them to candidate duplicates. Only days re-sent in bulk are returned in full.
        """
        overlap_counts = {
            day: n
            for day, n in counts.items()
            if day and files.exists(self.spark, self._folder_of(day))
        }
        late_days, large_days = _split_days_by_size(overlap_counts, _MAX_LATE_LISTENS)
        if late_days:
            yield self._saved_like(hashed_df, late_days)
        if not large_days:
            return
        hashes_df = hashed_df.filter(col("day").isin(large_days)).select("day", "hash")
        matches_df = materialize(
            hashes_df.join(
                _with_day_and_hash(self._saved(large_days)).select("hash"),
                "hash",
                "semi",
            )
        )
        broadcast_days, resent_days = _split_days_by_size(
            _count_rows_by_day(matches_df), _MAX_SUSPECTS
        )
        if broadcast_days:
            yield self._saved_like(matches_df, broadcast_days)
        if resent_days:
            yield self._saved(resent_days)

    def _saved_like(self, df: DataFrame, days: list[str]) -> DataFrame:
        hashes_df = df.filter(col("day").isin(days)).select("hash")
        return (
            _with_day_and_hash(self._saved(days))
            .join(broadcast(hashes_df), "hash", "semi")
            .select(*_IDENTITY)
        )

    def _saved(self, days: list[str]) -> DataFrame:
        return self.spark.read.schema(tables.LISTEN_SCHEMA).parquet(
            *map(self._folder_of, days)
        )

    def _folder_of(self, day: str) -> str:
        return f"{self.path}/{PLAYED_ON}={day}"
