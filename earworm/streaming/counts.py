"""Streaming charts and the streaming interaction matrix.

Each micro-batch is aggregated independently with the batch operators, so its hot keys are pre-aggregated
or split. The counts are then appended to a table of running totals. There is no watermark, so
late-arriving listens are always counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from earworm.columns import LISTENS, PLAYED_AT, PLAYED_ON, RANK, TRACK, USER
from earworm.operators.catalogue import attach_tracks
from earworm.operators.popularity import (
    popularity_sort_order,
    top_tracks_by_listens,
    play_counts,
)
from earworm.operators.ranking import top_n_per_group
from earworm.streaming.live_table import StreamingKeyedTable


class StreamingInteractionMatrix(StreamingKeyedTable):
    """Listen count and latest listen time per user-track pair.

    Each batch writes only its own pairs, without reading existing rows.
    """

    keys = (USER, TRACK)
    totals = {LISTENS: F.sum, "last_listen": F.max}

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame):
        super().__init__(spark, folder)
        self.catalogue = catalogue

    def apply(self, batch_df: DataFrame, label: str) -> None:
        grouped = attach_tracks(
            batch_df.filter(col(USER).isNotNull()), self.catalogue
        ).groupBy(USER, TRACK)
        self.table.upsert(
            grouped.agg(
                count("*").alias(LISTENS), F.max(PLAYED_AT).alias("last_listen")
            ),
            label,
        )


class _IncrementalCharts(StreamingKeyedTable):
    """Base class for incrementally updated top-N charts.

    Counts only increase, so the only candidates are tracks in the previous chart and tracks whose counts changed.
    """

    by: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, folder: str, catalogue: DataFrame, length: int
    ):
        super().__init__(spark, folder)
        self.counts = self.side_table("counts", [*self.by, TRACK], {LISTENS: F.sum})
        self.catalogue = catalogue
        self.length = length

    def _contenders(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Update the counts and return current `listens` and a `changed` flag for tracks in the batch or chart."""
        self.counts.upsert(play_counts(batch_df, self.catalogue, *self.by), label)
        changed_keys_df = self.counts.written(label).select(*self.by, TRACK)
        updated_df = self.counts.rows_of(changed_keys_df).withColumn(
            "changed", lit(True)
        )
        if not self.table.exists():
            return updated_df
        union_df = updated_df.unionByName(
            self.table.read().drop(RANK).withColumn("changed", lit(False))
        )
        return union_df.groupBy(*self.by, TRACK).agg(
            F.max(LISTENS).alias(LISTENS), F.max("changed").alias("changed")
        )


class StreamingChart(_IncrementalCharts):
    """Top tracks by cumulative listen count, overwritten after every batch."""

    keys = (RANK,)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.replace(
            top_tracks_by_listens(
                self._contenders(batch_df, label).drop("changed"), self.length
            ),
            label,
        )


class StreamingDailyCharts(_IncrementalCharts):
    """Top tracks per listen date. Each batch replaces only the charts for the affected dates."""

    keys = (PLAYED_ON, RANK)
    by = (PLAYED_ON,)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col(PLAYED_AT).isNotNull()).withColumn(
            PLAYED_ON, col(PLAYED_AT).cast("date")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        top_df = top_n_per_group(
            self._contenders(batch_df, label),
            [PLAYED_ON],
            popularity_sort_order(),
            self.length,
        )
        updated_df = top_df.withColumn(
            "touched", F.max("changed").over(Window.partitionBy(PLAYED_ON))
        ).filter("touched")
        self.table.upsert(updated_df.select(PLAYED_ON, RANK, TRACK, LISTENS), label)
