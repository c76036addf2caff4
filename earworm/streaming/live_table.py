"""Base classes for streaming tables, covering checkpointing, storage and idempotent batch replay."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earworm.sources.keyed_table import KeyedTable, Aggregations
from earworm.sources.scratch import temporary_tables

# Number of superseded table versions to retain for readers that are still using them.
RETAINED_VERSIONS = 32


class StreamingTable(ABC):
    """A table in `folder` that is updated from a stream. Restarting with the same `folder` resumes the stream.

    The checkpoint is stored alongside the table because neither is valid without the other.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose new or updated rows form each micro-batch."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent because Spark replays interrupted batches."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def create(self, empty_df: DataFrame) -> None:
        """Create the table from an empty batch if it does not exist."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing keyword arguments to `DataStreamWriter.trigger`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                self.process(batch_df, batch_id)

        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, stop, and return the table, which may be empty."""
        self.start(stream_df, availableNow=True).awaitTermination()
        self.create(self.changes(self.spark.createDataFrame([], stream_df.schema)))
        return self.read()


class StreamingKeyedTable(StreamingTable):
    """A streaming table with one row per distinct combination of `keys`.

    Each batch commits its final write to `table` under the batch's label. A replay therefore either finds
    the label and is skipped, or sees the table as it was before the batch.
    """

    keys: Sequence[str]
    totals: Aggregations | None = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.side_table("table", self.keys, self.totals)

    def side_table(
        self, name: str, keys: Sequence[str], totals: Aggregations | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            keys,
            totals=totals,
            retained=RETAINED_VERSIONS,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply an uncommitted batch. The final write must go to `table` under `label`."""
        self.table.upsert(batch_df, label)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.table.contains(label):
            # Spark's state store only advances if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, label)

    def create(self, empty_df: DataFrame) -> None:
        if not self.table.exists():
            self.apply(empty_df, "empty")

    def read(self) -> DataFrame:
        return self.table.read()
