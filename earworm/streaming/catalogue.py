"""Maintain the latest state of each recording from out-of-order updates."""

from pyspark.sql import DataFrame

from earworm.columns import CANONICAL, RECORDING, TRACK
from earworm.operators.catalogue import latest_updates
from earworm.streaming.live_table import StreamingKeyedTable


class StreamingCatalogue(StreamingKeyedTable):
    """One row per updated recording. The state store holds the latest update, so stale updates are ignored."""

    keys = (RECORDING,)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return latest_updates(stream_df).select(
            RECORDING,
            "update_id",
            CANONICAL,
            TRACK,
            "artist_name",
            "track_name",
            "updated_at",
        )
