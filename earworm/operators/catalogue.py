"""Map recordings to tracks and numeric track ids.

`tracks` is the raw table, which may have conflicting rows for a recording. A *catalogue* is that
table deduplicated to one track per recording, so that joining it never duplicates listens.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
)

from earworm.columns import CANONICAL, RECORDING, TRACK, TRACK_ID
from earworm.functions.identity import track_key
from earworm.operators.ranking import with_row_index
from earworm.operators.skew import skew_join
from earworm.sources.scratch import materialize

UPDATE_ORDER = ("updated_at", "update_id")


def with_track_key(tracks: DataFrame) -> DataFrame:
    return tracks.withColumn(TRACK, track_key())


def distinct_track_keys(tracks: DataFrame) -> DataFrame:
    """Return all distinct non-null track keys, including those of conflicting rows and rows with no recording."""
    return (
        tracks.select(track_key().alias(TRACK))
        .filter(col(TRACK).isNotNull())
        .distinct()
    )


def build_track_dictionary(tracks: DataFrame) -> DataFrame:
    """Assign each track key a deterministic `track_id`: its zero-based position in key order."""
    return with_row_index(distinct_track_keys(tracks), [TRACK], TRACK_ID)


def with_track_ids(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the `build_track_dictionary` ids to a small, materialized `chart`, counting keys to avoid a global sort."""
    chart_keys = sorted(row[0] for row in chart.select(TRACK).collect())
    bucket_index = size(
        F.filter(lit(chart_keys).cast("array<string>"), lambda key: key <= col(TRACK))
    )
    bucket_counts = dict(
        distinct_track_keys(tracks).groupBy(bucket_index).count().collect()
    )
    ids = lit(
        list(
            accumulate(
                bucket_counts.get(bucket, 0) for bucket in range(len(chart_keys))
            )
        )
    ).cast("array<bigint>")
    return chart.withColumn(TRACK_ID, get(ids, bucket_index - 1))


def build_sparse_track_dictionary(tracks: DataFrame) -> DataFrame:
    """Assign each track key a unique `track_id` without a global sort. Ids have gaps and vary between runs."""
    # Sort within partitions so that a retried task sees its keys in the same order and assigns the same ids.
    keys = distinct_track_keys(tracks).sortWithinPartitions(TRACK)
    return materialize(keys.withColumn(TRACK_ID, monotonically_increasing_id()))


def build_track_mapping(tracks: DataFrame) -> DataFrame:
    """Return the track key, recording and track id for each row of `tracks`. A null key gets a null id."""
    return skew_join(
        with_track_key(tracks).select(TRACK, RECORDING),
        build_track_dictionary(tracks),
        TRACK,
        "left",
    )


def known_recordings(tracks: DataFrame) -> DataFrame:
    return tracks.select(RECORDING).filter(col(RECORDING).isNotNull()).distinct()


def build_catalogue(tracks: DataFrame) -> DataFrame:
    """Deduplicate to one track per recording, keeping the smallest track key on conflict."""
    return (
        tracks.filter(col(RECORDING).isNotNull())
        .groupBy(RECORDING)
        .agg(F.min(track_key()).alias(TRACK))
    )


def build_catalogue_with_ids(tracks: DataFrame) -> DataFrame:
    """Build the catalogue with track ids from `build_track_dictionary`."""
    return skew_join(
        build_catalogue(tracks),
        build_track_dictionary(tracks),
        TRACK,
        profile=with_track_key(tracks),
    )


def build_catalogue_from_mapping(mapping: DataFrame) -> DataFrame:
    """Like `build_catalogue`, but from the saved output of `build_track_mapping`, keeping its track ids."""
    return (
        mapping.filter(col(RECORDING).isNotNull())
        .groupBy(RECORDING)
        .agg(F.min(TRACK).alias(TRACK), min_by(TRACK_ID, TRACK).alias(TRACK_ID))
    )


def build_catalogue_with_metadata(tracks: DataFrame) -> DataFrame:
    """Build the catalogue with the selected row's artist and track names, plus row and key counts per recording."""
    selected_row = F.min(struct(TRACK, "artist_name", "track_name"))
    return (
        with_track_key(tracks)
        .filter(col(RECORDING).isNotNull())
        .groupBy(RECORDING)
        .agg(
            selected_row.alias("winner"),
            count("*").alias("source_rows"),
            count_distinct(TRACK).alias("n_keys"),
        )
        .select(RECORDING, "winner.*", "source_rows", "n_keys")
    )


def attach_tracks(
    listens: DataFrame,
    catalogue: DataFrame,
    keep_unmatched: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join listens to their tracks. Unmatched listens are dropped, or get a null track if `keep_unmatched` is set."""
    return skew_join(
        listens, catalogue, RECORDING, "left" if keep_unmatched else "inner", profile
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each recording, with its track key. `updates` may be a streaming DataFrame."""
    payload_cols = [
        name for name in updates.columns if name not in (RECORDING, *UPDATE_ORDER)
    ]
    return with_track_key(
        updates.filter(col(RECORDING).isNotNull())
        .groupBy(RECORDING)
        .agg(F.max(struct(*UPDATE_ORDER, *payload_cols)).alias("latest"))
        .select(RECORDING, "latest.*")
    )


def updated_catalogue(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each recording's latest update. `before` holds the previous track, or null for a new recording."""
    latest = latest_updates(updates.select(RECORDING, CANONICAL, *UPDATE_ORDER))
    joined = catalogue.select(RECORDING, col(TRACK).alias("before")).join(
        latest, RECORDING, "full"
    )
    return joined.select(RECORDING, "before", coalesce(TRACK, "before").alias(TRACK))
