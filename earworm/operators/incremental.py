"""Incremental updates to the persisted track mapping and interaction matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from earworm.columns import CANONICAL, LISTENS, RECORDING, TRACK, TRACK_ID, USER
from earworm.operators.catalogue import (
    UPDATE_ORDER,
    build_catalogue,
    latest_updates,
    build_track_dictionary,
    updated_catalogue,
)
from earworm.operators.ranking import with_row_index
from earworm.operators.skew import skew_join
from earworm.sources.keyed_table import KeyedTable
from earworm.sources.scratch import materialize, materialize_and_count

_INITIAL = "initial"


def batch_fingerprint(df: DataFrame) -> str:
    """Return a content-based batch id, so that a batch is recognised even if it was copied or rewritten."""
    count, checksum = df.agg(
        F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{count}_{int(checksum or 0) % 2**64:016x}"


class MappingStore:
    """Persisted mapping from each recording to its track and a stable track id.

    `keys` holds every id ever assigned, so ids are never reused. It is written before `recordings`: if a
    job fails between the two writes, readers see the previous mapping and a rerun picks up the assigned ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.keys = KeyedTable(spark, f"{path}/keys", [TRACK])
        self.recordings = KeyedTable(spark, f"{path}/recordings", [RECORDING])

    def initialise(self, tracks: DataFrame) -> None:
        """Write the initial mapping from the raw catalogue, unless a mapping already exists."""
        if self.recordings.exists():
            return
        self.keys.replace(build_track_dictionary(tracks), _INITIAL)
        null_update = lit(None).cast(
            "struct<updated_at: timestamp_ntz, update_id: bigint>"
        )
        catalogue = build_catalogue(tracks).withColumns(
            {"first_track": col(TRACK), "last_update": null_update}
        )
        self.recordings.replace(skew_join(catalogue, self.keys.read(), TRACK), _INITIAL)

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        """Upsert a batch of updates, skipping any that are not newer than the recording's last applied update."""
        latest = latest_updates(updates.select(RECORDING, CANONICAL, *UPDATE_ORDER))
        existing = self.recordings.read().select(
            RECORDING, "first_track", col("last_update").alias("applied")
        )
        changes, n_changes = materialize_and_count(
            latest.select(RECORDING, TRACK, struct(*UPDATE_ORDER).alias("last_update"))
            .join(existing, RECORDING, "left")
            .filter(col("applied").isNull() | (col("last_update") > col("applied")))
            .drop("applied")
        )
        if n_changes == 0:
            return
        keys = self.keys.read()
        new_keys = with_row_index(
            changes.select(TRACK).distinct().join(keys, TRACK, "left_anti"),
            [TRACK],
            TRACK_ID,
        )
        self.keys.upsert(
            new_keys.withColumn(
                TRACK_ID, col(TRACK_ID) + keys.select(F.count("*")).scalar()
            ),
            batch_id,
        )
        self.recordings.upsert(skew_join(changes, self.keys.read(), TRACK), batch_id)

    def read(self) -> DataFrame:
        """Return the mapping, with each recording's `outcome` relative to the initial catalogue."""
        outcome = (
            when(col("first_track").isNull(), "inserted")
            .when(col("first_track") != col(TRACK), "rekeyed")
            .otherwise("unchanged")
        )
        return self.recordings.read().select(
            RECORDING, TRACK, TRACK_ID, outcome.alias("outcome")
        )


class MatrixStore:
    """Persisted interaction matrix. Merges are idempotent: each batch id is applied at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [USER, TRACK], totals={LISTENS: F.sum})

    def merge(self, counts: DataFrame, batch_id: str) -> None:
        """Upsert `counts`, incrementing existing pairs and inserting new ones. No other pair is read or rewritten."""
        self.table.upsert(counts, batch_id)

    def read(self, counts: DataFrame) -> DataFrame:
        """Return the matrix with the contribution of the batch `counts` as `added`, regardless of when it was merged."""
        added = counts.withColumnRenamed(LISTENS, "added")
        return self.table.read().join(added, [USER, TRACK], "left").fillna(0, "added")


def rekey_corrections(
    listens: DataFrame, catalogue: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the matrix cells changed by `updates`, with their counts before and after.

    Only tracks that gain or lose a recording can change, so only their listens are counted.
    """
    recordings = materialize(
        updated_catalogue(catalogue, updates).withColumnRenamed(TRACK, "after")
    )
    track_keys = array_compact(array_distinct(array("before", "after")))
    memberships = recordings.withColumn(TRACK, explode(track_keys))
    affected_tracks = (
        memberships.filter(~col("before").eqNullSafe(col("after")))
        .select(TRACK)
        .distinct()
    )
    membership_flags = [
        col(version).eqNullSafe(col(TRACK)).alias(version)
        for version in ("before", "after")
    ]
    affected = materialize(
        skew_join(memberships, affected_tracks, TRACK, "left_semi").select(
            RECORDING, TRACK, *membership_flags
        )
    )
    return (
        skew_join(
            listens.filter(col(USER).isNotNull()).select(USER, RECORDING),
            affected,
            RECORDING,
        )
        .groupBy(USER, TRACK)
        .agg(
            count_if("before").alias("listens_before"),
            count_if("after").alias("listens_after"),
        )
        .filter(col("listens_before") != col("listens_after"))
    )
