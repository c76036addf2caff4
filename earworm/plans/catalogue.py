"""Jobs that resolve recordings to tracks and assign numeric track ids."""

from pyspark.sql import DataFrame, SparkSession

from earworm.columns import CANONICAL, RECORDING
from earworm.operators import catalogue, identity
from earworm.operators.incremental import MappingStore, batch_fingerprint
from earworm.plans.run import JobContext, SettingsSource
from earworm.sources import tables


def track_key(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Add a track key to each catalogue row: the canonical id, or the recording id if unresolved.

    Returns all rows of `tracks`, including conflicting ones, with `track_string_id` added.
    """
    return catalogue.with_track_key(JobContext(spark, source).tracks)


def preprocess_track_mapping(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Save the track key and numeric id of each catalogue row, overwriting any existing mapping.

    Writes `track_key_mapping.parquet` and returns it: `track_string_id`, `recording_msid` and
    `track_id` for each input row. The ids match `track_id_dense`; rows with a null key get a null id.
    """
    ctx = JobContext(spark, source)
    return tables.save(catalogue.build_track_mapping(ctx.tracks), ctx.mapping_path)


def track_id_dense(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Assign consecutive zero-based ids in track key order, so ids are consistent across runs and models.

    Returns `track_string_id` and `track_id` for every catalogue key, including those dropped by conflict resolution.
    """
    return catalogue.build_track_dictionary(JobContext(spark, source).tracks)


def track_id_sparse(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Assign unique ids to track keys at minimal cost, for one-off uses that do not need consecutive ids.

    Returns `track_string_id` and `track_id`. The ids are not stable across runs.
    """
    return catalogue.build_sparse_track_dictionary(JobContext(spark, source).tracks)


def apply_track_mapping(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Save the track mapping and join it to the training listens, for tools that need numeric ids.

    Returns each listen exactly once, with `track_string_id` and `track_id`; both are null if unmatched.
    """
    ctx = JobContext(spark, source)
    mapping = tables.save(catalogue.build_track_mapping(ctx.tracks), ctx.mapping_path)
    return catalogue.attach_tracks(
        ctx.train, catalogue.build_catalogue_from_mapping(mapping), keep_unmatched=True
    )


def clean_tracks(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Deduplicate the catalogue to one row per recording, with counts that identify conflicts.

    Returns the recording, its selected `track_string_id`, the artist and track names from a row with that key,
    `source_rows` and `n_keys`. More than one key indicates a conflict that needs manual review.
    """
    return catalogue.build_catalogue_with_metadata(JobContext(spark, source).tracks)


def track_mapping_upsert(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Upsert catalogue updates into the saved mapping, preserving existing ids so trained models remain valid.

    The first run initializes `live_track_mapping` from `tracks`. Each recording then takes the
    key from its latest update, and new keys get the next available ids. Returns every recording with its key,
    id and `outcome`: inserted, rekeyed or unchanged.
    """
    ctx = JobContext(spark, source)
    store = MappingStore(spark, ctx.output("live_track_mapping"))
    store.initialise(ctx.tracks)
    updates = ctx.table("track_updates")
    store.apply(
        updates,
        batch_fingerprint(
            updates.select(RECORDING, CANONICAL, *catalogue.UPDATE_ORDER)
        ),
    )
    return store.read()


def resolve_tracks_by_name(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Suggest canonical ids for unresolved recordings by matching resolved recordings on artist and title.

    Accepting a suggestion attributes both recordings' listens to one track. Matching ignores case, whitespace
    and Unicode normalization form. Returns the number of `candidates` per unresolved recording, and
    `suggested_mbid` if there is exactly one.
    """
    return identity.suggest_canonical_ids(JobContext(spark, source).tracks)


def track_identity_clusters(spark: SparkSession, source: SettingsSource) -> DataFrame:
    """Find connected components of recordings linked by past or current canonical ids, to detect identity conflicts.

    Returns each recording with `cluster_msid` (the smallest recording id in its cluster) and `cluster_size`. An
    unusually large cluster suggests that an incorrect id is linking different songs.
    """
    ctx = JobContext(spark, source)
    id_columns = (RECORDING, CANONICAL)
    return identity.identity_clusters(
        ctx.tracks.select(*id_columns).union(
            ctx.table("track_updates").select(*id_columns)
        )
    )
