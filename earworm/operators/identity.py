"""Entity resolution for recordings that the catalogue lists separately but are probably the same track."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from earworm.columns import CANONICAL, RECORDING
from earworm.functions.identity import normalize_name, linking_id
from earworm.operators.graphs import COMPONENT, NODE, connected_components
from earworm.operators.skew import skew_join
from earworm.sources.scratch import materialize, materialize_and_count


def identity_clusters(df: DataFrame) -> DataFrame:
    """Cluster recordings that are linked by canonical ids, directly or transitively.

    The graph's nodes are canonical ids, and only recordings with multiple ids contribute edges. This
    keeps the graph small: an id is a single node regardless of how many recordings share it.
    """
    links = df.filter(col(RECORDING).isNotNull()).select(RECORDING, linking_id())
    min_id = F.min(CANONICAL)
    max_id = F.max(CANONICAL)
    recordings = materialize(
        links.groupBy(RECORDING).agg(
            min_id.alias(NODE), (min_id != max_id).alias("is_bridge")
        )
    )
    bridges = recordings.filter("is_bridge").select(RECORDING, NODE)
    components = connected_components(
        skew_join(links, bridges, RECORDING), CANONICAL, NODE
    )

    # A recording without a canonical id is a singleton cluster, even if its own id collides with a canonical id.
    cluster = struct(
        col(NODE).isNull().alias("alone"),
        coalesce(COMPONENT, NODE, RECORDING).alias("name"),
    )
    members = materialize(
        skew_join(recordings, components, NODE, "left").select(
            RECORDING, cluster.alias("cluster")
        )
    )
    aggregates = F.min(RECORDING).alias("cluster_msid"), count("*").alias(
        "cluster_size"
    )
    return skew_join(
        members, members.groupBy("cluster").agg(*aggregates), "cluster"
    ).drop("cluster")


def suggest_canonical_ids(tracks: DataFrame) -> DataFrame:
    """Count the canonical ids matching each unresolved recording's artist and title, and suggest the id if unique.

    Ids are aggregated per name before the join, which avoids a many-to-many join on common names.
    Names can be long, so they are hashed before the shuffle.
    """
    full_name = concat(
        normalize_name("artist_name"), lit("\n"), normalize_name("track_name")
    )
    hashed = materialize(
        tracks.select(
            RECORDING, linking_id(), unhex(sha2(full_name, 256)).alias("name")
        )
    )
    resolved = hashed.filter(col(CANONICAL).isNotNull())
    candidate_ids = (
        resolved.filter(col("name").isNotNull()).select("name", CANONICAL).distinct()
    )
    per_name = candidate_ids.groupBy("name").agg(
        count("*").alias("ids"), F.min(CANONICAL).alias(CANONICAL)
    )

    without_id = hashed.filter(
        col(RECORDING).isNotNull() & col(CANONICAL).isNull()
    ).select(RECORDING, "name")
    unresolved = skew_join(
        without_id, resolved.select(RECORDING).distinct(), RECORDING, "left_anti"
    ).distinct()
    matches = materialize(
        skew_join(unresolved, per_name, "name", "left", profile=without_id)
    )

    is_matched = col("ids").isNotNull()
    hash_parts = [
        bit_xor(when(is_matched, xxhash64(lit(part), "name"))).alias(part)
        for part in ("low", "high")
    ]
    per_recording = matches.groupBy(RECORDING).agg(
        F.max(when(is_matched, struct("ids", "name", CANONICAL))).alias("main"),
        # If a recording matches on multiple names, identify that set of names by a 128-bit hash.
        when(count("ids") > 1, struct(*hash_parts)).alias("names"),
    )
    recordings, n_multi_name = materialize_and_count(
        per_recording, col("names").isNotNull()
    )
    candidate_count = coalesce("main.ids", lit(0))
    if n_multi_name:
        recordings = skew_join(
            recordings,
            _count_additional_ids(
                recordings, matches.filter(is_matched), candidate_ids
            ),
            "names",
            "left",
        )
        candidate_count += coalesce("further_ids", lit(0))
    suggested_id = when(candidate_count == 1, col("main")[CANONICAL])
    return recordings.select(
        RECORDING,
        candidate_count.alias("candidates"),
        suggested_id.alias("suggested_mbid"),
    )


def _count_additional_ids(
    recordings: DataFrame, matches: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """For each set of multiple `names`, count the ids not covered by its main name (the one with the most ids).

    Each set is computed from one representative recording. The main name's ids are only used in an anti join.
    """
    representatives = (
        recordings.filter(col("names").isNotNull())
        .groupBy("names", col("main.name").alias("main_name"))
        .agg(F.min(RECORDING).alias(RECORDING))
    )
    other_names = skew_join(
        matches.select(RECORDING, "name"), representatives, RECORDING
    ).filter(col("name") != col("main_name"))
    return (
        skew_join(candidate_ids, materialize(other_names.drop(RECORDING)), "name")
        .join(
            candidate_ids.withColumnRenamed("name", "main_name"),
            ["main_name", CANONICAL],
            "left_anti",
        )
        .groupBy("names")
        .agg(count_distinct(CANONICAL).alias("further_ids"))
    )
