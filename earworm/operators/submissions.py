"""Operators for ranked lists submitted by external recommenders: one array of tracks and ratings per model and user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    when,
)

from earworm.columns import MODEL, SCORES, TRACK, TRACKS, USER
from earworm.functions.scores import is_finite
from earworm.operators.expansion import explode_values
from earworm.operators.skew import skew_join

RECOMMENDATIONS = "recommendations"
ENTRIES = "entries"


def _array_size_or_zero(array: Column | str) -> Column:
    return coalesce(array_size(array), lit(0)).cast("bigint")


def _count_duplicate_tracks() -> Column:
    """Count the entries in a list that duplicate an earlier track, ignoring nulls."""
    non_null_tracks = array_compact(TRACKS)
    # Dropping nulls is slow, so skip it in the common case where all entries are distinct.
    all_distinct = _array_size_or_zero(TRACKS) == _array_size_or_zero(
        array_distinct(TRACKS)
    )
    return when(all_distinct, 0).otherwise(
        _array_size_or_zero(non_null_tracks)
        - _array_size_or_zero(array_distinct(non_null_tracks))
    )


def _extract_tracks_and_scores(submissions: DataFrame) -> DataFrame:
    entries = col(RECOMMENDATIONS)
    return submissions.select(
        MODEL, USER, entries[TRACK].alias(TRACKS), entries["rating"].alias(SCORES)
    )


def _lists(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions to one row per model and user, with `tracks` and `scores` arrays."""
    return (
        _extract_tracks_and_scores(submissions)
        .groupBy(MODEL, USER)
        .agg(*(any_value(name).alias(name) for name in (TRACKS, SCORES)))
    )


def to_submission_format(lists: DataFrame, model_name: str) -> DataFrame:
    """Convert per-user recommendation lists to the submission schema."""
    entries = arrays_zip(
        col(TRACKS).alias(TRACK), col(SCORES).cast("array<float>").alias("rating")
    )
    return lists.select(
        USER, lit(model_name).alias(MODEL), entries.alias(RECOMMENDATIONS)
    )


def filter_valid_submissions(submissions: DataFrame) -> DataFrame:
    """Return the lists with no duplicate tracks, since a duplicate could be scored as a second hit."""
    return _lists(submissions).filter(_count_duplicate_tracks() == 0)


def refused(submissions: DataFrame) -> DataFrame:
    """Return the model, user and duplicate count (`repeats`) of each rejected list."""
    return (
        _extract_tracks_and_scores(submissions)
        .select(MODEL, USER, _count_duplicate_tracks().alias("repeats"))
        .filter(col("repeats") > 0)
        .distinct()
    )


def filter_rated_entries(submissions: DataFrame) -> DataFrame:
    """Return the valid lists, keeping only entries with a non-null track and a finite rating."""
    entries = arrays_zip(TRACKS, col(SCORES).cast("array<double>").alias(SCORES))
    valid_entries = F.filter(
        entries, lambda entry: entry[TRACKS].isNotNull() & is_finite(entry[SCORES])
    )
    lists = filter_valid_submissions(submissions).select(
        MODEL, USER, valid_entries.alias("usable")
    )
    return lists.select(MODEL, USER, f"usable.{TRACKS}", f"usable.{SCORES}")


def count_list_errors(submissions: DataFrame, known_tracks: DataFrame) -> DataFrame:
    """Return the length, invalid entry counts and rejection flag of each list."""
    lists = _lists(submissions)
    non_null_entries = lists.select(MODEL, USER, explode(TRACKS).alias(TRACK)).filter(
        col(TRACK).isNotNull()
    )
    track_occurrences = submissions.select(
        explode(col(RECOMMENDATIONS)[TRACK]).alias(TRACK)
    )
    unknown_counts = (
        skew_join(
            non_null_entries,
            known_tracks,
            TRACK,
            "left_anti",
            profile=track_occurrences,
        )
        .groupBy(MODEL, USER)
        .count()
    )
    counts = lists.select(
        MODEL,
        USER,
        _array_size_or_zero(TRACKS).alias(ENTRIES),
        _array_size_or_zero(F.filter(TRACKS, isnull)).alias("null_tracks"),
        _count_duplicate_tracks().alias("repeats"),
        _array_size_or_zero(F.filter(SCORES, lambda rating: ~is_finite(rating))).alias(
            "bad_ratings"
        ),
    )
    return counts.join(unknown_counts, [MODEL, USER], "left").select(
        MODEL,
        USER,
        ENTRIES,
        "null_tracks",
        "repeats",
        coalesce("count", lit(0)).alias("unknown_tracks"),
        "bad_ratings",
        (col("repeats") > 0).alias("refused"),
    )


def coverage(
    submissions: DataFrame,
    known_tracks: DataFrame,
    chart: DataFrame,
    k_values: Sequence[int],
) -> DataFrame:
    """Compute catalogue coverage and the share of entries found in `chart`, per model and cutoff."""
    entries = filter_valid_submissions(submissions).select(
        MODEL, posexplode(TRACKS).alias("position", TRACK)
    )
    counts_by_k = F.array(*(count_if(col("position") < k) for k in k_values))
    track_counts = (
        entries.filter(col(TRACK).isNotNull())
        .groupBy(MODEL, TRACK)
        .agg(counts_by_k.alias("by_k"))
    )
    flagged_counts = (
        track_counts.join(known_tracks.withColumn("known", lit(True)), TRACK, "left")
        .join(chart.select(TRACK, lit(True).alias("popular")), TRACK, "left")
        .select(
            "*",
            explode(map_from_arrays(lit(list(k_values)), "by_k")).alias("k", ENTRIES),
        )
    )
    # Add zero-count rows so that models with no valid entries still appear in the result.
    zero_counts = explode_values(
        submissions.select(MODEL).distinct(), "k", k_values, "int"
    ).withColumn(ENTRIES, lit(0))
    totals = (
        flagged_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(MODEL, "k")
        .agg(
            F.sum(ENTRIES).alias(ENTRIES),
            count_if(col("known") & (col(ENTRIES) > 0)).alias("n_tracks"),
            F.sum(when(col("popular"), col(ENTRIES)).otherwise(0)).alias("popular"),
        )
    )
    return totals.select(
        MODEL,
        "k",
        ENTRIES,
        "n_tracks",
        try_divide("n_tracks", known_tracks.select(count("*")).scalar()).alias(
            "coverage"
        ),
        try_divide("popular", ENTRIES).alias("popular_share"),
    )
