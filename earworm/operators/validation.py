"""Data quality checks for the raw listens and catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from earworm.columns import CANONICAL, LISTENERS, PLAYED_AT, RECORDING, TRACK, USER
from earworm.operators.catalogue import known_recordings
from earworm.operators.cohorts import union_periods, period_counts
from earworm.operators.reports import stack, summary_rows
from earworm.operators.skew import skew_join
from earworm.sources.tables import require_columns

REASON = "reason"


def rejection_reason(require_time: bool = False) -> Column:
    """Return the first validation rule a listen fails, or null if it is valid. Requires the track key column."""
    reason = (
        when(col(USER).isNull(), "null_user")
        .when(col(RECORDING).isNull(), "null_msid")
        .when(col(TRACK).isNull(), "unmatched_msid")
    )
    return (
        reason.when(col(PLAYED_AT).isNull(), "null_played_at")
        if require_time
        else reason
    )


def validation_report(
    listen_tables: dict[str, DataFrame], tracks: DataFrame
) -> DataFrame:
    """Count failing and total rows per table and validation rule.

    All rules can be evaluated from per-recording row counts, so a single aggregation over the union
    of the tables avoids a join.
    """
    null_check_columns = {**dict.fromkeys(listen_tables, USER), "tracks": CANONICAL}
    flagged_tables = {
        name: require_columns(
            table, (RECORDING, null_check_columns[name]), name
        ).select(
            RECORDING, col(null_check_columns[name]).isNull().alias("other_is_null")
        )
        for name, table in {**listen_tables, "tracks": tracks}.items()
    }
    counts = [
        struct(
            count_if(col("table") == name).alias("rows"),
            count_if((col("table") == name) & col("other_is_null")).alias("nulls"),
        ).alias(name)
        for name in flagged_tables
    ]
    recording_counts = stack(flagged_tables, "table").groupBy(RECORDING).agg(*counts)

    has_recording_id = col(RECORDING).isNotNull()
    in_catalogue = col("tracks.rows") > 0
    failures = {}
    for name in listen_tables:
        failures[name, "null_user"] = col(name)["nulls"]
        failures[name, "null_msid"] = when(~has_recording_id, col(name)["rows"])
        failures[name, "unmatched_msid"] = when(
            has_recording_id & ~in_catalogue, col(name)["rows"]
        )
    failures["tracks", "duplicate_msid"] = when(
        has_recording_id & in_catalogue, col("tracks.rows") - 1
    )
    failures["tracks", "null_key"] = when(~has_recording_id, col("tracks.nulls"))

    def sum_or_zero(row_count: Column) -> Column:
        return coalesce(F.sum(row_count), lit(0))

    return summary_rows(
        recording_counts,
        [
            {
                "table_name": lit(name),
                "rule_name": lit(rule),
                "failing_rows": sum_or_zero(failure_count),
                "total_rows": sum_or_zero(col(name)["rows"]),
            }
            for (name, rule), failure_count in failures.items()
        ],
    )


def find_unmatched_recordings(
    train: DataFrame, test: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return played recordings missing from the catalogue, with listens per period and distinct listener counts."""
    listens = union_periods(train, test, USER, RECORDING).filter(
        col(RECORDING).isNotNull()
    )
    return (
        skew_join(listens, known_recordings(tracks), RECORDING, "left_anti")
        .groupBy(RECORDING)
        .agg(*period_counts(), count_distinct(USER).alias(LISTENERS))
    )
