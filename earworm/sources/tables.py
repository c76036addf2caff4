"""Input table readers and Parquet output helpers that use success markers to detect incomplete writes."""

from collections.abc import Iterable
from fnmatch import fnmatch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from earworm.columns import CANONICAL, FEATURES, MODEL, RECORDING, USER
from earworm.errors import MissingColumnError, IncompleteOutputError
from earworm.sources import files

SUCCESS_MARKER = "_SUCCESS"

LISTEN_SCHEMA = "user_id bigint, recording_msid string, played_at timestamp_ntz"
UPDATE_SCHEMA = (
    "update_id bigint, recording_msid string, recording_mbid string, "
    "artist_name string, track_name string, updated_at timestamp_ntz"
)

# Listen timestamps, artist names and track names are required only by the jobs that use them.
REQUIRED_COLUMNS = {
    "interactions": (USER, RECORDING),
    "interactions_test": (USER, RECORDING),
    "tracks": (RECORDING, CANONICAL),
    "track_updates": ("update_id", RECORDING, CANONICAL, "updated_at"),
    "submitted_lists": (USER, MODEL, "recommendations"),
    "list_requests": ("request_id", USER, "n_recommendations"),
    "embeddings": ("vec_id", "embedding"),
}

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
    # Factor values never repeat, so attempting dictionary encoding would dominate write time for no benefit.
    f"parquet.enable.dictionary#{FEATURES}.list.element": "false",
}


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return `df`, or raise `MissingColumnError` listing the required `columns` missing from `table_name`."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
    return df


def read_input(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read an input table using the schema stored in its files, and check its required columns."""
    return require_columns(
        spark.read.parquet(path),
        REQUIRED_COLUMNS[table_name],
        f"Table {table_name} at {path}",
    )


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that adds a success marker on completion, regardless of session defaults."""
    return df.write.options(**_WRITE_OPTIONS)


def save(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite `path` with `df` and return a scan of the written data."""
    create_writer(df).mode("overwrite").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def is_replaceable(spark: SparkSession, path: str, columns: Iterable[str]) -> bool:
    """Return whether `path` is unused or contains only complete or partial `save` output with these `columns`."""
    if not files.exists(spark, path):
        return True
    data_files = [
        p
        for p in files.glob_paths(spark, f"{path}/*")
        if not p.rpartition("/")[2].startswith(("_", "."))
    ]
    if files.is_file(spark, path) or not all(
        fnmatch(p.rpartition("/")[2], "part-*.parquet") for p in data_files
    ):
        return False
    return not data_files or set(spark.read.parquet(data_files[0]).columns) == set(
        columns
    )


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read output written by `save`, or raise `IncompleteOutputError` if its success marker is missing."""
    if not is_saved(spark, path):
        raise IncompleteOutputError(f"There is no finished output at {path}")
    return spark.read.parquet(path)
