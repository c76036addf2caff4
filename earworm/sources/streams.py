"""Streaming sources backed by Parquet tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from earworm.errors import ChangedInputError
from earworm.settings import StreamingSettings
from earworm.sources import files, tables

# By default, Spark ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    settings: StreamingSettings,
    folder: str,
) -> DataFrame:
    """Stream existing and newly arriving files from the directory `path` in micro-batches.

    Spark only streams whole files, so a single-file table is first split into several files, preserving row
    order, and staged under the stream's `folder`. Staged files are retained because a stream resumes by file name.
    On restart, rows added to the source file are streamed too. If rows were removed, `ChangedInputError` is raised.
    """
    if files.is_file(spark, path):
        source_path, path = path, f"{folder}/input"
        _copy_new_rows(spark, source_path, path, schema, settings.batches)
    n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    max_files = min(settings.max_files_per_batch, max(1, n_files // settings.batches))
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE)
        .parquet(path)
    )


def _copy_new_rows(
    spark: SparkSession, source_path: str, staging_dir: str, schema: str, n_files: int
) -> None:
    """Append new rows from `source_path` to `staging_dir`. A marker file records the last copied fingerprint."""
    marker_path = f"{staging_dir}/_STAMP-{files.fingerprint(spark, source_path)}"
    if files.exists(spark, marker_path):
        return
    df = spark.read.schema(schema).parquet(source_path)
    if files.exists(spark, staging_dir):
        staged_df = spark.read.schema(schema).parquet(staging_dir)
        if not staged_df.exceptAll(df).isEmpty():
            raise ChangedInputError(
                f"{source_path} no longer holds rows that were streamed; use a new output folder"
            )
        df = df.exceptAll(staged_df)
    rows_per_file = max(1, math.ceil(df.count() / n_files))
    tables.create_writer(df).option("maxRecordsPerFile", rows_per_file).mode(
        "append"
    ).parquet(staging_dir)
    files.touch(spark, marker_path)
