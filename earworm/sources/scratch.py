"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the optimizer
accurate size statistics for planning the next join. It exists until it is released, its `temporary_tables`
scope exits, or the application ends, whichever comes first.
"""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, when

from earworm.errors import SettingsError
from earworm.sources.files import resolve_hadoop_path
from earworm.sources.tables import create_writer

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Without this setting, a completed query's shuffle files remain until its plan is garbage-collected.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by `materialize` to its directory. Only these directories are ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The tables to release when each active scope exits, innermost scope last.
_active_scopes: ContextVar[tuple[set[DataFrame], ...]] = ContextVar(
    "blocks", default=()
)
# Per-session reference count of in-progress writes for which this module enabled shuffle cleanup.
_cleanup_counts: Counter[str] = Counter()
_cleanup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Local mode falls back to the warehouse directory."""
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise SettingsError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique, empty subdirectory of the checkpoint directory that is deleted on application exit."""
    folder = f"{get_checkpoint_dir(spark)}/earworm-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch directory, clean up its shuffle files and return a scan of the result."""
    spark = frame.sparkSession
    folder = create_scratch_dir(spark)
    with _dropping_shuffles(spark):
        create_writer(frame).parquet(f"{folder}/rows")
    return _read_materialized(folder, frame)


def materialize_parts(
    spark: SparkSession, *parts: Callable[[], DataFrame]
) -> DataFrame:
    """Run `parts` sequentially and append their results to one table, deleting intermediate files after each."""
    folder = create_scratch_dir(spark)
    for build_part in parts:
        with temporary_tables():
            frame = build_part()
            with _dropping_shuffles(spark):
                create_writer(frame).mode("append").parquet(f"{folder}/rows")
    return _read_materialized(folder, frame)


def materialize_and_count(
    frame: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `frame` and count its rows, or only those matching `where`, during the write."""
    observation = Observation()
    count_expr = count("*") if where is None else count(when(where, 1))
    materialized_df = materialize(frame.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def is_materialized(table: DataFrame) -> bool:
    return table in _materialized_paths


def select_materialized(table: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from `table` so that releasing the projection also releases `table`."""
    projected_df = table.select(*columns)
    if table in _materialized_paths:
        _materialized_paths[projected_df] = _materialized_paths[table]
    return projected_df


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialized_paths.pop(table, None):
            fs, hadoop_path = resolve_hadoop_path(table.sparkSession, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, release all tables this thread materialized in the scope, except those passed to `kept`."""
    scoped_tables: set[DataFrame] = set()
    token = _active_scopes.set((*_active_scopes.get(), scoped_tables))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        release(*scoped_tables)


def kept(table: DataFrame) -> DataFrame:
    """Retain a materialized table beyond its `temporary_tables` scope. Ownership passes to any enclosing scope."""
    *outer_scopes, current_scope = _active_scopes.get()
    current_scope.remove(table)
    if outer_scopes:
        outer_scopes[-1].add(table)
    return table


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _read_materialized(folder: str, source_df: DataFrame) -> DataFrame:
    materialized_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
        f"{folder}/rows"
    )
    _materialized_paths[materialized_df] = folder
    if scopes := _active_scopes.get():
        scopes[-1].add(materialized_df)
    return materialized_df


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, unless the session already configures it explicitly.

    The change is temporary because the caller's own queries may be re-executed. The setting is shared
    across threads, so the last thread to exit unsets it.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _cleanup_lock:
        if (
            owns_setting := session_id in _cleanup_counts
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP, True)
            _cleanup_counts[session_id] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _cleanup_lock:
                _cleanup_counts[session_id] -= 1
                if not _cleanup_counts[session_id]:
                    del _cleanup_counts[session_id]
                    spark.conf.unset(_SHUFFLE_CLEANUP)
