"""Test helpers for building small tables, running reference SQL and comparing rows."""

import importlib
import importlib.util
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earworm.jobs import JOBS
from earworm.plans.shared_sql import WITH_SHARED
from earworm.settings import Settings
from earworm.sources.tables import REQUIRED_COLUMNS


def job(name: str) -> pytest.MarkDecorator:
    """Parametrize a test with the job that the `result` fixture should run."""
    return pytest.mark.parametrize("job", [name])


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last so the order is robust to rounding errors."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ], floats

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables contain the same multiset of rows, comparing floats within `tolerance`."""

    def separate_floats(table) -> tuple[list[tuple], list[float]]:
        rows = rows_of(table)
        masked_rows = [
            tuple(float if isinstance(value, float) else value for value in row)
            for row in rows
        ]
        return masked_rows, [
            value for row in rows for value in row if isinstance(value, float)
        ]

    (actual_rows, actual_floats), (expected_rows, expected_floats) = separate_floats(
        actual
    ), separate_floats(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if actual_row != expected_row
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)
    np.testing.assert_allclose(
        actual_floats, expected_floats, rtol=tolerance, atol=tolerance
    )


def get_reference_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling `_sql` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table in REQUIRED_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fetch_sql_rows(query: str, folder: Path | str) -> list[tuple]:
    """Run a query with the shared reference CTEs in scope and return its sorted rows."""
    return rows_of(run_sql(f"{WITH_SHARED} {query}", folder))


def assert_top_n_lists(
    entries,
    scores: Mapping[object, Mapping],
    n: int | Mapping[object, int],
    tolerance: float = 1e-4,
) -> None:
    """Assert that `entries` (key, rank, track, score) contain the top `n` `scores` per key. Ties may break either way."""
    rows_by_key = {
        key: list(group)
        for key, group in groupby(rows_of(entries), key=lambda row: row[0])
    }
    assert set(rows_by_key) == {
        key for key, track_scores in scores.items() if track_scores
    }
    for key, rows in rows_by_key.items():
        _, ranks, tracks, actual_scores = map(list, zip(*rows))
        expected_scores = sorted(scores[key].values(), reverse=True)[
            : n if isinstance(n, int) else n[key]
        ]
        assert ranks == list(range(1, len(expected_scores) + 1))
        assert len(set(tracks)) == len(tracks)
        assert actual_scores == sorted(actual_scores, reverse=True)
        np.testing.assert_allclose(actual_scores, expected_scores, atol=tolerance)
        np.testing.assert_allclose(
            actual_scores, [scores[key][track] for track in tracks], atol=tolerance
        )


def make_settings(
    folder: Path, output_dir: Path | None = None, raw: Mapping | None = None, **sections
) -> Settings:
    """Build settings for the tables in `folder`, with path overrides from `raw` and extra settings file `sections`."""
    paths = {table: str(path) for table, path in (raw or {}).items()}
    data = {
        "folder": str(folder),
        "raw": paths,
        "processed": {"output_dir": output_dir and str(output_dir)},
    }
    return Settings.from_mapping({"data": data, **sections})


@contextmanager
def losing_shuffle_outputs(
    spark: SparkSession, seconds_between: float = 0.5, most_losses: int = 20
) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle outputs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark.conf.get("spark.executor.id")

    def remove_shuffle_outputs() -> None:
        for _ in range(most_losses):
            if not stop_event.wait(seconds_between):
                tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=remove_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
