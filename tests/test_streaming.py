"""Tests that streaming jobs match the batch result after crashing and restarting with new input files."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earworm.errors import ChangedInputError
from earworm.jobs import JOBS
from earworm.operators import skew
from earworm.plans.run import JobContext
from earworm.sources.keyed_table import KeyedTable
from earworm.sources.tables import LISTEN_SCHEMA
from earworm.streaming import ingest
from earworm.streaming.ingest import StreamingListens
from earworm.streaming.live_table import StreamingKeyedTable
from tests.support import (
    assert_same_rows,
    create_df,
    get_reference_sql,
    rows_of,
    run_sql,
    make_settings,
    fetch_sql_rows,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
INPUT_TABLE_OVERRIDES = {
    "stream_list_evaluation": "interactions_test",
    "stream_catalogue_upsert": "track_updates",
}


class StreamingJobHarness:
    """Runs a streaming job whose input table is written to a source directory one quarter at a time."""

    def __init__(self, spark, name: str, data_dir: Path, folder: Path):
        table_name = INPUT_TABLE_OVERRIDES.get(name, "interactions")
        self.rows = pq.read_table(data_dir / f"{table_name}.parquet")
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        settings = make_settings(data_dir, folder / "out", raw={table_name: self.inbox})
        self.catch_up = lambda: JOBS[name](spark, settings)

    def deliver(self, *chunk_ids: int) -> None:
        for chunk_id in chunk_ids:
            pq.write_table(self.rows[chunk_id::4], self.inbox / f"{chunk_id}.parquet")


def inject_failure_once(method, get_failure_key):
    """Wrap `method` to raise after it completes, once per distinct truthy key returned by `get_failure_key`."""
    failed_keys = set()

    def wrapper(self, df, batch):
        method(self, df, batch)
        if (key := get_failure_key(self, batch)) and key not in failed_keys:
            failed_keys.add(key)
            raise OSError("made-up power cut")

    return wrapper


@pytest.fixture(scope="module")
def resumed(spark, awkward_folder, tmp_path_factory):
    """Return futures of each job's output after recovering from a crash between its second batch's write and commit."""

    def run_job(name: str, folder: Path) -> list[tuple]:
        harness = StreamingJobHarness(spark, name, awkward_folder, folder)
        harness.deliver(3, 1, 2)
        with pytest.raises(StreamingQueryException, match="power cut"):
            harness.catch_up()
        harness.deliver(0)
        return rows_of(harness.catch_up())

    with ExitStack() as stack:
        for sink_cls in (StreamingKeyedTable, StreamingListens):
            failing_process = inject_failure_once(
                sink_cls.process, lambda sink, batch_id: batch_id == 1 and sink.folder
            )
            stack.enter_context(patch.object(sink_cls, "process", failing_process))
        pool = stack.enter_context(ThreadPoolExecutor(4))
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_applies_replayed_batch_once_and_processes_new_files(
    resumed, awkward_folder, name
):
    assert_same_rows(
        resumed[name].result(), run_sql(get_reference_sql(name), awkward_folder)
    )


@pytest.fixture(scope="module")
def regrown(spark, awkward_folder, tmp_path_factory):
    """Return futures of each job's output for an empty source directory and for a file that grows between runs."""

    def run_job(name: str, folder: Path) -> tuple[pa.Table, pa.Table]:
        harness = StreamingJobHarness(spark, name, awkward_folder, folder)
        input_file = folder / "growing.parquet"
        settings = make_settings(
            awkward_folder,
            folder / "grown",
            raw={INPUT_TABLE_OVERRIDES.get(name, "interactions"): input_file},
        )
        settings = replace(settings, streaming=replace(settings.streaming, batches=1))
        pq.write_table(harness.rows[: len(harness.rows) // 2], input_file)
        JOBS[name](spark, settings)
        pq.write_table(harness.rows, input_file)
        return harness.catch_up().toArrow(), JOBS[name](spark, settings).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_empty_for_empty_source_and_complete_for_appended_file(
    regrown, awkward_folder, name
):
    empty, full = regrown[name].result()
    assert (len(empty), empty.column_names, empty.schema.types) == (
        0,
        full.column_names,
        full.schema.types,
    )
    assert_same_rows(full, run_sql(get_reference_sql(name), awkward_folder))


def test_raises_when_processed_rows_are_removed_from_input_file(
    spark, awkward_folder, tmp_path
):
    listens = pq.read_table(awkward_folder / "interactions.parquet")
    input_file = tmp_path / "listens.parquet"
    settings = make_settings(
        awkward_folder,
        tmp_path / "out",
        raw={"interactions": input_file},
        streaming={"batches": 1},
    )
    pq.write_table(listens, input_file)
    JOBS["stream_user_warmup"](spark, settings)
    pq.write_table(listens[1:], input_file)
    with pytest.raises(ChangedInputError):
        JOBS["stream_user_warmup"](spark, settings)


def test_hot_recording_is_salted_only_in_skewed_batch(
    cramped, awkward_folder, tmp_path
):
    harness = StreamingJobHarness(
        cramped, "stream_interaction_matrix", awkward_folder, tmp_path
    )
    (known_msid,), *_ = fetch_sql_rows(
        "SELECT recording_msid FROM catalogue", awkward_folder
    )
    assert rows_of(harness.catch_up()) == []
    salted_per_batch = []
    for batch_id, n_listeners in enumerate([5, 300, 5]):
        listens = pa.table(
            [range(n_listeners), [known_msid] * n_listeners, [None] * n_listeners],
            harness.rows.schema,
        )
        pq.write_table(listens, harness.inbox / f"{batch_id}.parquet")
        with patch.object(
            skew.HotKeys, "scatter", autospec=True, side_effect=skew.HotKeys.scatter
        ) as scatter_spy:
            matrix_df = harness.catch_up()
        salted_per_batch.append(scatter_spy.called)
    assert salted_per_batch == [False, True, False]
    assert [row[2] for row in rows_of(matrix_df)] == [3] * 5 + [1] * 295


def test_deduplicates_late_arrivals_and_high_volume_days(
    spark, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "_MAX_LATE_LISTENS", 100)
    harness = StreamingJobHarness(
        spark, "stream_clean_listens", awkward_folder, tmp_path
    )
    harness.deliver(0)
    harness.catch_up()
    pq.write_table(harness.rows, harness.inbox / "all.parquet")
    assert_same_rows(
        harness.catch_up(),
        run_sql(get_reference_sql("stream_clean_listens"), awkward_folder),
    )


def test_list_evaluation_recovers_from_failure_between_table_upserts(
    spark, awkward_folder, tmp_path, new_tables
):
    harness = StreamingJobHarness(
        spark, "stream_list_evaluation", awkward_folder, tmp_path
    )
    harness.deliver(0, 1, 2, 3)
    failing_upsert = inject_failure_once(
        KeyedTable.upsert,
        lambda table, label: label == "batch1" and "first_plays" in table.path,
    )
    with patch.object(KeyedTable, "upsert", failing_upsert), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        harness.catch_up()
    assert_same_rows(
        harness.catch_up(),
        run_sql(get_reference_sql("stream_list_evaluation"), awkward_folder),
    )
    # Each run materializes the catalogue, lists and models. Micro-batches leave no temporary tables behind.
    assert new_tables() == 2 * 3


def test_single_file_replay_publishes_chart_per_micro_batch(
    spark, awkward_folder, tmp_path
):
    JOBS["stream_popularity_top_n"](spark, make_settings(awkward_folder, tmp_path))
    chart_paths = sorted(tmp_path.glob("live_chart/table/*"))
    max_listens = [
        max(pq.read_table(path)["listens"].to_pylist()) for path in chart_paths
    ]
    assert len(max_listens) == 3 and max_listens[0] < max_listens[1] < max_listens[2]


def test_ingest_partitions_listens_by_day_and_quarantines_invalid_rows(
    spark, awkward_folder, tmp_path
):
    days = rows_of(
        JOBS["stream_clean_listens"](
            spark, make_settings(awkward_folder, tmp_path)
        ).select("played_on")
    )
    output_dir = tmp_path / "live_listens"
    assert {path.name for path in output_dir.glob("listens/played_on=*")} == {
        f"played_on={day}" for (day,) in days
    }

    quarantined_rows = rows_of(
        StreamingListens(
            spark, str(output_dir), JobContext(spark, awkward_folder).catalogue
        ).quarantined()
    )
    valid_sql = "SELECT user_id, recording_msid, played_at FROM attributed WHERE played_at IS NOT NULL"
    rejected = [
        listen for *listen, _, count, _ in quarantined_rows for _ in range(count)
    ]
    assert_same_rows(
        rejected,
        fetch_sql_rows(f"FROM interactions EXCEPT ALL {valid_sql}", awkward_folder),
    )
    assert {row[3] for row in quarantined_rows} == {
        "null_user",
        "null_msid",
        "unmatched_msid",
        "null_played_at",
    }


@pytest.mark.parametrize(
    "most_suspects, n_shuffled",
    [(100, 5), (0, 50)],
    ids=["a few copies", "re-sent in bulk"],
)
def test_only_duplicate_candidates_are_shuffled_on_high_volume_days(
    cramped, tmp_path, most_suspects, n_shuffled
):
    listens = [(user, "song", datetime(2023, 5, 1, 12)) for user in range(80)]
    catalogue_df = create_df(
        cramped, [("song", "track")], "recording_msid string, track_string_id string"
    )
    sink = StreamingListens(cramped, str(tmp_path), catalogue_df)
    sink.process(create_df(cramped, listens[:50] + listens[:1] * 200, LISTEN_SCHEMA), 0)
    batch_df = create_df(cramped, listens[45:], LISTEN_SCHEMA)
    with patch.multiple(ingest, _MAX_LATE_LISTENS=0, _MAX_SUSPECTS=most_suspects):
        (existing_df,) = sink._earlier(
            ingest._with_day_and_hash(batch_df), {"2023-05-01": 35}
        )
        assert existing_df.count() == n_shuffled
        sink.process(batch_df, 1)
    assert [row[:3] for row in rows_of(sink.read())] == listens
