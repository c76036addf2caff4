"""Tests that saved outputs are fully overwritten, apply batches idempotently and survive failed writes."""

import shutil
import time
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from earworm.errors import MissingColumnError, SettingsError, IncompleteOutputError
from earworm.jobs import JOBS
from earworm.operators.incremental import MappingStore
from earworm.sources import files, scratch
from earworm.sources.keyed_table import KeyedTable
from earworm.sources.tables import UPDATE_SCHEMA
from tests.support import (
    assert_same_rows,
    create_df,
    get_reference_sql,
    rows_of,
    run_sql,
    make_settings,
    fetch_sql_rows,
)

ROW_SCHEMA = "key int, value string"


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    for batch in range(5):
        changes = {
            batch: "new",
            batch // 2: f"changed by {batch}",
            9: None if batch % 2 else "set",
        }
        table.upsert(
            create_df(spark, changes.items(), ROW_SCHEMA), f"2023/11 part-{batch}"
        )
        expected |= changes
        assert rows_of(table.read()) == sorted(expected.items())
    assert rows_of(table.rows_of(create_df(spark, [(2,), (7,)], "key int"))) == [
        (2, expected[2])
    ]
    assert len(table.superseded()) == 3

    table.upsert(create_df(spark, [(0, "replayed")], ROW_SCHEMA), "2023/11 part-1")
    assert rows_of(table.read()) == sorted(expected.items())


def test_totals_accumulate_across_snapshots_and_writer_deletes_only_its_own_old_versions(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            ["key"],
            max_changes=1,
            totals={"value": F.sum},
            retained=1,
        )

    open_table().upsert(
        create_df(spark, [(0, 100)], "key int, value bigint"), "earlier"
    )
    table = open_table()
    for batch in range(1, 6):
        table.upsert(
            create_df(spark, [(0, 1), (batch, batch)], "key int, value bigint"),
            f"own{batch}",
        )
        assert rows_of(table.read()) == [
            (0, 100 + batch),
            *((key, key) for key in range(1, batch + 1)),
        ]
    assert [path.name.split("-")[2] for path in sorted(tmp_path.iterdir())] == [
        "earlier",
        "own3",
        "own4",
        "own5",
    ]


def test_batch_replayed_after_later_merge_reports_original_delta(
    spark, awkward_folder, tmp_path
):
    def merge_batch(batch: str) -> dict:
        raw_paths = {"interactions_test": awkward_folder / f"{batch}.parquet"}
        settings = make_settings(awkward_folder, tmp_path, raw_paths)
        return {
            row[:2]: row[2:]
            for row in rows_of(JOBS["interaction_matrix_merge"](spark, settings))
        }

    first = merge_batch("interactions_test")
    second = merge_batch("interactions")
    replayed = merge_batch("interactions_test")
    assert replayed == {
        pair: (listens, first[pair][1]) for pair, (listens, _) in second.items()
    }


def test_fingerprint_detects_same_size_overwrite_of_nested_file(spark, tmp_path):
    data_file = tmp_path / "year=2023" / "month=1" / "part-0.parquet"
    data_file.parent.mkdir(parents=True)
    data_file.write_bytes(b"one")
    initial_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == initial_fingerprint
    data_file.write_bytes(b"two")
    assert files.fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_failed_upsert_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(IncompleteOutputError):
        table.read()
    table.upsert(create_df(spark, [(1, "old")], ROW_SCHEMA), "first")
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(1).select(
                lit(1).alias("key"), raise_error("stop").cast("string")
            ),
            "second",
        )
    # Simulate a crash between writing the last data file and the _SUCCESS marker.
    table.upsert(create_df(spark, [(1, "half")], ROW_SCHEMA), "second")
    next(tmp_path.glob("*second/_SUCCESS")).unlink()
    assert rows_of(table.read()) == [(1, "old")]

    table.upsert(create_df(spark, [(1, "new")], ROW_SCHEMA), "second")
    assert rows_of(table.read()) == [(1, "new")]


def test_track_ids_are_never_reused_and_stale_updates_are_ignored(spark, tmp_path):
    def create_updates_df(*rows: tuple):
        return create_df(
            spark,
            [(day, *ids, None, None, datetime(2023, 11, day)) for day, *ids in rows],
            UPDATE_SCHEMA,
        )

    mapping = MappingStore(spark, str(tmp_path))
    mapping.initialise(
        create_df(
            spark,
            [("a", "x"), ("b", None)],
            "recording_msid string, recording_mbid string",
        )
    )
    with patch.object(mapping.recordings, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        mapping.apply(create_updates_df((5, "a", "y")), "monday")
    assert rows_of(mapping.read()) == [
        ("a", "x", 1, "unchanged"),
        ("b", "b", 0, "unchanged"),
    ]

    mapping.apply(create_updates_df((5, "a", "y")), "monday")
    mapping.apply(
        create_updates_df((4, "a", "stale"), (6, "c", "w"), (7, "d", "x")), "tuesday"
    )
    assert rows_of(mapping.read()) == [
        ("a", "y", 2, "rekeyed"),
        ("b", "b", 0, "unchanged"),
        ("c", "w", 3, "inserted"),
        ("d", "x", 1, "inserted"),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "preprocess_track_mapping",
        "clean_interactions",
        "track_mapping_upsert",
        "interaction_matrix_merge",
    ],
)
def test_rerun_on_copied_inputs_is_idempotent(spark, awkward_folder, tmp_path, name):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not ours")
    JOBS[name](spark, make_settings(awkward_folder, tmp_path))
    rerun_df = JOBS[name](
        spark,
        make_settings(shutil.copytree(awkward_folder, tmp_path / "copy"), tmp_path),
    )
    assert_same_rows(rerun_df, run_sql(get_reference_sql(name), awkward_folder))
    assert unrelated_file.exists()


def test_clean_and_quarantined_listens_reconcile_with_input(
    spark, awkward_folder, tmp_path
):
    JOBS["clean_interactions"](spark, make_settings(awkward_folder, tmp_path))
    clean_dir, quarantine_dir = (
        tmp_path / "checked_interactions" / f"status={status}"
        for status in ("clean", "quarantine")
    )
    saved_rows = rows_of(spark.read.parquet(str(clean_dir), str(quarantine_dir)))
    assert_same_rows(
        [row[:3] for row in saved_rows],
        fetch_sql_rows("FROM interactions", awkward_folder),
    )
    reasons = {
        (user is None, msid is None, reason)
        for user, msid, _, reason in saved_rows
        if reason
    }
    assert reasons == {
        (True, True, "null_user"),
        (True, False, "null_user"),
        (False, True, "null_msid"),
        (False, False, "unmatched_msid"),
    }
    rerun_df = JOBS["clean_interactions"](
        spark, make_settings(awkward_folder, raw={"interactions": clean_dir})
    )
    assert rerun_df.count() == Counter(row[3] for row in saved_rows)[None]


def test_rejected_lists_are_reported(spark, awkward_folder, tmp_path, caplog):
    JOBS["evaluate_submitted_lists"](spark, make_settings(awkward_folder, tmp_path))
    assert rows_of(spark.read.parquet(str(tmp_path / "refused_lists.parquet"))) == [
        ("only refused", 502, 1)
    ]
    assert "Refused 1 lists" in caplog.text


def test_missing_column_error_names_table_and_column(spark, awkward_folder):
    settings = make_settings(
        awkward_folder, raw={"tracks": awkward_folder / "interactions.parquet"}
    )
    with pytest.raises(MissingColumnError, match="tracks .* recording_mbid"):
        JOBS["validation_report"](spark, settings)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file_uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_materialize_eagerly_cleans_up_shuffle_files(spark):
    local_dirs = [
        Path(java_dir.getPath())
        for java_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path for local_dir in local_dirs for path in local_dir.glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    scratch.materialize(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= initial_files


def test_temporary_table_cleanup_preserves_retained_tables_and_inputs(
    spark, awkward_folder, new_tables
):
    tracks_df = spark.read.parquet(str(awkward_folder / "tracks.parquet"))
    with scratch.temporary_tables():
        result_df = scratch.kept(scratch.materialize(scratch.materialize(tracks_df)))
        scratch.release(tracks_df)
    assert new_tables() == 1 and result_df.count() == tracks_df.count()


def test_cluster_requires_shared_checkpoint_dir(spark):
    sc = spark.sparkContext
    with patch.object(scratch, "CHECKPOINT_DIR", "spark.unset"), patch.object(
        sc, "getCheckpointDir", str
    ):
        assert scratch.get_checkpoint_dir(spark) == spark.conf.get(
            "spark.sql.warehouse.dir"
        )
        with patch.object(sc, "master", "yarn"), pytest.raises(SettingsError):
            scratch.get_checkpoint_dir(spark)
