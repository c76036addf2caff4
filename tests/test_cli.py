"""Test the command-line interface."""

import pytest

from earworm.cli import main
from earworm.jobs import JOBS
from tests.support import rows_of, fetch_sql_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_describe_prints_output_columns(capsys):
    main(["user_features", "--describe"])
    assert "`n_tracks`" in capsys.readouterr().out


def test_job_reads_config_file_and_writes_result(spark, awkward_folder, tmp_path):
    config_path = tmp_path / "settings.yaml"
    result_path = str(tmp_path / "chart")
    config_path.write_text(
        f"data: {{folder: {awkward_folder}}}\nmodels: {{popularity: {{n_recommendations: 3}}}}"
    )
    main(["popularity_top_n", "--config", str(config_path), "--result", result_path])
    assert (
        rows_of(spark.read.parquet(result_path).drop("track_id"))
        == fetch_sql_rows("FROM chart", awkward_folder)[:3]
    )
