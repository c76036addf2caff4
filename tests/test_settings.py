"""Tests for loading and validating settings."""

from dataclasses import replace
from pathlib import Path

import pytest

from earworm.errors import SettingsError
from earworm.session import build_spark_conf
from earworm.settings import DataSettings, Settings

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "config" / "settings.example.yaml"


def test_example_file_matches_defaults(caplog):
    assert (
        replace(Settings.from_file(EXAMPLE_SETTINGS_PATH), data=DataSettings())
        == Settings()
    )
    assert not caplog.records


def test_missing_keys_use_defaults_and_unknown_keys_are_logged(caplog):
    settings = Settings.from_mapping(
        {"training": {"n_folds": 3, "learning_rate": 0.01}, "models": None}
    )
    assert settings == Settings(training=replace(Settings().training, n_folds=3))
    assert "training.learning_rate" in caplog.text


def test_explicit_table_path_overrides_base_dir():
    data_settings = DataSettings("hdfs:///raw/", {"tracks": "hdfs:///catalogue"})
    assert data_settings.path_of("tracks") == "hdfs:///catalogue"
    assert data_settings.path_of("interactions") == "hdfs:///raw/interactions.parquet"
    with pytest.raises(SettingsError, match="data.raw.tracks"):
        DataSettings().path_of("tracks")


@pytest.mark.parametrize(
    "values, culprit",
    [
        ({"training": {"test_size": 1}}, "test_size"),
        ({"training": {"n_folds": 1}}, "n_folds"),
        ({"training": {"search": {"ranks": []}}}, "ranks"),
        ({"evaluation": {"k_values": [5, 5]}}, "k_values"),
        ({"evaluation": {"metrics": ["auc"]}}, "metrics"),
        ({"models": {"half_life_days": 0}}, "half_life_days"),
        ({"models": {"collaborative_filtering": {"rank": 0}}}, "rank"),
        ({"models": {"collaborative_filtering": {"solver": "sgd"}}}, "solver"),
    ],
)
def test_validation_error_names_invalid_setting(values, culprit):
    with pytest.raises(SettingsError, match=culprit):
        Settings.from_mapping(values)


def test_spark_conf_accepts_property_aliases():
    conf = build_spark_conf(
        {"app_name": "nightly", "num_executors": 2, "spark.sql.shuffle.partitions": 9}
    )
    expected = {
        "spark.app.name": "nightly",
        "spark.executor.instances": 2,
        "spark.sql.shuffle.partitions": 9,
    }
    assert expected.items() <= conf.items()
