"""Paths and parameters for all jobs, with their defaults.

The classes mirror the sections of the configuration file, so `models.popularity.damping_factor`
in the file is `settings.models.popularity.damping_factor` in code.
"""

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass
from typing import Any

from earworm.errors import SettingsError

log = logging.getLogger(__name__)

METRICS = ("ndcg", "map")
SOLVERS = ("tiled", "mllib")
CHART_TYPES = ("plain", "damped", "time_weighted")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(f"Invalid settings: {message}")


def _require_positive(section: object, *field_names: str) -> None:
    for name in field_names:
        _require(getattr(section, name) > 0, f"{name} must be positive")


@dataclass(frozen=True)
class OutputSettings:
    """Output paths. If `output_dir` is unset, results are kept only for the lifetime of the Spark application.

    `track_key_mapping` overrides the path of the track mapping, which is saved in the output directory by default.
    """

    output_dir: str | None = None
    track_key_mapping: str | None = None


@dataclass(frozen=True)
class DataSettings:
    """Input paths. `raw` maps table names to paths; other tables default to `<folder>/<name>.parquet`."""

    folder: str | None = None
    raw: Mapping[str, str] = field(default_factory=dict)
    processed: OutputSettings = OutputSettings()
    embedding_length: int = 64

    def path_of(self, table: str) -> str:
        if table in self.raw:
            return self.raw[table]
        _require(
            self.folder is not None, f"neither data.folder nor data.raw.{table} is set"
        )
        return f"{self.folder.rstrip('/')}/{table}.parquet"


@dataclass(frozen=True)
class PopularitySettings:
    """Popularity model settings. `chart` selects the ranking that is trained, staged, served and blended."""

    enabled: bool = True
    chart: str = "plain"
    n_recommendations: int = 100
    damping_factor: float = 0.5
    time_weight: float = 0.3

    def __post_init__(self) -> None:
        _require_positive(self, "n_recommendations", "damping_factor")
        _require(0 <= self.time_weight <= 1, "time_weight must lie between 0 and 1")
        _require(self.chart in CHART_TYPES, f"chart must be one of {CHART_TYPES}")


@dataclass(frozen=True)
class CollaborativeSettings:
    """Collaborative filtering settings. `solver` selects the training implementation.

    Early stopping, fold-in and model refresh always use the tiled solver because MLlib does not support them.
    """

    enabled: bool = True
    n_recommendations: int = 100
    rank: int = 100
    reg_param: float = 0.1
    max_iter: int = 10
    alpha: float = 1.0
    solver: str = "tiled"

    def __post_init__(self) -> None:
        _require_positive(self, "n_recommendations", "rank", "reg_param", "max_iter")
        _require(self.alpha >= 0, "alpha must not be negative")
        _require(self.solver in SOLVERS, f"solver must be one of {SOLVERS}")


@dataclass(frozen=True)
class HybridSettings:
    """Hybrid model settings.

    `n_blended` is the output length when blending with a submitted list. `saved_chart` is the saved model's chart type.
    """

    enabled: bool = False
    n_recommendations: int = 100
    n_blended: int = 20
    popularity_weight: float = 0.3
    cf_weight: float = 0.7
    saved_chart: str = "time_weighted"

    def __post_init__(self) -> None:
        _require_positive(self, "n_recommendations", "n_blended")
        _require(
            min(self.popularity_weight, self.cf_weight) >= 0,
            "the hybrid's weights must not be negative",
        )
        _require(
            self.saved_chart in CHART_TYPES, f"saved_chart must be one of {CHART_TYPES}"
        )


@dataclass(frozen=True)
class ModelSettings:
    """Per-model settings, the time-decay half-life for listens, and the number of nearest neighbours."""

    popularity: PopularitySettings = PopularitySettings()
    collaborative_filtering: CollaborativeSettings = CollaborativeSettings()
    hybrid: HybridSettings = HybridSettings()
    half_life_days: float = 90.0
    n_neighbours: int = 10

    def __post_init__(self) -> None:
        _require_positive(self, "half_life_days", "n_neighbours")


@dataclass(frozen=True)
class SearchSettings:
    """Candidate values for hyperparameter searches."""

    dampings: tuple[float, ...] = (0.5, 5.0, 50.0, 500.0, 5000.0)
    ranks: tuple[int, ...] = (10, 100)
    reg_params: tuple[float, ...] = (0.01, 0.1)
    popularity_weights: tuple[float, ...] = (0.0, 0.3, 0.5, 0.7, 1.0)

    def __post_init__(self) -> None:
        for name, values in vars(self).items():
            _require(
                0 < len(set(values)) == len(values),
                f"{name} must hold one or more distinct values",
            )


@dataclass(frozen=True)
class TrainingSettings:
    """Training settings.

    `parallel_fits` caps concurrent fits in hyperparameter searches and cross-validation. Large models run sequentially.
    """

    test_size: float = 0.2
    random_state: int = 42
    n_folds: int = 5
    early_stopping_patience: int = 5
    refresh_iterations: int = 4
    parallel_fits: int = 5
    search: SearchSettings = SearchSettings()

    def __post_init__(self) -> None:
        _require(0 < self.test_size < 1, "test_size must lie strictly between 0 and 1")
        _require(self.random_state >= 0, "random_state must not be negative")
        _require(self.n_folds > 1, "n_folds must be at least 2")
        _require_positive(
            self, "early_stopping_patience", "refresh_iterations", "parallel_fits"
        )


@dataclass(frozen=True)
class ColdStartSettings:
    enabled: bool = True
    min_interactions: int = 5


@dataclass(frozen=True)
class EvaluationSettings:
    metrics: tuple[str, ...] = METRICS
    k_values: tuple[int, ...] = (5, 10, 20, 50, 100)
    cold_start: ColdStartSettings = ColdStartSettings()

    def __post_init__(self) -> None:
        _require(
            bool(self.metrics) and set(self.metrics) <= set(METRICS),
            f"metrics must be among {METRICS}",
        )
        _require(
            bool(self.k_values) and min(self.k_values) > 0, "k_values must be positive"
        )
        _require(
            len(set(self.k_values)) == len(self.k_values), "k_values must be distinct"
        )

    @property
    def k(self) -> int:
        """The last value in `k_values`, used by reports with a single cut-off."""
        return self.k_values[-1]


@dataclass(frozen=True)
class StreamingSettings:
    """Streaming settings. `batches` is the minimum number of micro-batches used to replay a stored table."""

    batches: int = 3
    max_files_per_batch: int = 1000
    chart_length: int = 10

    def __post_init__(self) -> None:
        _require_positive(self, "batches", "max_files_per_batch", "chart_length")


@dataclass(frozen=True)
class LoggingSettings:
    level: str = "INFO"
    format: str = "%(asctime)s %(levelname)s %(name)s: %(message)s"


@dataclass(frozen=True)
class Settings:
    """Top-level settings. The CLI applies the `spark` session properties and the `logging` configuration."""

    data: DataSettings = DataSettings()
    models: ModelSettings = ModelSettings()
    training: TrainingSettings = TrainingSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    streaming: StreamingSettings = StreamingSettings()
    spark: Mapping[str, Any] = field(default_factory=dict)
    logging: LoggingSettings = LoggingSettings()

    @classmethod
    def for_folder(
        cls, folder: str | os.PathLike, output_dir: str | os.PathLike | None = None
    ) -> "Settings":
        """Create default settings that read input tables from `folder`."""
        output_settings = OutputSettings(output_dir and os.fspath(output_dir))
        return cls(DataSettings(os.fspath(folder), processed=output_settings))

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from nested dictionaries. Missing keys use defaults; unknown keys are logged and ignored."""
        return _build_section(cls, values, "")

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "Settings":
        """Load settings from a YAML file. Only this method requires the optional PyYAML dependency."""
        try:
            import yaml
        except ImportError as error:
            raise ImportError("Reading a settings file needs PyYAML") from error
        with open(path, encoding="utf-8") as file:
            return cls.from_mapping(yaml.safe_load(file) or {})


def _build_section(section_cls: type, values: Mapping[str, Any], prefix: str):
    field_types = {f.name: f.type for f in fields(section_cls)}
    kwargs = {}
    for name, value in values.items():
        if name not in field_types:
            log.warning("Ignoring unknown setting %s%s", prefix, name)
        elif is_dataclass(field_types[name]):
            kwargs[name] = _build_section(
                field_types[name], value or {}, f"{prefix}{name}."
            )
        elif value is not None:
            kwargs[name] = tuple(value) if isinstance(value, list) else value
    return section_cls(**kwargs)
