"""Shared job context: settings, input tables and output paths."""

import logging
import os
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from earworm.columns import RECORDING, TRACK, TRACK_ID
from earworm.errors import SettingsError
from earworm.models.collaborative import CollaborativeModel
from earworm.models.popularity import PopularityModel
from earworm.operators.catalogue import build_catalogue
from earworm.operators.evaluation import build_ground_truth
from earworm.operators.factors import iterations_per_checkpoint
from earworm.operators.matrix import interaction_matrix
from earworm.operators.popularity import top_tracks_by_listens, play_counts
from earworm.settings import Settings
from earworm.sources.scratch import create_scratch_dir
from earworm.sources.tables import is_replaceable, read_input
from earworm.threads import SparkThreadPool

log = logging.getLogger(__name__)

SettingsSource = Settings | str | os.PathLike


class JobContext:
    """Context for a single job run. Tables are loaded lazily, so only those the job reads need to exist."""

    def __init__(self, spark: SparkSession, source: SettingsSource):
        self.spark = spark
        self.settings = (
            source if isinstance(source, Settings) else Settings.for_folder(source)
        )
        self.models = self.settings.models
        self.training = self.settings.training
        self.evaluation = self.settings.evaluation

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, name, self.settings.data.path_of(name))

    @cached_property
    def train(self) -> DataFrame:
        return self.table("interactions")

    @cached_property
    def test(self) -> DataFrame:
        return self.table("interactions_test")

    @cached_property
    def tracks(self) -> DataFrame:
        return self.table("tracks")

    @cached_property
    def submitted(self) -> DataFrame:
        return self.table("submitted_lists")

    @cached_property
    def catalogue(self) -> DataFrame:
        """The canonical recording-to-track mapping shared by training and evaluation."""
        return build_catalogue(self.tracks)

    @cached_property
    def matrix(self) -> DataFrame:
        return interaction_matrix(self.train, self.catalogue)

    @cached_property
    def truth(self) -> DataFrame:
        return build_ground_truth(self.test, self.catalogue)

    @cached_property
    def chart(self) -> DataFrame:
        """The top tracks by listen count in the training data."""
        return top_tracks_by_listens(
            play_counts(self.train, self.catalogue),
            self.models.popularity.n_recommendations,
        )

    def popularity_model(self, **overrides) -> PopularityModel:
        """Create an unfitted popularity model from the job's settings and any `overrides`."""
        return PopularityModel(
            replace(self.models.popularity, **overrides), self.models.half_life_days
        )

    def collaborative_model(self, **overrides) -> CollaborativeModel:
        """Create an unfitted collaborative filtering model from the job's settings and any `overrides`."""
        return CollaborativeModel(
            replace(self.models.collaborative_filtering, **overrides),
            self.training.random_state,
        )

    def threads(self, n_pairs: int = 0, rank: int | None = None) -> SparkThreadPool:
        """Create a thread pool to fit or score models on `n_pairs` pairs. Only small models run concurrently."""
        rank = rank or self.models.collaborative_filtering.rank
        return SparkThreadPool(
            self.spark,
            iterations_per_checkpoint(
                self.spark, n_pairs, rank, self.training.parallel_fits
            ),
        )

    @cached_property
    def output_dir(self) -> str:
        if configured_dir := self.settings.data.processed.output_dir:
            return configured_dir.rstrip("/")
        log.warning(
            "No output folder is set, so what this job saves lasts only as long as the Spark application"
        )
        return create_scratch_dir(self.spark)

    def output(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    @cached_property
    def mapping_path(self) -> str:
        """The output path for the track mapping. Saving overwrites it, so a path holding other data is rejected."""
        if not (configured_path := self.settings.data.processed.track_key_mapping):
            return self.output("track_key_mapping.parquet")
        if not is_replaceable(
            self.spark, configured_path, [TRACK, RECORDING, TRACK_ID]
        ):
            raise SettingsError(
                f"track_key_mapping names {configured_path}, which holds something else than a mapping"
            )
        return configured_path
