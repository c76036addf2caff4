"""Popularity-based recommender that serves the most-listened tracks to every user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earworm.columns import RANK
from earworm.errors import NotTrainedError
from earworm.operators import popularity
from earworm.operators.requests import serve_from_chart, resolve_request_lengths
from earworm.settings import ModelSettings, PopularitySettings
from earworm.sources import tables
from earworm.sources.scratch import materialize


class PopularityModel:
    """Global chart of the top `n_recommendations` tracks by raw, damped or time-weighted popularity.

    Ties are broken by ascending track key.
    """

    SAVED_AS = "popularity_model.parquet"

    def __init__(
        self,
        settings: PopularitySettings = PopularitySettings(),
        half_life_days: float = ModelSettings.half_life_days,
    ):
        self.settings = settings
        self.half_life_days = half_life_days
        self._chart: DataFrame | None = None

    def fit(self, listens: DataFrame, catalogue: DataFrame) -> "PopularityModel":
        settings = self.settings
        n = self.settings.n_recommendations
        if settings.chart == "damped":
            chart = popularity.top_tracks_by_damped_score(
                popularity.compute_audience_stats(listens, catalogue),
                n,
                settings.damping_factor,
            )
        elif settings.chart == "time_weighted":
            counts = materialize(
                popularity.decayed_play_counts(listens, catalogue, self.half_life_days)
            )
            chart = popularity.get_time_weighted_chart(counts, n, settings.time_weight)
        else:
            chart = popularity.top_tracks_by_listens(
                popularity.play_counts(listens, catalogue), n
            )
        self._chart = materialize(chart)
        return self

    def predict(self, n: int | None = None) -> DataFrame:
        """Return the chart (rank, track, listens and score, if any), optionally limited to the top `n`."""
        if self._chart is None:
            raise NotTrainedError(
                "Fit or load the popularity model before asking it for recommendations"
            )
        return self._chart if n is None else self._chart.filter(col(RANK) <= n)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the chart truncated to each request's length, or the full chart if no length is given."""
        chart = self.predict()
        length = self.settings.n_recommendations
        return serve_from_chart(
            resolve_request_lengths(requests, length, length), chart
        )

    def save(self, model_dir: str) -> None:
        tables.save(self.predict(), f"{model_dir}/{self.SAVED_AS}")

    def load(self, spark: SparkSession, model_dir: str) -> "PopularityModel":
        path = f"{model_dir}/{self.SAVED_AS}"
        if not tables.is_saved(spark, path):
            raise NotTrainedError(
                f"There is no trained popularity model in {model_dir}"
            )
        self._chart = tables.load(spark, path)
        return self
