"""Collaborative filtering on listen counts using implicit-feedback matrix factorisation."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from earworm.columns import (
    FEATURES,
    LISTENS,
    QUERY,
    RANK,
    SCORE,
    SIMILAR_TRACK,
    SIMILARITY,
    TRACK,
    USER,
    WANTED,
)
from earworm.errors import NotTrainedError, SettingsError
from earworm.functions.scores import unit_vector
from earworm.models.mllib import fit_with_mllib
from earworm.operators.factors import WEIGHT, Factorisation, Factors
from earworm.operators.incremental import batch_fingerprint
from earworm.operators.ranking import explode_ranked_lists
from earworm.operators.requests import serve_from_user_lists, resolve_request_lengths
from earworm.operators.retrieval import retrieve_top_n, exclude_self_matches
from earworm.operators.skew import skew_join, spread
from earworm.operators.vector_index import retrieve_top_n_indexed
from earworm.settings import CollaborativeSettings, TrainingSettings
from earworm.sources import files, tables
from earworm.sources.keyed_table import KeyedTable
from earworm.sources.scratch import (
    is_materialized,
    materialize,
    materialize_parts,
    temporary_tables,
)

IS_NEW = "is_new"


class CollaborativeModel:
    """Alternating least squares (ALS) model where each user-track pair has confidence 1 + alpha * strength."""

    SAVED_AS = "collaborative_model.parquet"

    def __init__(
        self,
        settings: CollaborativeSettings = CollaborativeSettings(),
        seed: int = TrainingSettings.random_state,
        factors: Factors | None = None,
    ):
        self.settings = settings
        self.seed = seed
        self._factors = factors

    @property
    def factors(self) -> Factors:
        if self._factors is None:
            raise NotTrainedError(
                "Fit or load the collaborative model before asking it for recommendations"
            )
        return self._factors

    def fit(
        self, matrix: DataFrame, strength_col: str = LISTENS
    ) -> "CollaborativeModel":
        """Fit the model on the distinct user-track pairs with a positive `strength_col`."""
        if self.settings.solver == "mllib":
            self._factors = fit_with_mllib(
                matrix, strength_col, self.settings, self.seed
            )
        else:
            self._factors = next(
                self._factorisation(matrix, strength_col).alternate(
                    self.seed, self.settings.max_iter
                )
            )
        return self

    def iterate(
        self, matrix: DataFrame, strength_col: str = LISTENS
    ) -> Iterator["CollaborativeModel"]:
        """Lazily run up to `max_iter` iterations, yielding the model after each one."""
        for factors in islice(
            self._factorisation(matrix, strength_col).alternate(self.seed, 1),
            self.settings.max_iter,
        ):
            yield CollaborativeModel(self.settings, self.seed, factors)

    def resumed(
        self, matrix: DataFrame, iterations: int, strength_col: str = LISTENS
    ) -> "CollaborativeModel":
        """Return a new model trained on `matrix` for `iterations`, warm-started from this model's factors.

        This model is not modified. Track factors are solved first from the user factors, so tracks may
        have been added, merged or renamed.
        """
        user_factors = self.factors.users
        if (first_row := user_factors.first()) and len(
            first_row[FEATURES]
        ) != self.settings.rank:
            raise SettingsError(
                f"A model of rank {len(first_row[FEATURES])} cannot go on at rank {self.settings.rank}"
            )
        factors = next(
            self._factorisation(matrix, strength_col).alternate(
                self.seed, iterations, start=user_factors
            )
        )
        return CollaborativeModel(self.settings, self.seed, factors)

    def lists(
        self,
        n: int | None = None,
        users: DataFrame | None = None,
        heard: DataFrame | None = None,
        rounded: bool = False,
    ) -> DataFrame:
        """Return arrays of the top `n` `tracks` and `scores` per fitted user, optionally filtered to `users`.

        User-track pairs in `heard` are excluded before the top `n` are selected. If `rounded` is set,
        scores are compared to nine decimal places.
        """
        queries = self.factors.users
        if users is not None:
            queries = queries.join(users.select(USER).distinct(), USER, "left_semi")
        return self._lists(
            queries, self.settings.n_recommendations if n is None else n, heard, rounded
        )

    def lists_of_all(self, users: DataFrame, rounded: bool = False) -> DataFrame:
        """Return materialized recommendations for each of the distinct `users`, or nulls if they have none.

        Avoids shuffling the recommendation lists.
        """
        recommendations = materialize_parts(
            users.sparkSession, lambda: self.lists(users=users, rounded=rounded)
        )
        unmatched_users = spread(users.select(USER), USER).join(
            recommendations.select(USER), USER, "left_anti"
        )
        typed_recommendations = recommendations.withColumn(
            USER, col(USER).cast(users.schema[USER].dataType)
        )
        return typed_recommendations.unionByName(
            unmatched_users, allowMissingColumns=True
        )

    def predict(
        self,
        n: int | None = None,
        users: DataFrame | None = None,
        heard: DataFrame | None = None,
    ) -> DataFrame:
        """Explode the output of `lists` into one (user, rank, track, score) row per recommendation."""
        return explode_ranked_lists(self.lists(n, users, heard))

    def recommend(self, user_id: int | str, n: int | None = None) -> DataFrame:
        """Like `predict`, but for a single user. Returns no rows for an unknown `user_id`."""
        user_factors = self.factors.users.filter(col(USER) == user_id)
        return explode_ranked_lists(
            self._lists(
                user_factors, self.settings.n_recommendations if n is None else n
            )
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return recommendations for each request from a fitted user.

        Each user is scored once, at their maximum requested length.
        """
        user_factors, track_factors = self.factors
        user_requests = requests.filter(col(USER).isNotNull())
        resolved_requests = materialize(
            resolve_request_lengths(
                user_requests, self.settings.n_recommendations, track_factors.count()
            )
        )
        queries = user_factors.join(
            resolved_requests.groupBy(USER).agg(F.max(WANTED).alias(WANTED)), USER
        )
        max_length = resolved_requests.agg(F.max(WANTED)).first()[0] or 1
        return serve_from_user_lists(
            resolved_requests, self._lists(queries, max_length)
        )

    def similar_tracks(self, n: int) -> DataFrame:
        """Return each track's exact `n` nearest neighbours by cosine similarity, excluding itself."""
        unit_vectors = materialize(
            self.factors.tracks.withColumn(FEATURES, unit_vector(FEATURES))
        )
        neighbours = retrieve_top_n_indexed(
            unit_vectors.withColumnRenamed(TRACK, QUERY),
            unit_vectors,
            n + 1,
            seed=self.seed,
        )
        cosine = greatest(lit(-1.0), least(lit(1.0), SCORE))
        ranked_neighbours = explode_ranked_lists(exclude_self_matches(neighbours, n))
        return ranked_neighbours.select(QUERY, RANK, TRACK, cosine).toDF(
            TRACK, RANK, SIMILAR_TRACK, SIMILARITY
        )

    def fold_in(self, matrix: DataFrame, strength_col: str = LISTENS) -> DataFrame:
        """Compute factors for new users in `matrix` who played a fitted track, without modifying the model."""
        user_factors, track_factors = self.factors
        pairs = materialize(matrix)
        new_user_pairs = skew_join(pairs, user_factors.select(USER), USER, "left_anti")
        known_track_pairs = skew_join(
            new_user_pairs,
            track_factors.select(TRACK),
            TRACK,
            "left_semi",
            profile=pairs,
        )
        return self._factorisation(known_track_pairs, strength_col).users_for(
            track_factors
        )

    def save(self, model_dir: str) -> None:
        """Save user and track factors as one table, so they are replaced together along with any refreshes."""
        tables.save(_union_factors(*self.factors), f"{model_dir}/{self.SAVED_AS}")

    def is_saved(self, spark: SparkSession, model_dir: str) -> bool:
        return tables.is_saved(spark, f"{model_dir}/{self.SAVED_AS}")

    def load(self, spark: SparkSession, model_dir: str) -> "CollaborativeModel":
        """Load the model from `model_dir`, using the latest completed refresh if there is one."""
        if not self.is_saved(spark, model_dir):
            raise NotTrainedError(
                f"There is no trained collaborative model in {model_dir}"
            )
        refreshes = self._refreshes(spark, model_dir)
        saved_factors = (
            refreshes.read()
            if refreshes.exists()
            else tables.load(spark, f"{model_dir}/{self.SAVED_AS}")
        )
        self._factors = Factors(
            *(
                saved_factors.select(key_col, FEATURES).dropna(subset=key_col)
                for key_col in (USER, TRACK)
            )
        )
        return self

    def refresh(self, model_dir: str, matrix: DataFrame, iterations: int) -> DataFrame:
        """Retrain the model in `model_dir` on `matrix`, the cumulative listen counts, and load the result.

        The previous model keeps serving until the new one is fully written alongside it. Retraining is skipped
        if the latest refresh used the same counts and settings. Returns one row per user and per track with
        `features`, `listens` and `is_new`, which is true if it was missing from the previous model.
        """
        spark = matrix.sparkSession
        settings = self.settings
        refreshes = self._refreshes(spark, model_dir)
        with temporary_tables():
            self.load(spark, model_dir)
            counts = matrix.select(USER, TRACK, LISTENS)
            committed_labels = refreshes.labels()
            matrix = counts if is_materialized(matrix) else materialize(counts)
            input_digest = files.digest(
                batch_fingerprint(matrix),
                settings.rank,
                settings.reg_param,
                settings.alpha,
                iterations,
            )
            if not (committed_labels and committed_labels[-1].endswith(input_digest)):
                refreshes.replace(
                    self._changes_to(self.resumed(matrix, iterations), matrix),
                    f"{len(committed_labels)}_{input_digest}",
                )
        self.load(spark, model_dir)
        return refreshes.read()

    def _changes_to(
        self, new_model: "CollaborativeModel", matrix: DataFrame
    ) -> DataFrame:
        """Return the factors of `new_model` in one table, with total `listens` from `matrix` and an `is_new` flag."""

        def annotate_factors(
            key_col: str, old_factors: DataFrame, new_factors: DataFrame
        ) -> DataFrame:
            listen_counts = materialize(
                matrix.groupBy(key_col).agg(F.sum(LISTENS).alias(LISTENS))
            )
            existing_keys = old_factors.select(key_col, lit(False).alias(IS_NEW))
            return (
                new_factors.join(listen_counts, key_col)
                .join(existing_keys, key_col, "left")
                .fillna(True, IS_NEW)
            )

        return _union_factors(
            *map(annotate_factors, (USER, TRACK), self.factors, new_model.factors)
        )

    def _refreshes(self, spark: SparkSession, model_dir: str) -> KeyedTable:
        # The leading underscore makes Spark skip this directory when scanning the parent table.
        return KeyedTable(
            spark, f"{model_dir}/{self.SAVED_AS}/_refreshes", [USER, TRACK]
        )

    def _lists(
        self,
        queries: DataFrame,
        n: int,
        heard: DataFrame | None = None,
        rounded: bool = False,
    ) -> DataFrame:
        excluded_pairs = (
            None if heard is None else heard.select(col(USER).alias(QUERY), TRACK)
        )
        top_tracks = retrieve_top_n(
            queries.withColumnRenamed(USER, QUERY),
            self.factors.tracks,
            n,
            excluded_pairs,
            rounded,
        )
        return top_tracks.withColumnRenamed(QUERY, USER)

    def _factorisation(self, matrix: DataFrame, strength_col: str) -> Factorisation:
        pairs = matrix.filter(col(strength_col) > 0).withColumn(
            WEIGHT, self.settings.alpha * col(strength_col)
        )
        return Factorisation(pairs, self.settings.rank, self.settings.reg_param)


def _union_factors(users: DataFrame, tracks: DataFrame) -> DataFrame:
    return users.unionByName(tracks, allowMissingColumns=True)
