"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earworm.plans import (
    catalogue,
    collaborative,
    evaluation,
    features,
    hybrid,
    matrix,
    neighbours,
    popularity,
    quality,
    splits,
    training,
    tuning,
)
from earworm.plans.run import SettingsSource
from earworm.streaming import jobs as streaming

Job = Callable[[SparkSession, SettingsSource], DataFrame]

_MODULES = (
    quality,
    catalogue,
    matrix,
    features,
    splits,
    popularity,
    collaborative,
    neighbours,
    hybrid,
    evaluation,
    tuning,
    training,
    streaming,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Jobs that read from or write to the output directory.
SAVING_JOBS = {name for name in JOBS if name.startswith(("stage", "stream_"))} | {
    "als_early_stopping",
    "als_factors",
    "als_model_refresh",
    "als_recommend_requests",
    "als_serve_requests",
    "apply_track_mapping",
    "approx_track_listeners",
    "clean_interactions",
    "evaluate_submitted_lists",
    "hybrid_serve",
    "hybrid_time_weighted",
    "indexed_matrix_round_trip",
    "interaction_matrix_merge",
    "preprocess_track_mapping",
    "reranked_lists",
    "reranker_recommend",
    "reranker_serve",
    "track_mapping_upsert",
}
