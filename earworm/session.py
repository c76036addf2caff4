"""SparkSession setup for the CLI. Library functions use the session provided by the caller."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "earworm",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Aliases for Spark properties, accepted in the `spark` section of the settings.
_CONF_ALIASES = {
    "app_name": "spark.app.name",
    "driver_memory": "spark.driver.memory",
    "executor_memory": "spark.executor.memory",
    "executor_cores": "spark.executor.cores",
    "num_executors": "spark.executor.instances",
}


def build_spark_conf(overrides: Mapping[str, Any]) -> dict[str, Any]:
    return DEFAULT_SPARK_CONF | {
        _CONF_ALIASES.get(key, key): value for key, value in overrides.items()
    }


def start_session(overrides: Mapping[str, Any]) -> SparkSession:
    return SparkSession.builder.config(map=build_spark_conf(overrides)).getOrCreate()
