"""Shared fixtures for Spark sessions, input directories and job results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from earworm import limits
from earworm.jobs import JOBS
from earworm.session import start_session
from earworm.sources.tables import REQUIRED_COLUMNS
from tests.awkward_tables import write_tables


class Case(NamedTuple):
    spark: SparkSession
    folder: Path


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny queries, so reduce compilation overhead and buffer sizes.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": 3000,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": 10,
        "spark.sql.shuffle.partitions": 4,
        "spark.stage.maxConsecutiveAttempts": 30,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Start outside the repository so that, as on a cluster, Python workers cannot import the library from it.
    with chdir(tmp_path_factory.mktemp("executor")):
        session = start_session(spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session with per-task limits low enough that a few hundred rows trigger the large-scale code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(limits.HOT_KEY_ROWS.name, 40)
    session.conf.set(limits.PAIRS_PER_TILE.name, 120)
    session.conf.set(limits.VECTORS_PER_BLOCK.name, 110)
    session.conf.set(limits.HISTORY_ENTRIES_PER_TILE.name, 400)
    return session


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def cases(
    spark, cramped, sample_folder, awkward_folder, tmp_path_factory
) -> dict[str, Case]:
    return {
        "sample": Case(spark, sample_folder),
        "awkward": Case(spark, awkward_folder),
        "cramped": Case(cramped, awkward_folder),
        "untrained": Case(
            spark,
            write_tables(tmp_path_factory.mktemp("untrained"), empty=["interactions"]),
        ),
        "empty": Case(
            spark,
            write_tables(tmp_path_factory.mktemp("empty"), empty=REQUIRED_COLUMNS),
        ),
    }


@pytest.fixture(scope="module")
def result_of(request, cases) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a result lookup by job and case. Small jobs leave most cores idle, so a module's jobs run concurrently."""

    def run_job(job: str, case: str) -> pa.Table:
        return JOBS[job](*cases[case]).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    job_case_pairs = dict.fromkeys(
        (test.callspec.params["job"], test.callspec.params["case"]) for test in tests
    )
    pool = ThreadPoolExecutor(5)
    futures = {pair: pool.submit(run_job, *pair) for pair in job_case_pairs}
    yield lambda job, case: futures[job, case].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(result_of, job, case) -> pa.Table:
    """Return the job output for tests parametrised by `job` and `case`."""
    return result_of(job, case)


@pytest.fixture
def folder(cases, case) -> Path:
    return cases[case].folder


@pytest.fixture
def new_tables(spark) -> Callable[[], int]:
    """Return a function that counts the intermediate tables created during the test that still exist."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    return lambda: len(set(checkpoint_dir.iterdir()) - initial_paths)
