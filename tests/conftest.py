"""Shared fixtures for Spark sessions and input data."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest
from pyspark.sql import SparkSession

from chartmill import WorkSchema, build_session
from chartmill.filesystem import generate_unique_name
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_tables

# Test jobs finish too quickly for optimizing JIT compilation to pay off.
SHORT_LIVED_JVM = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@dataclass(frozen=True)
class Inputs:
    """An input data directory and the Spark session used to read it."""

    spark: SparkSession
    data_dir: str

    def run(self, job, *args, **kwargs):
        return job(self.spark, self.data_dir, *args, **kwargs)


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={folder}/derby.log {SHORT_LIVED_JVM}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    return Inputs(spark, sample_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def larger_sample(spark):
    return Inputs(spark, sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(strained, tmp_path_factory):
    return Inputs(
        strained, write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Inputs(
        spark,
        write_tables(
            tmp_path_factory.mktemp("empty"), {name: [] for name in EDGE_CASE_TABLES}
        ),
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def inputs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def work(spark, tmp_path):
    return WorkSchema(
        spark, f"test_{generate_unique_name()}", str(tmp_path / "it's 100% work")
    )


@pytest.fixture(scope="session")
def finished_jobs():
    return {}


@pytest.fixture(scope="module")
def job_results(request, finished_jobs):
    """Return a function that maps a test's ``job`` and ``source`` (an input fixture name) to ``(dtypes, rows)``.

    The jobs are small, so a module's jobs run concurrently. Results are cached, so each job runs once per input.
    """

    def run_and_collect(inputs, job):
        result_df = inputs.run(job)
        return result_df.dtypes, result_df.collect()

    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        item.callspec.params for item in items if "job_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        for job, source in ((case["job"], case["source"]) for case in cases):
            if (job, source) not in finished_jobs:
                finished_jobs[job, source] = pool.submit(
                    run_and_collect, request.getfixturevalue(source), job
                )
    return lambda job, source: finished_jobs[job, source].result()
