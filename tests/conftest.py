import os
import threading
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook.operators import skew
from rollbook.session import build_local_session
from tests import awkward
from tests.support import settings

FAILURE_INTERVAL_SECONDS = 0.3


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward,empty",
        help="table sets for the query tests: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )
    parser.addoption("--seed", type=int, default=1, help="which awkward tables to make")


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_local_session(
        settings={
            "spark.sql.shuffle.partitions": "3",
            # Test jobs are too short to benefit from the optimising JIT compiler or a large heap.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
            ),
            # Fault-injection tests lose shuffle output far more often than a real cluster does.
            "spark.stage.maxConsecutiveAttempts": "100",
            # A time zone with DST exposes naive timestamps that are treated as timezone-aware.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def built_tables(tmp_path_factory, pytestconfig) -> Path:
    root = tmp_path_factory.mktemp("tables")
    awkward.write_tables(
        root / "awkward", awkward.make_tables(pytestconfig.getoption("seed"))
    )
    awkward.write_tables(root / "empty", {})
    return root


@pytest.fixture
def tables(request, built_tables) -> str:
    """Return the input table directory, forcing large-data code paths for the `awkward` dataset."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    if (built_tables / request.param).exists():
        return str(built_tables / request.param)
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-data code paths: hot-key salting, multiple partitions, no broadcast joins."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 6)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def failed_tasks(spark):
    """Repeatedly drop all shuffle output and yield a callable that counts the failed tasks."""
    spark_context = spark.sparkContext._jsc.sc()
    env = spark_context.env()
    stop_event = threading.Event()

    def count_failed_tasks() -> int:
        return (
            spark_context.statusStore().executorSummary(env.executorId()).failedTasks()
        )

    def inject_shuffle_loss():
        last_count = count_failed_tasks()
        interval = FAILURE_INTERVAL_SECONDS
        while not stop_event.wait(interval):
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            # Back off whenever new tasks fail, so that even a slow job can finish.
            if count_failed_tasks() > last_count:
                last_count = count_failed_tasks()
                interval = interval * 1.5

    initial_count = count_failed_tasks()
    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    # With more tasks than cores, a stage is often partially complete when its input is lost.
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        yield lambda: count_failed_tasks() - initial_count
    stop_event.set()
    thread.join()
