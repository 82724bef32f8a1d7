import gc
import os
import time
from concurrent.futures import Future

import pytest
from pyspark.sql.functions import udf

from tests.builders import make_edge_case_tables, write_tables
from touchcredit.operators.scorers import ScoringService, last_touch_scorer
from touchcredit.operators.skew import TASK_ROWS_SETTING
from touchcredit.session import get_session
from touchcredit.sources.store import Snapshot, Store

# Treat a key with a few dozen rows as a hot key, so that small inputs exercise the skew-handling code paths.
SMALL_TASK_CONFIG = {
    TASK_ROWS_SETTING: "15",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, for which full JIT compilation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(configure):
    configure(SMALL_TASK_CONFIG)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def count_reads(spark, monkeypatch):
    """Return a function that starts counting rows read from the given stored tables, with one accumulator each."""
    accumulators, original_scan = {}, Snapshot._scan

    def counting_scan(snapshot, table, *args):
        df = original_scan(snapshot, table, *args)
        accumulator = accumulators.get(table.name)
        if accumulator is None:
            return df
        return df.where(
            udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )

    def start_counting(*tables):
        accumulators.update(
            {table.name: spark.sparkContext.accumulator(0) for table in tables}
        )
        return [accumulators[table.name] for table in tables]

    monkeypatch.setattr(Snapshot, "_scan", counting_scan)
    return start_counting


@pytest.fixture
def frugal_service():
    """Return a single-task last-touch scoring service that fails if its worker holds too many requests in memory."""

    def scorer(request):
        if request.batch_id % 10 == 0:
            time.sleep(0.05)
            assert sum(type(obj) is Future for obj in gc.get_objects()) < 20
        return last_touch_scorer(request)

    return ScoringService(
        scorer, batch_size=1, max_attempts=1, max_parallel=2, threads=2
    )


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
