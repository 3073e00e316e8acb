from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from quayflow.operators import joins
from quayflow.runtime import build_session
from quayflow.sources.buckets import BUCKETS_SETTING
from quayflow.sources.tables import Table
from tests.awkward import build_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), raw_ports=[])


@pytest.fixture
def namespace(tmp_path) -> str:
    return str(tmp_path / "namespace")


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session configs for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(
    setting: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Treat every table as too large to broadcast, as most are on a cluster."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def bucketed(spark: SparkSession) -> Iterator[None]:
    """Enable bucketing for newly created keyed tables."""
    spark.conf.set(BUCKETS_SETTING, "16")
    yield
    spark.conf.unset(BUCKETS_SETTING)


@pytest.fixture
def stop_before(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a one-time failure after a table's files are written but before they are committed."""

    def inject_failure(table: str, commit: int = 1) -> None:
        original_commit, attempts = Table._commit, []

        def commit_or_fail(self: Table, **changes: object) -> Table:
            if self.path.endswith(f"/{table}"):
                attempts.append(self.version)
                if len(attempts) == commit:
                    raise RuntimeError("stopped for the test")
            return original_commit(self, **changes)

        monkeypatch.setattr(Table, "_commit", commit_or_fail)

    return inject_failure
