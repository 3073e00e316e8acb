"""Spark session setup and runtime helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quayflow.sources.files import passing_folder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site costs about ten JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch runs the same plans, whose generated code exceeds the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024

_settings_lock = threading.RLock()
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("quayflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set in the session."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's import root on the driver to the Python workers' ``PYTHONPATH``."""
    import_root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayflow-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path under the shared folder."""
    return f"{_workspace.get() or get_shared_folder(spark)}/quayflow-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. The copy also has a known
    size, so the optimizer can decide whether to broadcast it in downstream joins.
    """
    spark = rows.sparkSession
    output_path = new_temp_path(spark)
    rows.write.parquet(output_path, compression=compression)
    return spark.read.schema(rows.schema).parquet(output_path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build``, then delete its intermediate files."""
    output_path = new_temp_path(spark)
    with passing_folder(spark, get_shared_folder(spark)) as workspace:
        token = _workspace.set(workspace)
        try:
            rows = build()
            rows.write.parquet(output_path)
        finally:
            _workspace.reset(token)
    return spark.read.schema(rows.schema).parquet(output_path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of the files backing ``rows`` after column pruning.

    Uses the optimizer's estimate, which ignores filter selectivity and does not trigger a job.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_for_parallelism(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition ``rows`` across all cores before expensive per-row work, such as parsing.

    Text compresses so well that a single row group can take minutes to parse. The shuffle is
    skipped if the input is already large enough for one row group per core.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(rows) >= parallelism * ROW_GROUP_BYTES:
        return rows
    return rows.repartition(parallelism, unique_column)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Returns their results in order. If one fails, the others finish before the error is raised.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
