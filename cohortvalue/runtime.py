"""Spark session utilities for checkpointing, scoped caching and concurrent job submission."""

import pickle
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from cohortvalue.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# DataFrame debugging makes several JVM calls per column to capture its Python call site, which adds up on large plans.
# Each run also generates several hundred classes, so the codegen cache must hold them all for later dates or fits.
JOB_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_folder_lock = threading.Lock()


def local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session for development; ``settings`` override the defaults."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("cohortvalue")
    return builder.config(map=JOB_SETTINGS | defaults | (settings or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if it is unset.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.split("[")[0] != "local":
                raise InputError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="cohortvalue-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_partition_count(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy stages with small inputs, which AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    shared_folder(rows.sparkSession)
    # toDF assigns new expression IDs, so the result can be joined back to its source without ambiguous columns.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect aggregate metrics in the same pass, without an extra Spark job.

    Metrics are read from the executed plan. An ``Observation`` would wait for an event that a busy session may drop,
    and in Spark 4.1 it leaves the session unable to apply any MLlib model that has a training summary.
    """
    shared_folder(rows.sparkSession)
    observation_name = f"observed_{uuid.uuid4().hex}"
    observed = rows.observe(
        observation_name, *(metric.alias(name) for name, metric in metrics.items())
    ).toDF(*rows.columns)
    checkpointed = observed.checkpoint()
    metrics_row = (
        observed._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return (
        checkpointed,
        pickle.loads(
            rows.sparkSession._jvm.PythonSQLUtils.toPyRow(metrics_row)
        ).asDict(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that short Spark stages do not leave the cluster idle."""
    with ThreadPoolExecutor(parallelism) as pool:
        # Wrap func once per item so each call gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def memoize_thread_safe(func: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize ``func`` with per-key locking, so concurrent callers with the same key wait for one computation."""
    cached_func = cache(func)
    key_locks = defaultdict(threading.Lock)
    registry_lock = threading.Lock()

    def wrapper(key: Item) -> Result:
        with registry_lock:
            lock = key_locks[key]
        with lock:
            return cached_func(key)

    return wrapper
