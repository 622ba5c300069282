"""SparkSession configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Job results do not depend on these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tasks exchange large batches with their Python workers, which does not require TCP.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording a Python call site for every column more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 12
_MIN_TASK_BYTES = 64 << 10
_MAX_TASK_BYTES = 128 << 20


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("briefsmith").config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - new_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, and are inherited anyway.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks.

    With dynamic allocation a cluster may currently have few cores, so outside local mode the
    number of shuffle partitions is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def estimate_task_count(
    spark: SparkSession, n_bytes: int, min_task_bytes: int = _MIN_TASK_BYTES
) -> int:
    """Return a task count that keeps tasks small and uses as many cores as `min_task_bytes` allows."""
    return max(
        min(parallelism(spark), n_bytes // min_task_bytes + 1),
        n_bytes // _MAX_TASK_BYTES,
    )


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run one Spark action per item in a thread pool, so small jobs do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
