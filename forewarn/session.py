"""Spark session setup and execution helpers."""

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These options do not affect results, so a session without them also works.
RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sorting readings takes about ten times their Parquet size in memory, so a default 128 MB input split would spill.
_SPLIT_OPTION = "spark.sql.files.maxPartitionBytes"
_MAX_SORT_SPLIT_BYTES = 32 << 20

# Maps (session, option) to the option's original value followed by each active override, in order of entry.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_options_lock = threading.Lock()


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("forewarn").config(
        map={**RECOMMENDED_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime options. Contexts in different threads may exit in any order."""
    with ExitStack() as stack:
        for key, value in options.items():
            stack.enter_context(_override_session_option(spark, key, value))
        yield


@contextmanager
def _override_session_option(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    token = object()
    with _options_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values = _active_overrides.setdefault((spark, key), {None: previous_value})
        values[token] = value
    try:
        yield
    finally:
        with _options_lock:
            del values[token]
            *older_values, latest_value = values.values()
            if not older_values:
                del _active_overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so that each task can sort its input in memory."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_OPTION).lower()
    ).groups()
    configured_bytes = int(number) << 10 * "bkmgtp".index(unit)
    return session_options(
        spark, {_SPLIT_OPTION: str(min(configured_bytes, _MAX_SORT_SPLIT_BYTES))}
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose broadcast joins. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def list_input_files(rows: DataFrame, limit: int) -> list[str]:
    """Return up to `limit` of a DataFrame's input files, without fetching the remaining paths from the JVM."""
    paths = rows._jdf.inputFiles()
    return [paths[i] for i in range(min(len(paths), limit))]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
