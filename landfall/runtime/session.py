"""Create and configure a Spark session, and run independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Whole-stage codegen for a wide row's casts and checks can exceed the JVM's 8000-byte JIT limit per method,
    # making it five times slower. With this limit, Spark disables whole-stage codegen for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let tasks that write to only a few partitions keep one file open per partition instead of sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_defaults_lock = Lock()
_defaults_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("landfall")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the user has not set.

    Contexts may overlap across threads; each key is reference-counted and unset when its last context exits.
    """
    with _defaults_lock:
        applied_keys = [
            key
            for key in defaults
            if _defaults_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _defaults_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _defaults_ref_counts[spark, key] -= 1
                if not _defaults_ref_counts[spark, key]:
                    del _defaults_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure. Results are in the order of ``actions``.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
