"""Create and configure a Spark session, and run independent actions on it concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that must be applied at session startup. They do not affect job results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpoints are written row by row with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # A run or a micro-batch compiles more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every streaming query would recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Defaults for long runs. They do not affect job results, and cluster settings take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session with the web UI disabled and automatic checkpoint cleanup enabled."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        set_conf_if_unset(spark, key, value)
    return spark


def set_conf_if_unset(spark: SparkSession, key: str, value: object) -> None:
    """Set a config value for the rest of the session, unless it is already explicitly set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If any fails, the error is raised after all have finished.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
