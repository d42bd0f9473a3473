"""SparkSession setup for the CLI, and helpers for running jobs concurrently in one session."""

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results and are not applied to caller-provided sessions.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A sensor row compresses to about four bytes, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "128k",
    # A build generates over 200 classes; the default cache size of 100 forces repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A single session needs no isolated class loader, which makes code compilation much slower.
    "spark.sql.artifact.isolation.enabled": "false",
    # Each task writes a few monthly partitions. One open writer for each avoids a sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these feeds. `spark-submit` sets the master and resources."""
    conf = {**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName("roadlens").config(map=conf).getOrCreate()


def submit(pool: Executor, spark: SparkSession, action: Callable[[], T]) -> Future[T]:
    """Submit `action` to the pool, inheriting the caller's job group and scratch scope."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(action)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
