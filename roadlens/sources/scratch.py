"""Materialize intermediate results on shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from roadlens.errors import RoadlensError
from roadlens.sources.paths import StoragePath

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_paths: ContextVar[list[StoragePath] | None] = ContextVar(
    "made_in_scope", default=None
)
_pinned_paths: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()
# Per-session stack of config values to restore, one for each active `dropping_shuffles` block.
_cleanups_by_session: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanups_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return spark.conf.get("spark.sql.warehouse.dir")
    raise RoadlensError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> StoragePath:
    """Return a unique path under the scratch root."""
    return StoragePath(
        spark, f"{get_scratch_root(spark)}/roadlens-{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> StoragePath:
    """Create an empty directory with the same lifetime as data pinned in the current scope."""
    path = new_scratch_path(spark, purpose)
    path.make_folder()
    register_cleanup(path)
    return path


def register_cleanup(path: StoragePath) -> None:
    """Schedule a path from `new_scratch_path` for deletion.

    It is deleted when the current `scratch_scope` ends, or at application exit if there is none.
    """
    paths = _scope_paths.get()
    if paths is None:
        path.remove_at_exit()
    else:
        paths.append(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything pinned inside the block on exit. Write out any results before then."""
    paths: list[StoragePath] = []
    token = _scope_paths.set(paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in paths:
            path.remove()


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to Parquet on shared storage and return a DataFrame over that copy.

    This truncates the lineage, freezes nondeterministic results, and gives the optimizer accurate
    size statistics for join planning. An already pinned DataFrame is returned unchanged.
    """
    if rows in _pinned_paths:
        return rows
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    try:
        rows.write.option(_SUCCESS_MARKER_CONF, False).parquet(str(path))
    finally:
        register_cleanup(path)
    pinned_df = spark.read.schema(rows.schema).parquet(str(path))
    _pinned_paths[pinned_df] = path
    return pinned_df


def release(*pinned_dfs: DataFrame) -> None:
    """Delete the files of pinned DataFrames before their scope ends, making them unusable."""
    for rows in pinned_dfs:
        _pinned_paths.pop(rows).remove()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes.

    Otherwise they remain until the driver runs garbage collection, so a multi-step job needs disk
    space for all of them at once. The session's original setting is restored on exit.
    """
    with _cleanups_lock:
        saved_values = _cleanups_by_session.setdefault(spark, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanups_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, saved_values.pop())
