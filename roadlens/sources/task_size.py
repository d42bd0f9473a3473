"""Keep tasks over sensor rows small enough to sort and aggregate in memory.

Spark sizes tasks by compressed bytes. A sensor row takes about four bytes on disk and fifty times
that in a sort, so with the default 128 MB a task would hold gigabytes and spill them to disk.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Target number of sensor rows per task. These settings affect only partitioning, never results.
TASK_ROWS = 2**20
_MAX_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 4 * TASK_ROWS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * TASK_ROWS,
    # Tasks read whole row groups, so several must fit in one task.
    "parquet.block.size": 2**20,
    # Small files should still share a task.
    "spark.sql.files.openCostInBytes": 2**17,
}
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# With one open writer per table partition, a task does not need to sort its rows before writing.
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16
# Omitting the codegen stage ID from class names lets identical subplans share a compiled class.
_CODEGEN_CLASS_ID_CONF = "spark.sql.codegen.useIdInClassName"
_AGGREGATION_TASK_BYTES = 2**27

Settings = Mapping[str, str | int | None]

# Per session: the original settings and the `rows` argument of each active `small_tasks` block.
_blocks: WeakKeyDictionary[SparkSession, tuple[Settings, list[int]]] = (
    WeakKeyDictionary()
)
_blocks_lock = Lock()


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Cap task size for queries in the block, so more input yields more tasks, not larger ones.

    Shuffles get enough partitions for `rows` rows. Session size limits that are already lower are
    kept. The original settings are restored when the last active block exits.
    """
    with _blocks_lock:
        if spark not in _blocks:
            conf_keys = (
                *_MAX_SIZE_SETTINGS,
                _INITIAL_PARTITIONS_CONF,
                _WRITERS,
                _CODEGEN_CLASS_ID_CONF,
            )
            original_conf = {key: spark.conf.get(key, None) for key in conf_keys}
            _apply_settings(spark, _small_task_settings(original_conf))
            _blocks[spark] = original_conf, []
        original_conf, row_counts = _blocks[spark]
        row_counts.append(rows)
        default_partitions = int(
            original_conf[_INITIAL_PARTITIONS_CONF]
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        if (required_partitions := max(row_counts) // TASK_ROWS) > default_partitions:
            spark.conf.set(_INITIAL_PARTITIONS_CONF, required_partitions)
    try:
        yield
    finally:
        with _blocks_lock:
            row_counts.remove(rows)
            if not row_counts:
                _apply_settings(spark, _blocks.pop(spark)[0])


def coalesce_for_aggregation(rows: DataFrame) -> DataFrame:
    """Coalesce `rows` into default-sized partitions before a per-detector aggregation.

    Each task emits a partial aggregate for every detector it sees. With small tasks, the shuffle
    would grow with the number of rows times the number of detectors.
    """
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = max(
        2 * rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _AGGREGATION_TASK_BYTES,
    )
    return rows.coalesce(num_partitions) if num_partitions < 2**31 else rows


def cap_size_setting(spark: SparkSession, key: str, max_bytes: int) -> None:
    """Cap a session size setting at `max_bytes`, keeping the current value if it is smaller."""
    spark.conf.set(key, min(_parse_bytes(spark.conf.get(key)), max_bytes))


def _small_task_settings(original_conf: Settings) -> Settings:
    sizes = {
        key: min(_parse_bytes(original_conf[key] or limit), limit)
        for key, limit in _MAX_SIZE_SETTINGS.items()
    }
    return sizes | {
        _WRITERS: original_conf[_WRITERS] or _OPEN_FILES,
        _CODEGEN_CLASS_ID_CONF: "false",
    }


def _parse_bytes(size: str | int) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", str(size).lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _apply_settings(spark: SparkSession, settings: Settings) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
