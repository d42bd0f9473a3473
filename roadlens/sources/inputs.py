"""Read raw input tables from `<data_dir>/<table>.parquet`, either a file or a directory.

If that path is missing, a table that another job has stored in `data_dir` is used instead.
"""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from roadlens.errors import MissingInputError
from roadlens.functions.numeric import isin_integers
from roadlens.schemas import (
    COUNTS_FEED,
    CRASH_INJURIES,
    ORIGIN_COLUMN,
    RAW_SENSORS,
    SPEED_FEED,
    SPEED_READINGS,
    VEHICLE_COUNTS,
    Table,
)
from roadlens.sources.columns import require_columns
from roadlens.sources.paths import StoragePath
from roadlens.sources.store import TableStore

Reader = Callable[[SparkSession, str, Table], DataFrame]

_SOURCE_TABLES = {
    RAW_SENSORS: (SPEED_READINGS, VEHICLE_COUNTS),
    CRASH_INJURIES: (CRASH_INJURIES,),
}
_FILE_ID = "xxhash64(_metadata.file_path)"

# Single-file tables have their columns validated only once per file version.
_file_check_cache: dict[tuple[Table, str], tuple[int, int] | None] = {}


def input_path(spark: SparkSession, data_dir: str, table: Table) -> StoragePath:
    path = StoragePath(spark, f"{data_dir}/{table.name}.parquet")
    if path.exists():
        return path
    if (store := TableStore(spark, data_dir)).has(table):
        return store.path(table)
    raise MissingInputError(f"input {table.name} is missing: there is no {path}")


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema, validating that no columns are missing."""
    path = input_path(spark, data_dir, table)
    version = path.file_version()
    if version is None or _file_check_cache.get((table, str(path))) != version:
        require_columns(spark, table, [str(path)])
        _file_check_cache[table, str(path)] = version
    return spark.read.schema(table.ddl).parquet(str(path))


def to_raw_sensor_schema(df: DataFrame, feed: str) -> DataFrame:
    """Conform speed or count rows to their shared schema; the other feed's measures are null."""
    tagged_df = df.withColumn("feed", lit(feed))
    return tagged_df.selectExpr(
        *(
            (
                name
                if name in tagged_df.columns
                else f"CAST(NULL AS {data_type}) AS {name}"
            )
            for name, data_type in RAW_SENSORS.columns.items()
        ),
        *{ORIGIN_COLUMN}.intersection(tagged_df.columns),
    )


def read_raw_sensors(
    spark: SparkSession, data_dir: str, reader: Reader = read_input
) -> DataFrame:
    """Union both sensor feeds as `RAW_SENSORS`. The result is a stream if `reader` returns one."""
    speeds_df = to_raw_sensor_schema(
        reader(spark, data_dir, SPEED_READINGS), SPEED_FEED
    )
    return speeds_df.union(
        to_raw_sensor_schema(reader(spark, data_dir, VEHICLE_COUNTS), COUNTS_FEED)
    )


class ParquetFeeds:
    """Parquet `FeedFiles` for one or both raw tables, with files listed at construction time."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Collection[Table] = tuple(_SOURCE_TABLES),
    ) -> None:
        input_tables = [
            source
            for table in _SOURCE_TABLES
            if table in tables
            for source in _SOURCE_TABLES[table]
        ]
        self._spark = spark
        # List before scanning, so a file modified in between keeps its old version and is reloaded.
        paths = (str(input_path(spark, data_dir, table)) for table in input_tables)
        self._listings = [spark.read.load(path, "binaryFile") for path in paths]
        self._scans = {
            table: read_input(spark, data_dir, table) for table in input_tables
        }

    def listing(self) -> DataFrame:
        metadata_exprs = (
            f"{_FILE_ID} AS {ORIGIN_COLUMN}",
            "_metadata.file_path",
            "_metadata.file_size AS size_bytes",
            "unix_micros(_metadata.file_modification_time) AS modified",
        )
        return reduce(
            DataFrame.union, (df.selectExpr(*metadata_exprs) for df in self._listings)
        )

    def digests(self, origins: Collection[int] | None = None) -> DataFrame:
        """Return an empty DataFrame: hashing a Parquet file's rows costs as much as a reload."""
        return self._spark.range(0).selectExpr(
            f"id AS {ORIGIN_COLUMN}", "string(id) AS digest"
        )

    def rows(self, origins: Collection[int] | None = None) -> dict[Table, DataFrame]:
        file_filter = lit(True) if origins is None else isin_integers(_FILE_ID, origins)
        raw_dfs = {
            table: df.where(file_filter).withColumn(ORIGIN_COLUMN, expr(_FILE_ID))
            for table, df in self._scans.items()
        }
        if SPEED_READINGS in raw_dfs:
            speeds_df = to_raw_sensor_schema(raw_dfs.pop(SPEED_READINGS), SPEED_FEED)
            raw_dfs[RAW_SENSORS] = speeds_df.union(
                to_raw_sensor_schema(raw_dfs.pop(VEHICLE_COUNTS), COUNTS_FEED)
            )
        return raw_dfs
