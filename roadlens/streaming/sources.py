"""Streaming sources for the feeds, and helpers for writing a stream to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from roadlens.functions.file_names import relative_path
from roadlens.schemas import Table
from roadlens.sources.inputs import input_path, read_raw_sensors
from roadlens.sources.paths import StoragePath
from roadlens.sources.scratch import scratch_scope
from roadlens.sources.store import TableStore

MAX_BATCH_BYTES = 64 * 2**30
# By default, Spark ignores new files that are over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

BatchHandler = Callable[[TableStore, DataFrame, int], None]


def stream_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    return stream_parquet(spark, input_path(spark, data_dir, table), table.ddl)


def stream_parquet(spark: SparkSession, path: StoragePath, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    # File sources require a directory. A glob pattern lets the path be a single file as well.
    return (
        _file_stream_reader(spark)
        .schema(schema)
        .parquet(f"{path.parent}/{{{path.name}}}")
    )


def stream_raw_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both sensor feeds as a single stream with the `RAW_SENSORS` schema."""
    return read_raw_sensors(spark, data_dir, stream_input)


def stream_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Stream the `file_path` and `size_bytes` of each CSV file that arrives under a directory.

    As in any Spark file stream, names starting with "_" or "." mark incomplete files and are skipped.
    """
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = _file_stream_reader(spark).load(csv_dir, "binaryFile", schema, **options)
    file_path = relative_path(
        col("_metadata.file_path"), StoragePath(spark, csv_dir).depth
    )
    return files.select(file_path.alias("file_path"), col("length").alias("size_bytes"))


def build_store_writer(
    stream: DataFrame, store: TableStore, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `handler`. Set a trigger on it and start it.

    The checkpoint is saved in the store under `name`, so the same call resumes after a restart.
    An interrupted batch is then replayed, so `handler` must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(store, batch, batch_id)

    checkpoint_dir = str(store.root / "progress" / name)
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _file_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=_MAX_FILE_AGE
    )
