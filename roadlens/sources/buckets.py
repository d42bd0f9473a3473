"""Bucketed Parquet directories, which Spark can group and join on the bucket key without a shuffle.

Spark only tracks bucketing in its catalog, so each directory is registered as an external table
for the duration of one write or one block of reads. No persistent metastore is required.
Other readers see the directory as plain Parquet.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from roadlens.schemas import Table
from roadlens.sources.paths import StoragePath

# Prefix of an empty marker file suffixed with the bucket count. Overwriting the directory removes it.
_BUCKET_MARKER_PREFIX = "_buckets."


def get_bucket_count(folder: StoragePath) -> int | None:
    """Return the directory's bucket count, or None if it is not bucketed."""
    return next(
        (
            int(marker.name.removeprefix(_BUCKET_MARKER_PREFIX))
            for marker in folder.glob(f"{_BUCKET_MARKER_PREFIX}*")
        ),
        None,
    )


def repartition_by_bucket(df: DataFrame, table: Table, count: int) -> DataFrame:
    """Repartition by bucket ID so that each task does not write a file for every bucket.

    The top-level partition column is part of the rebalance key and large shuffle partitions are
    split, so parallelism scales with data volume even when there are few buckets.
    """
    with_bucket_df = df.withColumn("_bucket", pmod(F.hash(*table.bucket_by), count))
    return with_bucket_df.hint("rebalance", *table.partition_by[:1], "_bucket").drop(
        "_bucket"
    )


def save_bucketed(
    writer: DataFrameWriter, table: Table, folder: StoragePath, count: int
) -> None:
    """Write Parquet files bucketed by `table.bucket_by` and record the bucket count."""
    bucketed_writer = writer.bucketBy(count, *table.bucket_by)
    with _temp_table_name(folder.spark, table) as name:
        bucketed_writer.saveAsTable(name, format="parquet", path=str(folder))
    (folder / f"{_BUCKET_MARKER_PREFIX}{count}").touch()


@contextmanager
def bucketed_scan(
    table: Table,
    folder: StoragePath,
    count: int,
    leaves: Sequence[StoragePath] | None = None,
) -> Iterator[DataFrame]:
    """Yield a scan of the directory or the given leaf partitions, for use inside the `with` block."""
    spark = folder.spark
    bucket_columns = ", ".join(table.bucket_by)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    with _temp_table_name(spark, table) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {partition_clause} CLUSTERED BY ({bucket_columns}) "
            f"INTO {count} BUCKETS LOCATION {_sql_string_literal(str(folder))}"
        )
        if leaves:
            spark.sql(
                f"ALTER TABLE {name} ADD {' '.join(_partition_spec(table, leaf) for leaf in leaves)}"
            )
        elif leaves is None and table.partition_by:
            spark.catalog.recoverPartitions(name)
        yield spark.table(name).select(*table.columns)


@contextmanager
def _temp_table_name(spark: SparkSession, table: Table) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    name = f"roadlens_{table.name}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _partition_spec(table: Table, partition_path: StoragePath) -> str:
    partition_values = (
        part.split("=", 1)
        for part in str(partition_path).split("/")[-len(table.partition_by) :]
    )
    return f"PARTITION ({', '.join(f'{name} = {_sql_string_literal(value)}' for name, value in partition_values)})"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
