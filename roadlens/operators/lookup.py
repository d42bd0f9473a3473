"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadlens.sources.scratch import pin

# Split each hot key into salt buckets of at most a quarter of an average shuffle partition.
_SHARES_PER_PARTITION = 4
# Maximum in-memory size of a broadcast table, as a multiple of the threshold on compressed size.
_DECOMPRESSION_FACTOR = 8
# Even highly compressible keys take at least one bit per row in a Parquet file.
_ROWS_PER_STORED_BYTE = 8
_FIELD_BYTES = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-tolerant `df.join(lookup_df, on, how)` for an inner, left, semi or anti join.

    If `lookup_df` is within the session's broadcast threshold, it is broadcast and `df` is not
    shuffled. Otherwise a shuffle join is used, with the hot keys of `df` salted. Detecting hot keys
    scans the join key columns; if `df` is expensive to compute, pass a cheaper DataFrame with a
    similar key distribution as `skewed_like`. It affects only partition balance, never the result.
    """
    on = list(on)
    if not fits_broadcast(lookup_df):
        # Spark estimates an aggregate to be as large as its input. Materialize to get the real size.
        lookup_df = pin(lookup_df)
        if not fits_broadcast(lookup_df):
            hot_keys = _find_hot_keys(df if skewed_like is None else skewed_like, on)
            return _salted_join(df, lookup_df, on, how, hot_keys)
    return df.join(broadcast(lookup_df), on, how)


def fan_out_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner `lookup_join` in which each row may have a very large number of matches.

    Repartitions first because Spark sizes tasks by their input, so a few rows with a huge output
    would otherwise all go to one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return lookup_join(
        df.repartition(parallelism), lookup_df, on, "inner", skewed_like=df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check that `df` is within `spark.sql.autoBroadcastJoinThreshold` and small uncompressed too.

    Spark's estimate uses compressed bytes, where a long string repeated across many rows counts
    only once. The rows are therefore measured, unless all columns are fixed-width and the row count
    is guaranteed to be low.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > threshold:
        return False
    fixed_bytes, variable_sizes = _estimate_memory_size(struct("*"), df.schema)
    if (
        not variable_sizes
        and estimated_bytes * _ROWS_PER_STORED_BYTE * fixed_bytes
        <= _DECOMPRESSION_FACTOR * threshold
    ):
        return True
    [(measured_bytes,)] = (
        df.coalesce(1)
        .agg(F.sum(reduce(add, variable_sizes, lit(fixed_bytes))))
        .collect()
    )
    return (measured_bytes or 0) <= _DECOMPRESSION_FACTOR * threshold


def _estimate_memory_size(
    value: Column, data_type: DataType
) -> tuple[int, list[Column]]:
    """Return a value's fixed size in bytes and size expressions for its variable-length parts."""
    if isinstance(data_type, StructType):
        field_sizes = [
            _estimate_memory_size(value[field.name], field.dataType)
            for field in data_type
        ]
        return sum(fixed for fixed, _ in field_sizes), [
            size for _, sizes in field_sizes for size in sizes
        ]
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_memory_size(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, StringType | BinaryType):
        return _FIELD_BYTES, [zeroifnull(octet_length(value)).cast("long")]
    if not isinstance(data_type, ArrayType):
        return _FIELD_BYTES, []

    def add_element_size(acc: Column, element: Column) -> Column:
        return reduce(
            add, _estimate_memory_size(element, data_type.elementType)[1], acc
        )

    element_bytes, variable_sizes = _estimate_memory_size(
        value[0], data_type.elementType
    )
    size = array_size(value).cast("long") * element_bytes
    return _FIELD_BYTES, [
        zeroifnull(aggregate(value, size, add_element_size) if variable_sizes else size)
    ]


def _find_hot_keys(df: DataFrame, on: list[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket. There are at most `num_buckets`."""
    num_buckets = _SHARES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = df.groupBy(*on).agg(count("*").alias("_rows"))
    total_rows = key_counts.agg(F.sum("_rows")).scalar()
    salt_counts = key_counts.select(
        struct(*on).alias("_hot"),
        ceil(col("_rows") / total_rows * num_buckets).alias("_salts"),
    )
    return pin(salt_counts.where(col("_salts") > 1))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    # Salt null keys too: they never match in the join, but would all be shuffled to one task.
    is_hot = reduce(and_, (col(key).eqNullSafe(col("_hot")[key]) for key in on))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        flagged = side.join(broadcast(hot_keys), is_hot, "left")
        return flagged.select(*side.columns, salt.alias("_salt"))

    # Salt by source partition ID, which spreads identical rows without reading any column. Unlike a
    # random number or a row's position, it is stable across task retries.
    salted_df = with_salt(df, pmod(spark_partition_id(), num_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
