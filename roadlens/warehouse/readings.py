"""Join the speed feed with the count feed by lane and minute.

Both feeds go through one aggregation on the reading key, which deduplicates and joins them in a
single shuffle. Partial aggregation collapses heavily duplicated keys before that shuffle.
"""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, shiftleft, when

from roadlens.functions.numeric import min_row
from roadlens.functions.temporal import (
    is_valid_time,
    make_local_timestamp,
    epoch_minutes,
)
from roadlens.schemas import COUNTS_FEED, SPEED_FEED
from roadlens.warehouse.conform import clean_sensor_rows
from roadlens.warehouse.deliveries import get_paired_periods, filter_by_periods

READING_KEY = ("cod_detector", "fecha", "hora", "minuto", "id_carril", "periodo")
MINUTE_KEY = ("periodo", "cod_detector", "id_carril", "reading_time")
MEASURES = ("velocidad", "volume", "volumen_hora")


def lane_minutes(sensors: DataFrame) -> DataFrame:
    """Return one row per reading key, with per-feed row counts and the deduplicated measures."""
    return merge_lane_minutes(with_row_counts(sensors))


def with_row_counts(sensors: DataFrame) -> DataFrame:
    """Add the per-feed row counts (0 or 1) that `merge_lane_minutes` sums."""
    feed_flags = {
        "speed_rows": col("feed") == SPEED_FEED,
        "count_rows": col("feed") == COUNTS_FEED,
    }
    return sensors.withColumns(
        {name: flag.cast("long") for name, flag in feed_flags.items()}
    )


def merge_lane_minutes(minutes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Merge `lane_minutes` batches, keeping the minimum speed and the minimum count row per key.

    `passthrough_columns` must be functionally dependent on the key.
    """
    # This is a sort-based aggregation, which is fastest when the first column decides most comparisons.
    epoch_minute = epoch_minutes(col("fecha"), col("hora"), col("minuto"))
    sort_prefix = (
        shiftleft("cod_detector", 26).bitwiseXOR(epoch_minute).alias("_sort_lead")
    )
    min_count_row = min_row("volume", "volumen_hora")
    merged = minutes.groupBy(sort_prefix, *READING_KEY, *passthrough_columns).agg(
        F.sum("speed_rows").alias("speed_rows"),
        F.sum("count_rows").alias("count_rows"),
        F.min("velocidad").alias("velocidad"),
        min_count_row["volume"].alias("volume"),
        min_count_row["volumen_hora"].alias("volumen_hora"),
    )
    return merged.drop("_sort_lead")


def has_complete_key() -> Column:
    """Check that no key column is null. Other rows are deduplicated, but never matched across feeds."""
    return reduce(and_, map(isnotnull, READING_KEY))


def to_readings(minutes: DataFrame) -> DataFrame:
    """Convert the lane minutes that have a speed row to readings. Invalid times become null."""
    is_joinable = has_complete_key()
    has_valid_time = is_valid_time(col("hora"), col("minuto"))
    volume_columns = {
        name: when(is_joinable, col(name)) for name in ("volume", "volumen_hora")
    }
    time_columns = {
        name: when(has_valid_time, col(name)) for name in ("hora", "minuto")
    }
    with_speed = minutes.where(col("speed_rows") > 0)
    return with_speed.withColumns(volume_columns | time_columns).drop(
        "speed_rows", "count_rows"
    )


def get_delivered_minutes(
    raw_sensors: DataFrame, files: DataFrame, periods: Collection[int] | None = None
) -> DataFrame:
    """Return the `lane_minutes` for the given periods, or for all of `files` by default."""
    required_columns = (
        "feed",
        "archivo",
        "fecha",
        "hora",
        "cod_detector",
        "id_carril",
        *MEASURES,
    )
    sensor_rows = filter_by_periods(
        raw_sensors.select(*required_columns), files, periods
    )
    return lane_minutes(clean_sensor_rows(sensor_rows))


def get_paired_readings(raw_sensors: DataFrame, files: DataFrame) -> DataFrame:
    """Return the readings fact rows, limited to the periods that both feeds delivered."""
    return to_readings(
        get_delivered_minutes(raw_sensors, files, get_paired_periods(files))
    )


def get_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that have a complete key, with a `reading_time` column added."""
    reading_time = make_local_timestamp(col("fecha"), col("hora"), col("minuto"))
    return readings.where(has_complete_key()).withColumn("reading_time", reading_time)
