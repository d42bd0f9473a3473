"""Track the source files and periods delivered by each feed.

A sensor row's period is derived from its file name, never from its own date. A period is paired
when both sensor feeds delivered it, and only paired periods are loaded into the reading fact table.
"""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, isnotnull, least, lit, when

from roadlens.functions.numeric import sum_or_zero
from roadlens.operators.lookup import fits_broadcast, lookup_join
from roadlens.schemas import (
    COUNTS_FEED,
    INJURIES_FEED,
    ORIGIN_COLUMN,
    SPEED_FEED,
    STG_ENTREGAS,
)
from roadlens.warehouse.conform import clean_tally, with_origin, with_period

# Maximum number of file names to push down as a scan filter. Larger sets use a semi join.
_PUSHED_NAMES = 1000


def get_sensor_files(raw_sensors: DataFrame) -> DataFrame:
    """Return each distinct (`feed`, `archivo`) pair with its `periodo`."""
    return with_period(raw_sensors.select("feed", "archivo").distinct())


def daily_deliveries(raw_sensors: DataFrame, raw_injuries: DataFrame) -> DataFrame:
    """Build `STG_ENTREGAS`: like `get_sensor_files`, but with daily row counts for all three feeds."""
    group_columns = ("feed", "archivo", "fecha", ORIGIN_COLUMN)
    injuries = with_origin(raw_injuries).withColumn("feed", lit(INJURIES_FEED))
    row_counts = clean_tally(
        with_origin(raw_sensors)
        .select(*group_columns)
        .union(injuries.select(*group_columns)),
        *group_columns
    )
    return with_period(row_counts).select(*STG_ENTREGAS.columns)


def summarize_period_pairing(raw_sensors: DataFrame) -> DataFrame:
    """Count each feed's files and rows per `periodo`, and flag periods that both feeds delivered."""
    is_speed_feed = col("feed") == SPEED_FEED
    is_counts_feed = col("feed") == COUNTS_FEED
    files = with_period(raw_sensors.groupBy("feed", "archivo").count())
    periods = files.groupBy("periodo").agg(
        count_if(is_speed_feed).alias("speed_files"),
        count_if(is_counts_feed).alias("count_files"),
        sum_or_zero(when(is_speed_feed, col("count"))).alias("speed_rows"),
        sum_or_zero(when(is_counts_feed, col("count"))).alias("count_rows"),
    )
    in_both_feeds = least("speed_rows", "count_rows") > 0
    return periods.withColumn("paired", isnotnull("periodo") & in_both_feeds)


def get_periods_by_feed(files: DataFrame) -> dict[str, set[int]]:
    """Return the periods of each feed. Safe to collect, as there are only twelve per year."""
    periods = defaultdict(set)
    for feed, period in files.select("feed", "periodo").dropna().distinct().collect():
        periods[feed].add(period)
    return periods


def get_paired_periods(files: DataFrame) -> list[int]:
    """Return the periods that both feeds delivered, oldest first."""
    periods = get_periods_by_feed(files)
    return sorted(periods[SPEED_FEED] & periods[COUNTS_FEED])


def filter_by_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose `archivo` appears in `files`.

    Pushing the names down as a predicate lets the scan skip the row groups of all other files.
    """
    file_names = files.select("archivo").dropna().distinct()
    collected_names = [name for (name,) in file_names.take(_PUSHED_NAMES + 1)]
    if len(collected_names) > _PUSHED_NAMES:
        return lookup_join(rows, file_names, ["archivo"], "left_semi").select(
            *rows.columns
        )
    return rows.where(col("archivo").isin(collected_names))


def filter_by_periods(
    raw_sensors: DataFrame, files: DataFrame, periods: Collection[int] | None = None
) -> DataFrame:
    """Add `periodo` and filter to the given periods, or keep all rows if `periods` is None.

    A broadcast join with `files` is much cheaper than parsing each row's file name. The saving does
    not justify a shuffle, so the names are parsed when there are too many files to broadcast.
    """
    period_filter = lit(True) if periods is None else col("periodo").isin(list(periods))
    file_periods = files.select("archivo", "periodo").where(period_filter).distinct()
    if fits_broadcast(file_periods):
        return raw_sensors.join(broadcast(file_periods), "archivo")
    return with_period(raw_sensors).where(period_filter)
