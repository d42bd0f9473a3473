"""Feed completeness checks and reconciliation between the feeds and the reading fact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    greatest,
    isnotnull,
    lag,
    last_day,
    lit,
    make_date,
    trunc,
    when,
)

from roadlens.functions.numeric import sum_or_zero
from roadlens.quality.validation import feed_measure
from roadlens.schemas import COUNTS_FEED, INJURIES_FEED, SPEED_FEED
from roadlens.warehouse.conform import clean_values
from roadlens.warehouse.readings import has_complete_key

STUDY_YEAR = 2022


def reconcile_readings(lane_minutes: DataFrame) -> DataFrame:
    """Count delivered, retained and matched rows per period, and sum the unmatched volume."""
    has_speed = col("speed_rows") > 0
    has_count = col("count_rows") > 0
    is_matched = has_speed & has_count & has_complete_key()
    is_unmatched_count = has_count & ~is_matched
    is_paired_period = isnotnull("periodo") & bool_or(has_count)
    return lane_minutes.groupBy("periodo").agg(
        F.sum("speed_rows").alias("speed_rows"),
        F.sum("count_rows").alias("count_rows"),
        count_if(has_speed).alias("speed_kept"),
        count_if(has_count).alias("counts_kept"),
        count_if(is_matched).alias("matched"),
        when(is_paired_period, count_if(has_speed)).otherwise(0).alias("fact_rows"),
        count_if(is_unmatched_count).alias("lost_counts"),
        sum_or_zero(when(is_unmatched_count, col("volume"))).alias("lost_volume"),
    )


def find_conflicting_readings(sensors: DataFrame) -> DataFrame:
    """Return the lane minutes with conflicting values in the same feed, within or across files."""
    key_cols = ["feed", "cod_detector", "id_carril", "reading_time"]
    return (
        sensors.dropna(subset=key_cols)
        .where(feed_measure().isNotNull())
        .groupBy(*key_cols, "velocidad", "volume")
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_values"),
            F.min(feed_measure()).alias("min_value"),
            F.max(feed_measure()).alias("max_value"),
        )
        .where(col("distinct_values") > 1)
    )


def summarize_sensor_files(raw_sensors: DataFrame) -> DataFrame:
    """Return each sensor file's row count, detector count, date range and control total."""
    grouped_by_file = clean_values(raw_sensors).groupBy("feed", "archivo")
    return grouped_by_file.agg(
        count("*").alias("row_count"),
        count_distinct("cod_detector").alias("detectors"),
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
        sum_or_zero(feed_measure()).alias("measure_sum"),
    )


def compute_calendar_coverage(
    deliveries: DataFrame, year: int = STUDY_YEAR
) -> DataFrame:
    """Count the days each feed covers in every month of `year` and any other month with data."""
    daily_counts = (
        deliveries.dropna(subset="fecha")
        .groupBy("feed", "fecha")
        .agg(F.sum("row_count").alias("n"))
        .withColumn("month_start", trunc("fecha", "month"))
    )
    expected_months = deliveries.sparkSession.range(1, 13, numPartitions=1).select(
        make_date(lit(year), col("id").cast("int"), lit(1))
    )
    key_cols = ["feed", "month_start"]
    feed_months = (
        daily_counts.select("month_start")
        .union(expected_months)
        .distinct()
        .select(
            explode(lit([SPEED_FEED, COUNTS_FEED, INJURIES_FEED])).alias("feed"),
            "month_start",
        )
    )

    day = dayofmonth("fecha")
    month_length = dayofmonth(last_day("month_start"))
    gap_before = (
        day
        - lag(day, default=0).over(Window.partitionBy(*key_cols).orderBy("fecha"))
        - 1
    )
    gap_at_end = month_length - coalesce(F.max(day), lit(0))
    return (
        feed_months.join(daily_counts.withColumn("gap", gap_before), key_cols, "left")
        .groupBy(*key_cols)
        .agg(
            sum_or_zero("n").alias("row_count"),
            count("fecha").alias("days_with_data"),
            (month_length - count("fecha")).alias("days_missing"),
            greatest(F.max("gap"), gap_at_end).cast("long").alias("longest_gap_days"),
        )
    )
