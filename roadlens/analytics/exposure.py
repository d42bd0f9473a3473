"""Injury rates relative to traffic exposure.

Each fact table is aggregated to a common grain before joining to avoid fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    hour,
    isnotnull,
    lit,
    try_divide,
    weekday,
    when,
)

from roadlens.functions.numeric import divide_if_positive
from roadlens.functions.temporal import WEEKDAYS, weekday_name


def compute_daily_exposure(
    dates: DataFrame, readings: DataFrame, persons: DataFrame
) -> DataFrame:
    """Aggregate traffic and injuries for every date in the date dimension."""
    traffic = readings.groupBy("fecha").agg(
        count("*").alias("readings"),
        avg("velocidad").alias("velocidad_media"),
        F.sum("volume").alias("volumen_total"),
    )
    injuries = persons.groupBy("fecha").agg(count("*").alias("injuries"))
    date_spine = dates.select("fecha", weekday_name("fecha").alias("dia_semana"))
    joined = date_spine.join(traffic, "fecha", "left").join(injuries, "fecha", "left")
    return _with_injury_rate(joined.fillna(0, "readings"))


def estimate_daily_traffic(counts: DataFrame) -> DataFrame:
    """Estimate average daily traffic per detector from cleaned vehicle counts of any period.

    Readings are bucketed into 48 slots: 24 weekday hours and 24 weekend hours. Averaging within
    each slot keeps reporting gaps and missing months from biasing the estimate, which is null
    unless all slots were observed.
    """
    lane_keys = ["cod_detector", "id_carril"]
    valid_counts = counts.dropna(subset=[*lane_keys, "reading_time"]).where(
        col("volumen_hora") >= 0
    )
    days_per_week = when(weekday("reading_time") < 5, 5).otherwise(2).alias("days")
    slot_count = count("*")
    return (
        valid_counts.groupBy(*lane_keys, "reading_time")
        .agg(F.min("volumen_hora").alias("flow"))
        .groupBy(*lane_keys, days_per_week, hour("reading_time").alias("hora"))
        .agg(avg("flow").alias("flow"))
        .groupBy("cod_detector", "days", "hora")
        .agg((F.sum("flow") * col("days")).alias("a_week"))
        .groupBy("cod_detector")
        .agg(
            slot_count.alias("slots_observed"),
            when(slot_count == 48, F.sum("a_week") / 7).alias("daily_traffic"),
        )
    )


def compute_segment_injury_rates(
    segments: DataFrame, traffic: DataFrame, num_days: int
) -> DataFrame:
    """Compute segment injuries per million vehicles, extrapolating `daily_traffic` to `num_days`."""
    measures = segments.select("cod_detector", "volumen_total", "cantidad_siniestros")
    rate = divide_if_positive(
        1e6 * col("cantidad_siniestros"), col("daily_traffic") * num_days
    )
    joined = measures.join(traffic, "cod_detector", "left").fillna(0, "slots_observed")
    return joined.withColumn("injuries_per_million", rate)


def compute_hour_of_week_exposure(
    profile: DataFrame, assigned_persons: DataFrame
) -> DataFrame:
    """Aggregate traffic volume and detector-assigned injuries for all 168 hours of the week."""
    join_keys = ["dia_semana", "hora"]
    hour_spine = profile.sparkSession.range(24, numPartitions=1).select(
        explode(lit(list(WEEKDAYS))).alias("dia_semana"), col("id").alias("hora")
    )
    traffic = profile.groupBy(*join_keys).agg(
        F.sum("volumen_total").alias("volumen_total")
    )
    injuries = (
        _filter_valid_hours(assigned_persons)
        .groupBy(weekday_name("fecha").alias("dia_semana"), "hora")
        .agg(count("*").alias("injuries"))
    )
    return _with_injury_rate(
        hour_spine.join(traffic, join_keys, "left").join(injuries, join_keys, "left")
    )


def get_traffic_at_crash_hours(
    readings: DataFrame, assigned_persons: DataFrame
) -> DataFrame:
    """Return the nearest detector's traffic and hour-of-week baseline speed for each crash hour."""
    join_keys = ["cod_detector", "fecha", "hora"]
    crashes = (
        _filter_valid_hours(assigned_persons)
        .groupBy(*join_keys)
        .agg(count("*").alias("injuries"))
    )
    traffic = (
        readings.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("readings"),
            F.sum("velocidad").alias("speed_sum"),
            count("velocidad").alias("speeds"),
            F.sum("volume").alias("volumen_total"),
        )
    )
    # Each window partition holds at most one row per week.
    window = Window.partitionBy("cod_detector", weekday("fecha"), "hora")
    baseline_speed = try_divide(
        F.sum("speed_sum").over(window), F.sum("speeds").over(window)
    )
    return (
        traffic.join(crashes, join_keys, "full")
        .select(
            *join_keys,
            "injuries",
            coalesce("readings", lit(0)).alias("readings"),
            try_divide("speed_sum", "speeds").alias("velocidad_media"),
            "volumen_total",
            baseline_speed.alias("usual_speed"),
        )
        .dropna(subset="injuries")
    )


def _filter_valid_hours(persons: DataFrame) -> DataFrame:
    return persons.where(isnotnull("fecha") & col("hora").between(0, 23))


def _with_injury_rate(totals: DataFrame) -> DataFrame:
    rate = divide_if_positive(1e6 * col("injuries"), col("volumen_total"))
    return totals.fillna(0, ["volumen_total", "injuries"]).withColumn(
        "injuries_per_million", rate
    )
