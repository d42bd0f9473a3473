"""Daily, weekly and seasonal traffic patterns.

`readings` arguments have the `READING_COLUMNS`. Window functions run on hourly or coarser
aggregates, so partition size is bounded by the date range rather than by a detector's row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from roadlens.analytics.segments import detectors_to_segments, traffic_aggregates
from roadlens.analytics.sums import profile_key_columns, traffic_aggregates_from_sums
from roadlens.functions.numeric import divide_if_positive
from roadlens.functions.temporal import is_weekend, make_local_timestamp
from roadlens.operators.ranking import exact_quantiles
from roadlens.schemas import PERFIL_TEMPORAL
from roadlens.sources.scratch import pin

# The 85th percentile is the standard measure of free-flow speed.
SPEED_QUANTILES = {"speed_p50": 0.50, "speed_p85": 0.85}
CONGESTION_SPEED_RATIO = 0.5


def weekly_cycle(readings: DataFrame) -> DataFrame:
    """Aggregate traffic by detector, month, weekday and hour. A null hour defaults to 0."""
    valid_readings = readings.dropna(subset=["cod_detector", "fecha"])
    return valid_readings.groupBy("cod_detector", *profile_key_columns()).agg(
        *traffic_aggregates()
    )


def temporal_profile(detectors: DataFrame, hourly_sums: DataFrame) -> DataFrame:
    """Build `PERFIL_TEMPORAL`: the fact table's `weekly_cycle` plus detector avenue and position."""
    keys = ["detector_id", "mes", "dia_semana", "hora"]
    profile = (
        hourly_sums.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*traffic_aggregates_from_sums())
    )
    enriched = profile.join(
        detectors_to_segments(detectors), col("detector_id") == col("id")
    )
    return enriched.select(*PERFIL_TEMPORAL.columns)


def aggregate_by_hour_of_week(profile: DataFrame) -> DataFrame:
    """Roll up a profile across months, averaging the monthly speeds and summing the volumes."""
    return profile.groupBy("cod_detector", "dia_semana", "hora").agg(
        avg("velocidad_media").alias("velocidad_media"),
        F.sum("volumen_total").alias("volumen_total"),
    )


def find_peak_hours(profile: DataFrame) -> DataFrame:
    """Return the busiest hour per detector and day of the week, breaking ties by earliest hour."""
    peak_row = F.min(struct(-col("volumen_total"), "hora", "velocidad_media"))
    peak_volume = F.max("volumen_total")
    day_volume = F.sum("volumen_total")
    return (
        aggregate_by_hour_of_week(profile)
        .groupBy("cod_detector", "dia_semana")
        .agg(
            peak_row["hora"].alias("peak_hour"),
            peak_volume.alias("peak_volume"),
            day_volume.alias("day_volume"),
            divide_if_positive(peak_volume, day_volume).alias("peak_share"),
            peak_row["velocidad_media"].alias("peak_speed"),
        )
    )


def compare_weekend_to_weekday(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Compare weekend and weekday mean speed and mean hourly flow per avenue and hour."""
    weekend = is_weekend("fecha")
    metrics = {
        "weekday_speed": when(~weekend, col("velocidad")),
        "weekend_speed": when(weekend, col("velocidad")),
        "weekday_flow": when(~weekend, col("volumen_hora")),
        "weekend_flow": when(weekend, col("volumen_hora")),
    }
    # Pre-aggregate so that the avenue join handles 24 rows per detector instead of every reading.
    by_detector = (
        readings.dropna(subset=["fecha", "hora"])
        .groupBy(col("cod_detector").alias("codigo"), "hora")
        .agg(
            *(F.sum(value).alias(f"{name}_sum") for name, value in metrics.items()),
            *(count(value).alias(f"{name}_n") for name, value in metrics.items()),
        )
    )
    means = (
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name)
        for name in metrics
    )
    return (
        by_detector.join(detectors.select("codigo", "avenida"), "codigo")
        .groupBy("avenida", "hora")
        .agg(*means)
        .withColumn("speed_difference", col("weekend_speed") - col("weekday_speed"))
        .withColumn("flow_ratio", try_divide("weekend_flow", "weekday_flow"))
    )


def filter_valid_speeds(readings: DataFrame) -> DataFrame:
    """Keep readings with a detector code and a valid speed. Negative speeds are error codes."""
    return readings.where(isnotnull("cod_detector") & (col("velocidad") >= 0))


def compute_speed_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the exact median, 85th-percentile and maximum speed per detector."""
    levels = SPEED_QUANTILES | {"speed_max": 1.0}
    quantiles = exact_quantiles(
        filter_valid_speeds(readings), "velocidad", levels, ["cod_detector"]
    )
    return quantiles.withColumnRenamed("n", "readings")


def aggregate_hourly_speeds(readings: DataFrame) -> DataFrame:
    """Aggregate readings with a valid speed by detector, date and hour."""
    valid_readings = filter_valid_speeds(readings).dropna(subset=["fecha", "hora"])
    return valid_readings.groupBy("cod_detector", "fecha", "hora").agg(
        *traffic_aggregates()
    )


def find_congestion_episodes(
    readings: DataFrame, speed_ratio: float = CONGESTION_SPEED_RATIO
) -> DataFrame:
    """Find each segment's runs of consecutive hours below `speed_ratio` times its free-flow speed."""
    speeds = pin(
        readings.select("cod_detector", "fecha", "hora", "velocidad", "volume")
    )
    congested_hours = (
        aggregate_hourly_speeds(speeds)
        .join(compute_speed_quantiles(speeds), "cod_detector")
        .where(col("velocidad_media") < speed_ratio * col("speed_p85"))
    )
    # Gaps and islands: the hour minus its row number is constant within a run of consecutive hours.
    epoch_hour = unix_date("fecha") * 24 + col("hora")
    run_id = epoch_hour - row_number().over(
        Window.partitionBy("cod_detector").orderBy(epoch_hour)
    )
    return (
        congested_hours.withColumn("run", run_id)
        .groupBy("cod_detector", "run")
        .agg(
            F.min(make_local_timestamp(col("fecha"), col("hora"))).alias("start_time"),
            count("*").alias("hour_count"),
            F.min("velocidad_media").alias("min_speed"),
            F.sum("volumen_total").alias("volumen_total"),
        )
        .drop("run")
    )
