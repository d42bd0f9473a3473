"""Partial aggregates of the reading fact table per delivery month, used to build analytic tables.

Unlike means, sums and counts are additive across months. When a month is reloaded, the analytic
tables need only that month's readings and the stored aggregates of the other months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, try_divide

from roadlens.functions.numeric import sum_or_zero
from roadlens.functions.temporal import extract_hour, weekday_name
from roadlens.warehouse.facts import with_date


def profile_key_columns() -> list[Column]:
    """Return the month, weekday and hour grouping columns. A null hour defaults to 0."""
    return [
        month("fecha").cast("long").alias("mes"),
        weekday_name("fecha").alias("dia_semana"),
        coalesce("hora", lit(0)).alias("hora"),
    ]


def detector_sums(reading_facts: DataFrame) -> DataFrame:
    """Build `SUMAS_DETECTOR`, with one row per period and detector."""
    return reading_facts.groupBy("periodo", "detector_id").agg(*_partial_aggregates())


def hourly_sums(reading_facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Build `SUMAS_HORARIAS` by period, detector and `profile_key_columns`, keeping null keys."""
    hourly = with_date(
        reading_facts.withColumn("hora", extract_hour(col("hora"))), dates
    )
    return hourly.groupBy("periodo", "detector_id", *profile_key_columns()).agg(
        *_partial_aggregates()
    )


def traffic_aggregates_from_sums() -> list[Column]:
    """Return mean speed and total volume aggregates for either sums table, defaulting to 0."""
    mean_speed = try_divide(F.sum("suma_velocidad"), F.sum("velocidades"))
    return [
        coalesce(mean_speed, lit(0.0)).alias("velocidad_media"),
        sum_or_zero("suma_volumen").alias("volumen_total"),
    ]


def _partial_aggregates() -> list[Column]:
    return [
        F.sum("velocidad").alias("suma_velocidad"),
        count("velocidad").alias("velocidades"),
        F.sum("volume").alias("suma_volumen"),
    ]
