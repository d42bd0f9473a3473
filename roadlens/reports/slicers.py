"""Dashboard slicers. They only filter rows and never recompute scores."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from roadlens.analytics.segments import MIN_RELIABLE_VOLUME, traffic_aggregates


def volume_between(
    low: int | None = MIN_RELIABLE_VOLUME, high: int | None = None
) -> Column:
    """Return a filter on total segment volume. Bounds are inclusive, and None means unbounded."""
    condition = lit(True)
    if low is not None:
        condition &= col("volumen_total") >= low
    if high is not None:
        condition &= col("volumen_total") <= high
    return condition


def category_in(column: str, values: Collection[str]) -> Column:
    """Return a filter on a categorical column, such as danger class or camera priority."""
    return col(column).isin(*values)


def summarize_rating_combinations(
    classes: DataFrame, priorities: DataFrame
) -> DataFrame:
    """Aggregate detector count, injuries and volume range by danger class and camera priority."""
    return (
        classes.join(
            priorities.select("cod_detector", "prioridad_radar"), "cod_detector"
        )
        .groupBy("categoria_peligrosidad", "prioridad_radar")
        .agg(
            count("*").alias("detectors"),
            F.sum("cantidad_siniestros").alias("injuries"),
            F.min("volumen_total").alias("min_volume"),
            F.max("volumen_total").alias("max_volume"),
        )
    )


def aggregate_daily_readings(readings: DataFrame, volume_filter: Column) -> DataFrame:
    """Aggregate daily traffic for detectors whose total volume matches. Null dates are kept."""
    daily_df = (
        readings.dropna(subset="cod_detector")
        .groupBy("cod_detector", "fecha")
        .agg(count("*").alias("readings"), *traffic_aggregates())
    )
    # Each window partition holds only one row per day.
    detector_volume = F.sum("volumen_total").over(Window.partitionBy("cod_detector"))
    with_totals_df = daily_df.select(
        struct("*").alias("day"), detector_volume.alias("volumen_total")
    )
    return with_totals_df.where(volume_filter).select("day.*")
