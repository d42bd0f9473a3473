"""Detector version history (SCD Type 2), which the one-row-per-detector dimension does not keep."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from roadlens.warehouse.conform import clean_tally


def build_detector_versions(raw_sensors: DataFrame) -> DataFrame:
    """Return one row per date range in which a detector had the same avenue and position.

    Each day uses its most frequently reported state, so an outlier row does not create a version.
    Days without data do not end a version.
    """
    state_counts = clean_tally(
        raw_sensors, "cod_detector", "fecha", "dsc_avenida", "latitud", "longitud"
    ).dropna()
    state = struct(col("dsc_avenida").alias("avenida"), "latitud", "longitud").alias(
        "state"
    )
    most_frequent_state = F.min(struct(-col("row_count"), state))["state"]
    daily_states = state_counts.groupBy("cod_detector", "fecha").agg(
        most_frequent_state.alias("state")
    )

    # Each detector has one row per day, so ordering by date is deterministic.
    detector_window = Window.partitionBy("cod_detector").orderBy("fecha")
    has_changed = ~col("state").eqNullSafe(lag("state").over(detector_window))
    return (
        daily_states.withColumn("changed", has_changed)
        .where("changed")
        .select(
            "cod_detector",
            row_number().over(detector_window).cast("long").alias("version_no"),
            "state.*",
            col("fecha").alias("valid_from"),
            lead("fecha").over(detector_window).alias("valid_to"),
        )
    )
