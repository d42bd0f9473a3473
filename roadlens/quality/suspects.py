"""Find detectors and crash positions that pass row-level validation but skew the analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    try_divide,
    when,
    zeroifnull,
)

from roadlens.analytics.segments import MIN_RELIABLE_VOLUME
from roadlens.functions.geo import is_valid_utm
from roadlens.operators.ranking import exact_quantiles
from roadlens.operators.scaling import with_summary
from roadlens.sources.scratch import pin
from roadlens.warehouse.dimensions import explode_street_names
from roadlens.warehouse.readings import has_complete_key

# A fallback position has more streets than any real junction, each in under half of its rows.
_MIN_DISTINCT_STREETS = 6
_MAX_TOP_STREET_SHARE = 0.5


def diagnose_low_volumes(
    lane_minutes: DataFrame, detectors: DataFrame, min_volume: int = MIN_RELIABLE_VOLUME
) -> DataFrame:
    """Return the detectors below `min_volume`, with a `cause` that tells a technician what to fix.

    `lane_minutes` covers all files. `volumen_total` is the volume used in reports, which includes
    only counts with a matching speed row; `counted_volume` and `hours` include all counts.

    Causes:
        `no_counts`: the detector never reported a count.
        `no_speeds`: no count has a speed row, or it would reach the threshold if all had one.
        `gaps`: it would reach the threshold if it also covered as many hours as the median detector.
        `low_flow`: it would still fall short, so it either undercounts or sees little traffic.
    """
    has_count = isnotnull("volume")
    is_paired = (col("speed_rows") > 0) & has_complete_key()
    hourly_volumes = (
        lane_minutes.where(has_count)
        .groupBy("cod_detector", "fecha", "hora")
        .agg(
            F.sum(when(is_paired, col("volume"))).alias("paired"),
            F.sum("volume").alias("volume"),
        )
    )
    totals = hourly_volumes.groupBy("cod_detector").agg(
        F.sum("paired").alias("volumen_total"),
        F.sum("volume").alias("counted_volume"),
        count_if(isnotnull("fecha") & isnotnull("hora")).alias("hours"),
    )
    detector_codes = detectors.select(col("codigo").alias("cod_detector"))
    detector_stats = pin(
        detector_codes.join(totals, "cod_detector", "left").fillna(0, "hours")
    )
    median_hours = exact_quantiles(detector_stats, "hours", {"usual_hours": 0.5}).drop(
        "n"
    )

    paired_volume = col("volumen_total")
    counted_volume = col("counted_volume")
    projected_volume = try_divide(counted_volume, "hours") * col("usual_hours")
    cause = (
        when(counted_volume.isNull(), "no_counts")
        .when(paired_volume.isNull() | (counted_volume >= min_volume), "no_speeds")
        .when(projected_volume >= min_volume, "gaps")
        .otherwise("low_flow")
    )
    low_volume_df = with_summary(
        detector_stats.where(zeroifnull(paired_volume) < min_volume), median_hours
    )
    diagnosed_df = low_volume_df.withColumns(
        {"projected_volume": projected_volume, "cause": cause}
    )
    return diagnosed_df.fillna(0, ["volumen_total", "counted_volume"])


def find_fallback_positions(injuries: DataFrame) -> DataFrame:
    """Find positions linked to many unrelated streets, typical of a geocoder's default point.

    Each injury at such a point is attributed to all of those streets, and the point appears as a
    false hotspot.
    """
    coord_cols = ["x", "y"]
    located_df = injuries.where(is_valid_utm(col("x"), col("y")))
    description_counts = pin(located_df.groupBy(*coord_cols, "calle").count())
    street_stats = (
        explode_street_names(
            description_counts.withColumn("text", col("calle")), "text"
        )
        .groupBy(*coord_cols, "nombre")
        .agg(F.sum("count").alias("mentions"))
        .groupBy(*coord_cols)
        .agg(count("*").alias("streets"), F.max("mentions").alias("top"))
    )
    row_counts = description_counts.groupBy(*coord_cols).agg(
        F.sum("count").alias("row_count")
    )
    return (
        row_counts.join(
            street_stats.where(col("streets") >= _MIN_DISTINCT_STREETS), coord_cols
        )
        .withColumn("top_street_share", col("top") / col("row_count"))
        .where(col("top_street_share") < _MAX_TOP_STREET_SHARE)
        .drop("top")
    )
