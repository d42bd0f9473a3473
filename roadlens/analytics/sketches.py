"""Approximate statistics over the cleaned sensor rows, using one scan and shuffling only sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from roadlens.analytics.traffic import SPEED_QUANTILES
from roadlens.functions.temporal import format_year_month

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def estimate_speed_quantiles(sensors: DataFrame) -> DataFrame:
    """Estimate the median and 85th-percentile speed per avenue and hour, including duplicates."""
    estimates = percentile_approx(
        "velocidad", list(SPEED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sensors.where(isnotnull("reading_time") & (col("velocidad") >= 0))
        .groupBy(col("dsc_avenida").alias("avenida"), "hora")
        .agg(
            count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(SPEED_QUANTILES)),
        )
    )


def estimate_coverage(sensors: DataFrame) -> DataFrame:
    """Estimate distinct lane minutes, detector days and detectors per feed and month.

    Overall estimates use the month key `all`. They merge the monthly sketches to avoid a second scan.
    """
    metric_keys = {
        "lane_minutes": ("cod_detector", "id_carril", "reading_time"),
        "detector_days": ("cod_detector", "fecha"),
        "detectors": ("cod_detector",),
    }
    sketches = (
        hll_sketch_agg(xxhash64(*key), _HLL_PRECISION_BITS).alias(name)
        for name, key in metric_keys.items()
    )
    monthly_sketches = (
        sensors.dropna(subset=list(metric_keys["lane_minutes"]))
        .groupBy("feed", trunc("fecha", "month").alias("month"))
        .agg(count("*").alias("row_count"), *sketches)
    )
    month_keys = array(format_year_month("month"), lit("all"))
    return (
        monthly_sketches.withColumn("month_key", explode(month_keys))
        .groupBy("feed", "month_key")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_keys
            ),
        )
    )
