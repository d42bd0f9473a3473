"""Clustering of detectors by their weekday traffic profile, normalized for total volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
)

from roadlens.functions.temporal import is_weekend
from roadlens.operators.kmeans import fit_kmeans
from roadlens.sources.scratch import pin

NUM_CLUSTERS = 3
_SHARE_COLUMNS = [f"share_{hour}" for hour in range(24)]


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each hour's share of mean weekday volume, for detectors with data in all 24 hours."""
    hourly = (
        readings.where(~is_weekend("fecha") & (col("volume") >= 0))
        .dropna(subset=["cod_detector", "hora"])
        .groupBy("cod_detector", "hora")
        .agg(avg("volume").alias("mean"))
    )
    means, total = col("means"), col("total")
    return (
        hourly.groupBy("cod_detector")
        .agg(sort_array(collect_list(struct("hora", "mean")))["mean"].alias("means"))
        .withColumn("total", aggregate(means, lit(0.0), lambda acc, mean: acc + mean))
        .where((size(means) == len(_SHARE_COLUMNS)) & (total > 0))
        .select(
            "cod_detector",
            (array_position(means, array_max(means)) - 1).alias("peak_hour"),
            (array_max(means) / total).alias("peak_share"),
            *(
                (means[hour] / total).alias(name)
                for hour, name in enumerate(_SHARE_COLUMNS)
            ),
        )
    )


def cluster_daily_profiles(
    readings: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each detector's peak and `cluster_no`, numbering clusters by lowest detector code."""
    profiles = pin(build_daily_profiles(readings))
    clusters = fit_kmeans(profiles, _SHARE_COLUMNS, num_clusters)
    min_codes = sorted(
        profiles.groupBy(clusters.member).agg(F.min("cod_detector")).collect()
    )
    cluster_no = clusters.rank_by([code for _, code in min_codes]) + 1
    return profiles.withColumn("cluster_no", cluster_no).drop(*_SHARE_COLUMNS)
