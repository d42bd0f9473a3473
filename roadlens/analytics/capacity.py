"""Estimate lane capacity, utilisation and the speed-flow relationship."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    regr_intercept,
    regr_slope,
    when,
)

from roadlens.operators.lookup import lookup_join
from roadlens.operators.ranking import exact_quantiles
from roadlens.sources.scratch import pin

# Flow quantile used as the lane capacity. Higher readings are treated as outliers.
CAPACITY_QUANTILE = 0.99


def estimate_lane_capacities(
    readings: DataFrame, quantile: float = CAPACITY_QUANTILE
) -> DataFrame:
    """Estimate `lane_capacity` (vehicles/hour) and `utilisation` per detector with moving traffic.

    `free_speed` and `capacity_speed` are the least-squares fit of speed on flow, evaluated at zero
    flow and at capacity. Both are null if there is only one distinct flow value.
    """
    speed = col("velocidad")
    flow = col("volumen_hora")
    capacity = col("lane_capacity")
    valid = readings.where(isnotnull("cod_detector") & (speed > 0) & (flow > 0))
    valid = pin(valid.select("cod_detector", speed, flow))
    capacities = exact_quantiles(
        valid, "volumen_hora", {"lane_capacity": quantile}, ["cod_detector"]
    )

    free_speed = when(F.min(flow) < F.max(flow), regr_intercept(speed, flow))
    return (
        lookup_join(valid, capacities, ["cod_detector"], "inner")
        .where(flow <= capacity)
        .groupBy("cod_detector", "lane_capacity")
        .agg(
            count("*").alias("readings"),
            avg(flow / capacity).alias("utilisation"),
            free_speed.alias("free_speed"),
            (free_speed + regr_slope(speed, flow) * capacity).alias("capacity_speed"),
        )
    )
