"""Score road segments (one per detector) by their traffic and nearby injuries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from roadlens.analytics.sums import traffic_aggregates_from_sums
from roadlens.functions.geo import GLOBE, with_lat_lon
from roadlens.functions.numeric import divide_or_numerator, mean_or_zero, sum_or_zero
from roadlens.functions.temporal import date_to_period
from roadlens.operators.lookup import lookup_join
from roadlens.operators.nearest import nearest
from roadlens.operators.scaling import scale_by_max
from roadlens.schemas import TRAMOS_ANALITICA
from roadlens.sources.scratch import pin
from roadlens.warehouse.facts import get_detector_keys

# Maximum distance (inclusive) at which a crash is assigned to its nearest detector.
ASSIGNMENT_RADIUS_M = 500
# Added to the max-normalized volume to keep the risk finite for segments without traffic.
VOLUME_FLOOR = 0.001
# Detectors below this annual volume are assumed to undercount and are excluded from reports.
MIN_RELIABLE_VOLUME = 836_344

MEASURES = ("velocidad_media", "volumen_total", "cantidad_siniestros")
INDICES = ("indice_eficiencia", "indice_riesgo")


def traffic_aggregates() -> list[Column]:
    """Return aggregate expressions for mean speed (not volume-weighted) and total volume."""
    return [
        mean_or_zero("velocidad").alias("velocidad_media"),
        sum_or_zero("volume").alias("volumen_total"),
    ]


def detectors_to_segments(detectors: DataFrame) -> DataFrame:
    """Conform detectors to the analytics schema, filling missing coordinates with 0 degrees."""
    return detectors.withColumnRenamed("codigo", "cod_detector").fillna(
        0.0, list(GLOBE.columns)
    )


def aggregate_sites_from_persons(persons: DataFrame) -> DataFrame:
    """Count `injuries` per crash site, converting to lat/lon once per site instead of per person."""
    return with_lat_lon(persons.groupBy("x", "y").agg(count("*").alias("injuries")))


def aggregate_sites_from_facts(
    injury_facts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count `injuries` per `ubicacion_id` in the injury fact table and join its coordinates."""
    positions = locations.select(col("id").alias("ubicacion_id"), *GLOBE.columns)
    counts = injury_facts.groupBy("ubicacion_id").agg(count("*").alias("injuries"))
    return counts.join(positions, "ubicacion_id")


def assign_sites(
    sites: DataFrame, detectors: DataFrame, radius: float | None = ASSIGNMENT_RADIUS_M
) -> DataFrame:
    """Add the nearest `cod_detector` and `distance` to each distinct site, or nulls if unmatched."""
    return nearest(
        sites, detectors_to_segments(detectors), "cod_detector", GLOBE, radius
    )


def join_persons_to_sites(persons: DataFrame, assigned_sites: DataFrame) -> DataFrame:
    """Add `cod_detector` to each person, dropping those whose site has no assigned detector."""
    matched_sites = assigned_sites.select("x", "y", "cod_detector").dropna()
    return lookup_join(persons, matched_sites, ["x", "y"], "inner")


def count_injuries_by_detector(
    assigned_sites: DataFrame, *group_cols: str
) -> DataFrame:
    grouped = assigned_sites.dropna(subset="cod_detector").groupBy(
        *group_cols, "cod_detector"
    )
    return grouped.agg(F.sum("injuries").alias("cantidad_siniestros"))


def with_indices(measures: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add efficiency and risk indices from `MEASURES`, max-normalized within `group_cols`.

    Efficiency increases with volume and speed. Risk increases with injuries relative to volume.
    Null measures are treated as 0.
    """
    scaled = scale_by_max(
        pin(measures.fillna(0, list(MEASURES))),
        {"_volume": col("volumen_total"), "_speed": col("velocidad_media")},
        group_cols,
    )
    exposure = col("_volume") + VOLUME_FLOOR
    injuries = col("cantidad_siniestros")
    scored = scale_by_max(
        scaled, {"_risk": divide_or_numerator(injuries, exposure)}, group_cols
    )
    return scored.select(
        *measures.columns,
        (100 * col("_volume") * col("_speed")).alias("indice_eficiencia"),
        (100 * col("_risk")).alias("indice_riesgo"),
    )


def score_segments(
    detectors: DataFrame, traffic: DataFrame, assigned_sites: DataFrame
) -> DataFrame:
    """Build `TRAMOS_ANALITICA`: measures and indices for every detector, even without traffic."""
    measures = (
        detectors_to_segments(detectors)
        .join(traffic, "cod_detector", "left")
        .join(count_injuries_by_detector(assigned_sites), "cod_detector", "left")
    )
    return with_indices(measures).select(*TRAMOS_ANALITICA.columns)


def rate_warehouse(
    detectors: DataFrame,
    locations: DataFrame,
    detector_sums: DataFrame,
    injury_facts: DataFrame,
    radius: float = ASSIGNMENT_RADIUS_M,
) -> DataFrame:
    """Run `score_segments` on the warehouse tables, aggregating each fact table before joining."""
    traffic_by_id = detector_sums.groupBy("detector_id").agg(
        *traffic_aggregates_from_sums()
    )
    traffic = traffic_by_id.join(get_detector_keys(detectors), "detector_id").drop(
        "detector_id"
    )
    assigned = assign_sites(
        pin(aggregate_sites_from_facts(injury_facts, locations)), detectors, radius
    )
    return score_segments(detectors, traffic, assigned)


def score_segments_by_radius(
    detectors: DataFrame, traffic: DataFrame, sites: DataFrame, radii: Sequence[int]
) -> DataFrame:
    """Compute injuries and risk per assignment radius, using one search at the largest radius."""
    radius_col = explode(lit(list(radii)).cast("array<long>")).alias("radius_m")
    assigned = assign_sites(sites, detectors, max(radii)).select("*", radius_col)
    injuries = count_injuries_by_detector(
        assigned.where("distance <= radius_m"), "radius_m"
    )
    measures = (
        detectors_to_segments(detectors)
        .join(traffic, "cod_detector", "left")
        .select(*traffic.columns, radius_col)
        .join(injuries, ["radius_m", "cod_detector"], "left")
    )
    scored = with_indices(measures, ["radius_m"])
    return scored.select(
        "radius_m", "cod_detector", "cantidad_siniestros", "indice_riesgo"
    )


def score_segments_by_month(
    detectors: DataFrame,
    periods: Sequence[int],
    readings: DataFrame,
    assigned_persons: DataFrame,
) -> DataFrame:
    """Score every detector for each month in `periods`, bucketing rows by their event date."""
    join_keys = ["periodo", "cod_detector"]
    month = date_to_period("fecha").alias("periodo")
    traffic = readings.groupBy(month, "cod_detector").agg(*traffic_aggregates())
    injuries = assigned_persons.groupBy(month, "cod_detector").agg(
        count("*").alias("cantidad_siniestros")
    )
    # Periods below 100 come from file names without a year, so they cannot match any date.
    valid_periods = lit([period for period in periods if period > 100]).cast(
        "array<long>"
    )
    measures = (
        detectors_to_segments(detectors)
        .select(explode(valid_periods).alias("periodo"), "cod_detector")
        .join(traffic, join_keys, "left")
        .join(injuries, join_keys, "left")
    )
    return with_indices(measures, ["periodo"]).select(*join_keys, *MEASURES, *INDICES)
