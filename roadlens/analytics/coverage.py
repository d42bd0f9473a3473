"""Detector coverage of the road network: gaps, overlaps and continuous corridors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    upper,
)

from roadlens.analytics.segments import ASSIGNMENT_RADIUS_M, assign_sites
from roadlens.functions.geo import GLOBE, is_valid_position
from roadlens.functions.text import null_if_empty, strip
from roadlens.operators.components import with_connected_components
from roadlens.operators.grid import join_within_radius
from roadlens.operators.lookup import lookup_join
from roadlens.operators.ranking import with_row_numbers
from roadlens.sources.scratch import pin


def filter_valid_positions(detectors: DataFrame) -> DataFrame:
    """Return detector dimension rows with valid coordinates, keyed by `cod_detector`."""
    valid_detectors = detectors.where(is_valid_position(*GLOBE.position()))
    return valid_detectors.withColumnRenamed("codigo", "cod_detector")


def find_nearby_detector_pairs(
    detectors: DataFrame, radius: float = ASSIGNMENT_RADIUS_M
) -> DataFrame:
    """Return all pairs of detectors within `radius` of each other, with the lower code first."""
    positions = pin(
        filter_valid_positions(detectors).select(
            "cod_detector", "avenida", *GLOBE.columns
        )
    )
    same_avenue = coalesce(col("avenida") == col("site.avenida"), lit(False))
    return (
        join_within_radius(positions, positions, GLOBE, radius)
        .select(
            col("cod_detector").alias("cod_a"),
            col("site.cod_detector").alias("cod_b"),
            col("distance").alias("distance_m"),
            same_avenue.alias("same_avenue"),
        )
        .where("cod_a < cod_b")
    )


def find_unmonitored_sites(
    sites: DataFrame, detectors: DataFrame, radius: float = ASSIGNMENT_RADIUS_M
) -> DataFrame:
    """Rank sites with no detector within `radius` by most injuries and add the nearest detector."""
    unassigned = assign_sites(sites, detectors, radius).where(isnull("cod_detector"))
    with_nearest = assign_sites(
        unassigned.select(*sites.columns), detectors, radius=None
    ).select(
        "ubicacion_id",
        "injuries",
        col("cod_detector").alias("nearest_code"),
        col("distance").alias("distance_m"),
    )
    return with_row_numbers(
        with_nearest, [desc("injuries"), "ubicacion_id"], "position"
    )


def build_corridors(segments: DataFrame) -> DataFrame:
    """Group each avenue's segments into corridors by shared cross streets, with corridor totals."""
    avenue, *cross_streets = (
        null_if_empty(upper(strip(name)))
        for name in ("avenida", "int_anterior", "int_siguiente")
    )
    intersection_keys = ["avenue", "cross_street"]
    endpoints = segments.select(
        "cod_detector",
        avenue.alias("avenue"),
        explode(array(*cross_streets)).alias("cross_street"),
    ).dropna()
    # Linking to the lowest code per intersection gives the same components as linking all pairs.
    min_codes = endpoints.groupBy(*intersection_keys).agg(
        F.min("cod_detector").alias("lowest")
    )
    edges = lookup_join(endpoints, min_codes, intersection_keys, "inner").select(
        "lowest", "cod_detector"
    )

    measures = segments.select("cod_detector", "volumen_total", "cantidad_siniestros")
    components = pin(
        with_connected_components(measures, "cod_detector", edges, "corridor_id")
    )
    totals = components.groupBy("corridor_id").agg(
        count("*").alias("corridor_detectors"),
        F.sum("volumen_total").alias("corridor_volume"),
        F.sum("cantidad_siniestros").alias("corridor_injuries"),
    )
    return lookup_join(components, totals, ["corridor_id"]).select(
        "cod_detector", *totals.columns
    )
