"""Prioritize locations and hours for speed enforcement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, percentile_approx, when

from roadlens.analytics.coverage import filter_valid_positions
from roadlens.analytics.segments import (
    ASSIGNMENT_RADIUS_M,
    INDICES,
    MEASURES,
    MIN_RELIABLE_VOLUME,
    assign_sites,
    score_segments,
)
from roadlens.analytics.traffic import aggregate_by_hour_of_week
from roadlens.functions.geo import GLOBE
from roadlens.operators.ranking import exact_quantiles
from roadlens.operators.scaling import scale_by_max, with_summary
from roadlens.operators.spacing import select_spaced_sites
from roadlens.sources.scratch import pin

# Weight of each max-normalized measure in the score.
SCORE_WEIGHTS = {
    "velocidad_media": 0.4,
    "cantidad_siniestros": 0.4,
    "volumen_total": 0.2,
}
# Score quantiles used as the lower thresholds for medium and high priority.
PRIORITY_QUANTILES = {"cut_p50": 0.50, "cut_p85": 0.85}

# Priority labels and their colours, as displayed in reports.
HIGH = "Prioridad Alta (Instalar)"
MEDIUM = "Prioridad Media (Monitorear)"
LOW = "Prioridad Baja (Seguro)"
PRIORITY_COLOURS = {HIGH: "Rojo", MEDIUM: "Amarillo", LOW: "Gris"}

# Approximate thresholds have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def with_score(
    df: DataFrame, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Add the weighted `score_radar`, which is 100 for a row with the maximum of every measure."""
    scaled = scale_by_max(df, {f"_{name}": col(name) for name in weights})
    score = 100 * sum(weight * col(f"_{name}") for name, weight in weights.items())
    return scaled.select(*df.columns, score.alias("score_radar"))


def prioritize(
    segments: DataFrame,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
    cuts: Mapping[str, float] = PRIORITY_QUANTILES,
) -> DataFrame:
    """Build `RECOMENDACION_RADARES` by adding a score, priority and colour to each segment."""
    scored = pin(with_score(segments, weights))
    prioritized = _with_priority(scored, exact_quantiles(scored, "score_radar", cuts))
    colour = coalesce(
        *(
            when(col("prioridad_radar") == label, value)
            for label, value in PRIORITY_COLOURS.items()
        )
    )
    return prioritized.select(
        *scored.columns, "prioridad_radar", colour.alias("color_radar_powerbi")
    )


def _with_priority(scored: DataFrame, cuts: DataFrame) -> DataFrame:
    score = col("score_radar")
    priority = when(score >= col("cut_p85"), HIGH).when(score >= col("cut_p50"), MEDIUM)
    return with_summary(scored, cuts).withColumn(
        "prioridad_radar", priority.otherwise(LOW)
    )


def rescore_reliable_detectors(
    priorities: DataFrame, sites: DataFrame, min_volume: int = MIN_RELIABLE_VOLUME
) -> DataFrame:
    """Recompute scores and priorities, excluding detectors with volume below `min_volume`.

    Their crashes are reassigned to the nearest remaining detector within the assignment radius,
    and the excluded detectors no longer affect normalization or priority thresholds.
    """
    reliable = pin(priorities.where(col("volumen_total") >= min_volume))
    detectors = reliable.drop(*MEASURES, *INDICES)
    traffic = reliable.select("cod_detector", "velocidad_media", "volumen_total")
    rescored = prioritize(
        score_segments(detectors, traffic, assign_sites(sites, detectors))
    )
    previous = reliable.select(
        "cod_detector", col("prioridad_radar").alias("earlier_priority")
    )
    current = rescored.select(
        "cod_detector", *MEASURES, *INDICES, "score_radar", "prioridad_radar"
    )
    return current.join(previous, "cod_detector")


def select_sites(
    priorities: DataFrame,
    detectors: DataFrame,
    spacing: float = 2 * ASSIGNMENT_RADIUS_M,
) -> DataFrame:
    """Select high- and medium-priority sites by score, spaced to avoid overlapping coverage."""
    positions = filter_valid_positions(detectors).select("cod_detector", *GLOBE.columns)
    eligible = priorities.where(col("prioridad_radar") != LOW)
    scores = eligible.select("cod_detector", "score_radar", "prioridad_radar")
    candidates = scores.join(positions, "cod_detector")
    assignments = select_spaced_sites(
        candidates, "cod_detector", "score_radar", GLOBE, spacing
    )
    is_selected = col("served_by") == col("cod_detector")
    return assignments.select(*scores.columns, is_selected.alias("chosen"), "served_by")


def score_enforcement_hours(
    profile: DataFrame, injuries_by_detector: DataFrame
) -> DataFrame:
    """Score each detector, weekday and hour for mobile checks, using approximate thresholds."""
    injuries = injuries_by_detector.select("cod_detector", "cantidad_siniestros")
    hourly = aggregate_by_hour_of_week(profile).join(injuries, "cod_detector", "left")
    scored = with_score(pin(hourly.fillna(0, "cantidad_siniestros"))).drop(*MEASURES)
    quantiles = percentile_approx(
        "score_radar", list(PRIORITY_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    thresholds = scored.agg(
        *(quantiles[i].alias(name) for i, name in enumerate(PRIORITY_QUANTILES))
    )
    return _with_priority(scored, thresholds)
