"""Aggregations for each dashboard chart. Inputs must already have the slicer filters applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from roadlens.functions.temporal import WEEKDAYS
from roadlens.operators.ranking import with_row_numbers
from roadlens.operators.scaling import with_equal_width_bins
from roadlens.warehouse.facts import with_date

HISTOGRAM_BINS = 12


def crash_map(segments: DataFrame) -> DataFrame:
    """Sum injuries and risk by coordinates, combining detectors at the same location."""
    return segments.groupBy("latitud", "longitud").agg(
        F.sum("cantidad_siniestros").alias("crashes"),
        F.sum("indice_riesgo").alias("risk"),
    )


def avenue_indices(segments: DataFrame) -> DataFrame:
    """Sum the efficiency and risk indices by avenue. Totals for a long avenue can exceed 100."""
    return segments.groupBy("avenida").agg(
        F.sum("indice_eficiencia").alias("efficiency"),
        F.sum("indice_riesgo").alias("risk"),
    )


def with_volume_bins(segments: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Bin segments by total volume. Call this before filtering to keep the bin edges stable."""
    return with_equal_width_bins(segments, "volumen_total", bins)


def volume_histogram(binned_segments: DataFrame) -> DataFrame:
    bin_counts = binned_segments.groupBy("bin_no", "bin_start").agg(
        count("*").alias("detectors")
    )
    return _rank_descending(bin_counts, "detectors", "bin_no")


def speed_heatmap(profile: DataFrame) -> DataFrame:
    """Pivot mean speed by hour and weekday. Each cell is an unweighted mean of the profile means."""
    speed = col("velocidad_media")
    weekday = col("dia_semana")
    weekday_aggs = (avg(when(weekday == name, speed)).alias(name) for name in WEEKDAYS)
    return profile.groupBy("hora").agg(*weekday_aggs)


def hourly_volume(profile: DataFrame) -> DataFrame:
    return _volume_by(profile, "hora", "dia_semana")


def monthly_volume(profile: DataFrame) -> DataFrame:
    return _volume_by(profile, "mes")


def danger_share(classes: DataFrame) -> DataFrame:
    """Return the count and share of detectors in each danger class."""
    class_counts = classes.groupBy("categoria_peligrosidad").agg(
        count("*").alias("detectors")
    )
    ranked = _rank_descending(class_counts, "detectors", "categoria_peligrosidad")
    share = col("detectors") / ranked.agg(F.sum("detectors")).scalar()
    return ranked.select(*class_counts.columns, share.alias("share"), "position")


def danger_map(classes: DataFrame) -> DataFrame:
    """Return the mean risk and one avenue name for each danger class and coordinate pair."""
    return classes.groupBy("categoria_peligrosidad", "latitud", "longitud").agg(
        avg("indice_riesgo").alias("risk"), F.min("avenida").alias("avenida")
    )


def priority_funnel(priorities: DataFrame) -> DataFrame:
    priority_counts = priorities.groupBy("prioridad_radar").agg(
        count("*").alias("detectors")
    )
    return _rank_descending(priority_counts, "detectors", "prioridad_radar")


def camera_map(priorities: DataFrame) -> DataFrame:
    score = col("score_radar").alias("score")
    return priorities.select(
        "cod_detector", "prioridad_radar", "latitud", "longitud", score
    )


def build_location_table(
    dates: DataFrame, locations: DataFrame, injury_facts: DataFrame
) -> DataFrame:
    """Return every location with its injury count and its first and last injury dates."""
    injuries_by_location = (
        with_date(injury_facts, dates)
        .groupBy(col("ubicacion_id").alias("id"))
        .agg(
            count("*").alias("injuries"),
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
        )
    )
    return locations.join(injuries_by_location, "id", "left").fillna(0, "injuries")


def _volume_by(profile: DataFrame, *group_columns: str) -> DataFrame:
    volume_totals = profile.groupBy(*group_columns).agg(
        F.sum("volumen_total").alias("volume")
    )
    return _rank_descending(volume_totals, "volume", *group_columns)


def _rank_descending(df: DataFrame, measure: str, *tiebreakers: str) -> DataFrame:
    """Add a `position` row number, ordered by `measure` descending and then by `tiebreakers`."""
    return with_row_numbers(df, [desc(measure), *tiebreakers], "position")
