"""Build the lane reading and injury fact tables, with foreign keys to the dimensions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from roadlens.functions.geo import is_valid_utm
from roadlens.functions.temporal import format_time
from roadlens.functions.text import strip_columns
from roadlens.operators.lookup import lookup_join
from roadlens.schemas import FACT_MEDICION, FACT_SINIESTROS
from roadlens.warehouse.readings import to_readings, lane_minutes
from roadlens.warehouse.staging import (
    repartition_by_detector,
    filter_current_paired_rows,
)

_PERSON_TEXT_COLUMNS = (
    "tipo_resultado",
    "tipo_siniestro",
    "usa_cinturon",
    "usa_casco",
    "sexo",
)
# Persons have no id, so rows within a file are deduplicated on these columns, before trimming.
PERSON_KEY = ("archivo", "fecha", "hora", *_PERSON_TEXT_COLUMNS, "edad", "x", "y")


def reading_fact(
    staged: DataFrame,
    dates: DataFrame,
    detectors: DataFrame,
    groups: Sequence[list[int]] = (),
    loose_rows: int = 0,
) -> DataFrame:
    """Build one row per lane and minute with a speed, from all or some periods of `STG_FILAS`.

    A date or detector code that is null or missing from its dimension yields a null foreign key.

    Spark assigns each bucket to a single task across all periods in a scan, so each of `groups` is
    scanned separately. Together, the groups must list every period exactly once. For unbucketed
    input, pass the row count as `loose_rows` to use `repartition_by_detector` instead.
    """
    rows = filter_current_paired_rows(staged)
    if loose_rows:
        rows = repartition_by_detector(rows, loose_rows)
    group_dfs = [rows.where(col("periodo").isin(group)) for group in groups] or [rows]
    readings = reduce(
        DataFrame.union, (to_readings(lane_minutes(group_df)) for group_df in group_dfs)
    )
    with_detector_id = lookup_join(
        readings, get_detector_keys(detectors), ["cod_detector"], skewed_like=staged
    )
    with_formatted_time = with_detector_id.withColumn(
        "hora", format_time(col("hora"), col("minuto"))
    )
    return with_formatted_time.join(
        _broadcast_date_keys(dates), "fecha", "left"
    ).select(*FACT_MEDICION.columns)


def deduplicate_persons(injuries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per person with valid coordinates. The key must determine `extra_columns`."""
    valid_injuries = injuries.where(is_valid_utm(col("x"), col("y")))
    return valid_injuries.select(*PERSON_KEY, *extra_columns).distinct()


def get_cleaned_persons(injuries: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply `deduplicate_persons`, then trim text. Rows that match only once trimmed are all kept."""
    return deduplicate_persons(injuries, *extra_columns).withColumns(
        strip_columns(*_PERSON_TEXT_COLUMNS)
    )


def injury_fact(
    injuries: DataFrame, dates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one row per deduplicated person with valid coordinates.

    Locations are joined on exact latitude and longitude, so `injuries` should be the stored table
    that `locations` was built from. This avoids relying on bit-identical recomputation of floats.
    """
    location_keys = locations.select(
        "latitud", "longitud", col("id").alias("ubicacion_id")
    )
    persons = get_cleaned_persons(injuries, "latitud", "longitud")
    with_location_id = lookup_join(
        persons, location_keys, ["latitud", "longitud"], skewed_like=injuries
    )
    return with_location_id.join(_broadcast_date_keys(dates), "fecha", "left").select(
        *FACT_SINIESTROS.columns
    )


def with_date(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add `fecha` to either fact table by joining the date dimension on `fecha_id`."""
    return facts.join(_broadcast_date_keys(dates), "fecha_id", "left")


def get_detector_keys(detectors: DataFrame) -> DataFrame:
    """Return the mapping between `cod_detector` and `detector_id`, for lookups in either direction."""
    return detectors.select(
        col("codigo").alias("cod_detector"), col("id").alias("detector_id")
    )


def _broadcast_date_keys(dates: DataFrame) -> DataFrame:
    # Safe to broadcast: this dimension has at most one row per day, regardless of feed size.
    return broadcast(dates.select("fecha", col("id").alias("fecha_id")))
