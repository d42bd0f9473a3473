"""Clean the raw feeds. Invalid values become null and never cause a row to be dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from roadlens.functions.file_names import period_of_file
from roadlens.functions.geo import with_lat_lon
from roadlens.functions.numeric import finite
from roadlens.functions.temporal import (
    is_valid_time,
    make_local_timestamp,
    parse_date,
    parse_hour,
    parse_minute,
)
from roadlens.functions.text import without_null_tokens
from roadlens.operators.projection import with_expensive_columns
from roadlens.schemas import (
    NO_FILE_ORIGIN,
    ORIGIN_COLUMN,
    STG_DETECTORES,
    STG_LESIONADOS,
    STG_SENSORES,
)
from roadlens.sources.task_size import coalesce_for_aggregation

_CLEANERS = {"string": without_null_tokens, "double": finite}
_PARSERS = {"fecha": parse_date, "hora": parse_hour, "minuto": parse_minute}
_PROVENANCE_COLUMNS = ("feed", "archivo")


def clean_values(raw: DataFrame) -> DataFrame:
    """Parse dates, hours and minutes, and replace null tokens, NaN and infinities with null.

    Accepts any subset of a feed's columns. Strings are not trimmed.
    """
    cleaned = {
        name: _CLEANERS[dtype](col(name))
        for name, dtype in raw.dtypes
        if dtype in _CLEANERS and name not in (*_PARSERS, *_PROVENANCE_COLUMNS)
    }
    parsed = {
        name: parse(col(name))
        for name, parse in _PARSERS.items()
        if name in raw.columns
    }
    return (with_expensive_columns(raw, parsed) if parsed else raw).withColumns(cleaned)


def clean_tally(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the `row_count` for each combination of cleaned values in `columns`.

    Rows are aggregated first, so each raw combination is parsed once rather than once per row.
    """
    raw_counts = raw.groupBy(*columns).agg(count("*").alias("row_count"))
    return (
        clean_values(raw_counts)
        .groupBy(*columns)
        .agg(F.sum("row_count").alias("row_count"))
    )


def clean_sensor_rows(raw_sensors: DataFrame) -> DataFrame:
    """Apply `clean_values` and add `minuto` and `reading_time` (null for an invalid date or time)."""
    cleaned = clean_values(raw_sensors.withColumn("minuto", col("hora")))
    hour, minute = col("hora"), col("minuto")
    reading_time = when(
        is_valid_time(hour, minute), make_local_timestamp(col("fecha"), hour, minute)
    )
    return cleaned.withColumn("reading_time", reading_time)


def clean_file_names(rows: DataFrame) -> DataFrame:
    """Replace null tokens in `archivo` with null. `clean_values` skips it to keep files distinct."""
    return rows.withColumn("archivo", without_null_tokens(col("archivo")))


def with_origin(rows: DataFrame) -> DataFrame:
    """Add `ORIGIN_COLUMN` with the default `NO_FILE_ORIGIN` if the column is missing."""
    return (
        rows
        if ORIGIN_COLUMN in rows.columns
        else rows.withColumn(ORIGIN_COLUMN, lit(NO_FILE_ORIGIN).cast("long"))
    )


def with_period(rows: DataFrame) -> DataFrame:
    """Add `periodo`, parsed from the file name in `archivo`."""
    return with_expensive_columns(rows, {"periodo": period_of_file(col("archivo"))})


def conform_sensors(raw_sensors: DataFrame) -> DataFrame:
    """Clean the sensor rows and add their period."""
    return with_period(clean_sensor_rows(raw_sensors)).select(*STG_SENSORES.columns)


def conform_injuries(raw_injuries: DataFrame) -> DataFrame:
    """Clean the injury rows and add latitude and longitude alongside their UTM coordinates."""
    cleaned = clean_file_names(clean_values(with_origin(raw_injuries)))
    return with_lat_lon(cleaned).select(*STG_LESIONADOS.columns)


def detector_variants(raw_sensors: DataFrame, *by: str) -> DataFrame:
    """Return each distinct combination of detector attributes, including those with a null code.

    `by` lists additional raw columns to group by, such as the file or the date.
    """
    attribute_columns = (
        "dsc_avenida",
        "dsc_int_anterior",
        "dsc_int_siguiente",
        "latitud",
        "longitud",
    )
    rows = with_origin(raw_sensors if by else coalesce_for_aggregation(raw_sensors))
    variants = clean_tally(rows, "cod_detector", *attribute_columns, ORIGIN_COLUMN, *by)
    return variants.drop("row_count").toDF(*STG_DETECTORES.columns, *by)
