"""Validate raw rows against the publishers' specs. Failures do not block warehouse loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from roadlens.functions.geo import is_valid_position
from roadlens.functions.temporal import has_explicit_hour
from roadlens.functions.text import strip_columns
from roadlens.operators.projection import with_expensive_columns
from roadlens.schemas import CRASH_INJURIES, RAW_SENSORS, Table
from roadlens.warehouse.conform import clean_values, clean_sensor_rows

SENSOR_QUARANTINE = Table(
    "cuarentena_sensores", RAW_SENSORS.columns | {"verdict": "string"}
)
INJURY_QUARANTINE = Table(
    "cuarentena_lesionados",
    CRASH_INJURIES.columns
    | {
        "problems": "array<struct<column_name: string, problem: string, bad_value: string>>"
    },
)

# Values allowed by the injury feed's spec, with the source spelling preserved.
ALLOWED_VALUES = {
    "rol": ("PASAJERO", "CONDUCTOR", "PEATON"),
    "zona": ("URBANA", "SUBURBANA", "RURAL"),
    "tipo_resultado": (
        "HERIDO LEVE",
        "HERIDO GRAVE",
        "FALLECIDO EN CENTRO DE ASISTENCIA",
        "FALLECIDO EN EN LUGAR",
    ),
    "tipo_vehiculo": ("AUTO", "MOTO", "CAMION", "BICICLETA", "OMNIBUS", "OTRO"),
}
# Columns that the injury feed's spec declares non-nullable.
REQUIRED_COLUMNS = (
    "fecha",
    "rol",
    "calle",
    "tipo_resultado",
    "tipo_siniestro",
    "dia_semana",
    "hora",
    "departamento",
    "novedad",
    "x",
    "y",
)


def feed_measure() -> Column:
    """Return the speed for a speed row, or the volume for a count row."""
    return coalesce("velocidad", col("volume").cast("double"))


def find_invalid_sensor_rows(raw_sensors: DataFrame) -> DataFrame:
    """Return the invalid rows in raw form, each with its first failed check as `verdict`."""
    verdict = (
        when(isnull("cod_detector"), "no_detector")
        .when(isnull("id_carril"), "no_lane")
        .when(isnull("fecha"), "bad_date")
        .when(isnull("reading_time") | ~has_explicit_hour(col("raw.hora")), "bad_time")
        .when(~is_valid_position(col("latitud"), col("longitud")), "bad_position")
        .when(feed_measure().isNull(), "no_measure")
        .when(feed_measure() < 0, "negative_measure")
    )
    cleaned_df = clean_sensor_rows(_with_raw_copy(raw_sensors))
    validated_df = with_expensive_columns(cleaned_df, {"verdict": verdict})
    return validated_df.select("raw.*", "verdict").dropna(subset="verdict")


def count_verdicts(raw_sensors: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count rows per file and verdict, deriving `ok` by subtraction to avoid validating twice."""
    file_cols = ["feed", "archivo"]
    invalid_counts = invalid_df.groupBy(*file_cols, "verdict").agg(
        count("*").alias("row_count")
    )
    total_counts = raw_sensors.groupBy(*file_cols).agg(count("*").alias("row_count"))
    valid_counts = (
        total_counts.union(invalid_counts.select(*file_cols, -col("row_count")))
        .groupBy(*file_cols)
        .agg(lit("ok").alias("verdict"), F.sum("row_count").alias("row_count"))
    )
    return invalid_counts.union(valid_counts.where(col("row_count") > 0))


def find_invalid_injury_rows(raw_injuries: DataFrame) -> DataFrame:
    """Return rows with missing or disallowed values in raw form, each with all its `problems`."""

    def flag_problem(name: str, problem_type: str, condition: Column) -> Column:
        details = struct(
            lit(name).alias("column_name"),
            lit(problem_type).alias("problem"),
            col(name).cast("string").alias("bad_value"),
        )
        return when(condition, details)

    problems = array(
        *(flag_problem(name, "missing", isnull(name)) for name in REQUIRED_COLUMNS),
        *(
            flag_problem(name, "undeclared", ~col(name).isin(*values))
            for name, values in ALLOWED_VALUES.items()
        ),
    )
    cleaned_df = clean_values(_with_raw_copy(raw_injuries)).withColumns(
        strip_columns(*ALLOWED_VALUES)
    )
    validated_df = with_expensive_columns(
        cleaned_df, {"problems": array_compact(problems)}
    )
    return validated_df.select("raw.*", "problems").where(size("problems") > 0)


def count_problems(invalid_df: DataFrame) -> DataFrame:
    """Count rows per column, problem type and invalid value."""
    problems = invalid_df.select(inline("problems"))
    return problems.groupBy(*problems.columns).agg(count("*").alias("row_count"))


def _with_raw_copy(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("raw", struct(*raw_df.columns))
