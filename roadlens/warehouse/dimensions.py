"""Build the four dimensions. Surrogate keys are deterministic and consecutive, starting at 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    dayofmonth,
    explode,
    lit,
    lower,
    month,
    regexp_replace,
    sort_array,
    split,
    upper,
    year,
)

from roadlens.functions.numeric import min_row
from roadlens.functions.text import strip
from roadlens.operators.ranking import with_row_numbers
from roadlens.schemas import (
    DIM_CALLE,
    DIM_DETECTOR,
    DIM_FECHA,
    DIM_UBICACION,
    STG_LUGARES,
)

# Values of `tipo`. A location with both types gets the sensor type, which sorts first.
SENSOR_PLACE_COLUMN = "avenida"
CRASH_PLACE_COLUMN = "calle_siniestro"

LOCATION_ORDER = ("descripcion", "latitud", "longitud")
DETECTOR_ATTRIBUTES = (
    "avenida",
    "int_anterior",
    "int_siguiente",
    "latitud",
    "longitud",
)

# Description format: streets are separated by a slash or by "esq." (corner of), where the dot may
# be any character. A bare number is a kilometre marker or house number, not a street name.
_SEPARATOR = " / "
_FIRST_CORNER_PATTERN = r"(?s)\A(.*?) esq. "
_INVALID_NAME_PATTERN = r"\A(-?\d+\.?\d*)?\z"


def get_distinct_dates(deliveries: DataFrame) -> DataFrame:
    """Return each distinct `fecha` with its year, month and day. Missing dates are not filled in."""
    date_parts = {
        "anio": year("fecha"),
        "mes": month("fecha"),
        "dia": dayofmonth("fecha"),
    }
    dates = deliveries.select("fecha").dropna().distinct()
    return dates.withColumns(
        {name: part.cast("long") for name, part in date_parts.items()}
    )


def date_dimension(deliveries: DataFrame) -> DataFrame:
    return with_row_numbers(get_distinct_dates(deliveries), ["fecha"]).select(
        *DIM_FECHA.columns
    )


def deduplicate_detectors(variants: DataFrame) -> DataFrame:
    """Keep the smallest variant per detector code, so all five attributes come from the same row."""
    min_variant = min_row(*DETECTOR_ATTRIBUTES)
    grouped_by_code = variants.dropna(subset="codigo").groupBy("codigo")
    return grouped_by_code.agg(
        *(min_variant[name].alias(name) for name in DETECTOR_ATTRIBUTES)
    )


def detector_dimension(variants: DataFrame) -> DataFrame:
    return with_row_numbers(deduplicate_detectors(variants), ["codigo"]).select(
        *DIM_DETECTOR.columns
    )


def places(variants: DataFrame, injuries: DataFrame) -> DataFrame:
    """Return the distinct descriptions of each coordinate pair from detectors and crash reports."""
    sensor_places = variants.select(
        "avenida", "latitud", "longitud", lit(SENSOR_PLACE_COLUMN)
    )
    crash_places = injuries.select(
        "calle", "latitud", "longitud", lit(CRASH_PLACE_COLUMN)
    )
    return sensor_places.union(crash_places).toDF(*STG_LUGARES.columns).distinct()


def aggregate_locations(distinct_places: DataFrame) -> DataFrame:
    """Concatenate the descriptions of each coordinate pair. Null coordinates form a location too.

    The input is already deduplicated, so each collected list holds only what goes into the output
    value, regardless of how many source rows reference the location.
    """
    descriptions = array_join(sort_array(collect_list("descripcion")), _SEPARATOR)
    return distinct_places.groupBy("latitud", "longitud").agg(
        descriptions.alias("descripcion"), F.min("tipo").alias("tipo")
    )


def location_dimension(distinct_places: DataFrame) -> DataFrame:
    locations = aggregate_locations(distinct_places)
    return with_row_numbers(locations, LOCATION_ORDER).select(*DIM_UBICACION.columns)


def explode_street_names(df: DataFrame, description_column: str) -> DataFrame:
    """Replace a description column with `nombre`, producing one row per street name."""
    other_columns = [name for name in df.columns if name != description_column]
    pipe_delimited = regexp_replace(lower("piece"), _FIRST_CORNER_PATTERN, "$1|")
    return (
        df.select(
            *other_columns,
            explode(split(description_column, _SEPARATOR)).alias("piece")
        )
        .select(*other_columns, explode(split(pipe_delimited, r"\|")).alias("fragment"))
        .select(*other_columns, upper(strip("fragment")).alias("nombre"))
        .where(~col("nombre").rlike(_INVALID_NAME_PATTERN))
        .distinct()
    )


def street_dimension(locations: DataFrame) -> DataFrame:
    """Build the street dimension, with one row per location and uppercase street name."""
    descriptions = locations.select(col("id").alias("ubicacion"), "descripcion")
    streets = explode_street_names(descriptions, "descripcion")
    return with_row_numbers(streets, ["ubicacion", "nombre"]).select(*DIM_CALLE.columns)
