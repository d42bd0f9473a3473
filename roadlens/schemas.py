"""Schemas of all input and stored tables, with columns in order.

Table and column names stay in Spanish, the language of the feeds and of the people who read the
reports. The README has a glossary.
"""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema (column name -> SQL type) and partition columns.

    Rows within each file are sorted by `cluster_by`, so filters on that column can skip most data.
    A table with a `bucket_by` key may be stored bucketed by that key.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = None
    bucket_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


# The values of the `feed` column.
SPEED_FEED = "speed"
COUNTS_FEED = "counts"
INJURIES_FEED = "injuries"
# In `STG_FILAS` only: vehicle count files that replace earlier files with the same name.
REISSUES_FEED = "reissues"

# The lineage column identifying a staged row's source file, and its value for rows without one.
ORIGIN_COLUMN = "origen"
NO_FILE_ORIGIN = 0
# The delivery number of a store's initial load. Later deliveries increment from it.
INITIAL_DELIVERY_NO = 1

# Raw feeds. Dates and times are kept as strings because their formats vary.

_DETECTOR_SITE_COLUMNS = {
    "dsc_avenida": "string",
    "dsc_int_anterior": "string",
    "dsc_int_siguiente": "string",
    "latitud": "double",
    "longitud": "double",
}
_LANE_COLUMNS = {"cod_detector": "bigint", "id_carril": "bigint"}
_RAW_READING_COLUMNS = (
    _LANE_COLUMNS | {"fecha": "string", "hora": "string"} | _DETECTOR_SITE_COLUMNS
)
_SPEED_COLUMNS = {"velocidad": "double"}
_VOLUME_COLUMNS = {"volume": "bigint", "volumen_hora": "double"}
_FILE_COLUMNS = {"archivo": "string"}
_FEED_FILE_COLUMNS = {"feed": "string"} | _FILE_COLUMNS
_POSITION_COLUMNS = {"latitud": "double", "longitud": "double"}
_PERSON_COLUMNS = {
    "fecha": "string",
    "edad": "bigint",
    "rol": "string",
    "calle": "string",
    "zona": "string",
    "tipo_resultado": "string",
    "tipo_siniestro": "string",
    "usa_cinturon": "string",
    "usa_casco": "string",
    "dia_semana": "string",
    "sexo": "string",
    "hora": "string",
    "departamento": "string",
    "localidad": "string",
    "novedad": "bigint",
    "tipo_vehiculo": "string",
    "fixed": "string",
    "x": "double",
    "y": "double",
}

SPEED_READINGS = Table(
    "speed_readings", _RAW_READING_COLUMNS | _SPEED_COLUMNS | _FILE_COLUMNS
)
VEHICLE_COUNTS = Table(
    "vehicle_counts", _RAW_READING_COLUMNS | _VOLUME_COLUMNS | _FILE_COLUMNS
)
COUNT_REISSUES = Table("count_reissues", VEHICLE_COUNTS.columns)
CRASH_INJURIES = Table("crash_injuries", _FILE_COLUMNS | _PERSON_COLUMNS)
RAW_SENSORS = Table(
    "raw_sensors",
    _FEED_FILE_COLUMNS | _RAW_READING_COLUMNS | _SPEED_COLUMNS | _VOLUME_COLUMNS,
)
FEED_LINES = Table(
    "feed_lines", {"file_path": "string", "line_no": "bigint", "line_text": "string"}
)

# Staging tables: cleaned feeds, and the summaries used to build the dimensions.

STG_SENSORES = Table(
    "stg_sensores",
    _FEED_FILE_COLUMNS
    | {"periodo": "bigint"}
    | _LANE_COLUMNS
    | {
        "fecha": "date",
        "hora": "bigint",
        "minuto": "bigint",
        "reading_time": "timestamp_ntz",
    }
    | _DETECTOR_SITE_COLUMNS
    | _SPEED_COLUMNS
    | _VOLUME_COLUMNS,
)
# A reading with natural keys (date and detector code) instead of surrogate keys.
READING_COLUMNS = (
    {"fecha": "date", "hora": "bigint", "minuto": "bigint"}
    | _LANE_COLUMNS
    | _SPEED_COLUMNS
    | _VOLUME_COLUMNS
    | {"periodo": "bigint"}
)
_ORIGIN_COLUMNS = {ORIGIN_COLUMN: "bigint"}
# Sensor rows from every delivery (`entrega`) so far, partitioned so that a single month can be read
# and a single source file's rows replaced independently.
STG_FILAS = Table(
    "stg_filas",
    _FILE_COLUMNS
    | READING_COLUMNS
    | {"feed": "string", "entrega": "bigint"}
    | _ORIGIN_COLUMNS,
    partition_by=("periodo", "feed", "entrega", ORIGIN_COLUMN),
    bucket_by=("cod_detector", "fecha", "hora"),
)
STG_LESIONADOS = Table(
    "stg_lesionados",
    _FILE_COLUMNS
    | _PERSON_COLUMNS
    | {"fecha": "date", "hora": "bigint"}
    | _POSITION_COLUMNS
    | _ORIGIN_COLUMNS,
)
STG_ENTREGAS = Table(
    "stg_entregas",
    _FEED_FILE_COLUMNS
    | {"periodo": "bigint", "fecha": "date", "row_count": "bigint"}
    | _ORIGIN_COLUMNS,
)
_STREET_COLUMNS = {
    "avenida": "string",
    "int_anterior": "string",
    "int_siguiente": "string",
}
_DETECTOR_COLUMNS = {"codigo": "bigint"} | _STREET_COLUMNS | _POSITION_COLUMNS
STG_DETECTORES = Table("stg_detectores", _DETECTOR_COLUMNS | _ORIGIN_COLUMNS)
STG_LUGARES = Table(
    "stg_lugares", {"descripcion": "string"} | _POSITION_COLUMNS | {"tipo": "string"}
)

# Ingestion metadata: the feed files and incremental deliveries loaded into a store.

MANIFEST = Table(
    "archivos_cargados",
    _ORIGIN_COLUMNS
    | {
        "file_path": "string",
        "size_bytes": "bigint",
        "modified": "bigint",
        "digest": "string",
    },
)
LEDGER = Table(
    "registro_entregas",
    {
        "entrega": "bigint",
        "digest": "string",
        "complete": "boolean",
        "periodos": "array<bigint>",
    },
)

# Warehouse dimension and fact tables.

_ID_COLUMNS = {"id": "bigint"}
DIM_FECHA = Table(
    "dim_fecha",
    _ID_COLUMNS | {"fecha": "date", "anio": "bigint", "mes": "bigint", "dia": "bigint"},
)
DIM_UBICACION = Table("dim_ubicacion", _ID_COLUMNS | STG_LUGARES.columns)
DIM_CALLE = Table(
    "dim_calle", _ID_COLUMNS | {"ubicacion": "bigint", "nombre": "string"}
)
DIM_DETECTOR = Table("dim_detector", _ID_COLUMNS | _DETECTOR_COLUMNS)
FACT_MEDICION = Table(
    "fact_medicion",
    {
        "fecha_id": "bigint",
        "detector_id": "bigint",
        "hora": "string",
        "id_carril": "bigint",
    }
    | _SPEED_COLUMNS
    | _VOLUME_COLUMNS
    | {"periodo": "bigint"},
    partition_by=("periodo",),
    cluster_by="detector_id",
)
FACT_SINIESTROS = Table(
    "fact_siniestros",
    {
        "fecha_id": "bigint",
        "ubicacion_id": "bigint",
        "tipo_resultado": "string",
        "tipo_siniestro": "string",
        "usa_cinturon": "string",
        "usa_casco": "string",
        "edad": "bigint",
        "sexo": "string",
    },
)

# Per-period aggregates of the readings fact table, at the coarsest grain the analytics tables allow.

_SUM_COLUMNS = {
    "suma_velocidad": "double",
    "velocidades": "bigint",
    "suma_volumen": "bigint",
}
SUMAS_DETECTOR = Table(
    "sumas_detector",
    {"detector_id": "bigint"} | _SUM_COLUMNS | {"periodo": "bigint"},
    partition_by=("periodo",),
)
SUMAS_HORARIAS = Table(
    "sumas_horarias",
    {"mes": "bigint", "dia_semana": "string", "hora": "bigint"}
    | SUMAS_DETECTOR.columns,
    partition_by=("periodo",),
)
AGGREGATE_TABLES = (SUMAS_DETECTOR, SUMAS_HORARIAS)

# Analytics tables.

_TRAFFIC_COLUMNS = {"velocidad_media": "double", "volumen_total": "bigint"}
TRAMOS_ANALITICA = Table(
    "tramos_analitica",
    _ID_COLUMNS
    | {"cod_detector": "bigint"}
    | _STREET_COLUMNS
    | _POSITION_COLUMNS
    | _TRAFFIC_COLUMNS
    | {
        "cantidad_siniestros": "bigint",
        "indice_eficiencia": "double",
        "indice_riesgo": "double",
    },
)
PERFIL_TEMPORAL = Table(
    "perfil_temporal",
    {"cod_detector": "bigint", "avenida": "string"}
    | _POSITION_COLUMNS
    | {"mes": "bigint", "dia_semana": "string", "hora": "bigint"}
    | _TRAFFIC_COLUMNS,
)
PUNTOS_CRITICOS = Table(
    "puntos_criticos",
    TRAMOS_ANALITICA.columns
    | {"categoria_peligrosidad": "string", "color_sugerido_powerbi": "string"},
)
RECOMENDACION_RADARES = Table(
    "recomendacion_radares",
    TRAMOS_ANALITICA.columns
    | {
        "score_radar": "double",
        "prioridad_radar": "string",
        "color_radar_powerbi": "string",
    },
)

WAREHOUSE_TABLES = (
    DIM_FECHA,
    DIM_UBICACION,
    DIM_CALLE,
    DIM_DETECTOR,
    FACT_MEDICION,
    FACT_SINIESTROS,
)
ANALYTICS_TABLES = (
    TRAMOS_ANALITICA,
    PERFIL_TEMPORAL,
    PUNTOS_CRITICOS,
    RECOMENDACION_RADARES,
)
MODEL_TABLES = WAREHOUSE_TABLES + ANALYTICS_TABLES

# The open-data catalog and its local mirror.

CATALOG_DATASETS = Table(
    "catalog_datasets",
    {
        "dataset_key": "bigint",
        "config_id": "bigint",
        "title": "string",
        "dataset_id": "string",
        "date_window": "struct<`start`: string, `end`: string>",
    },
)
CATALOG_RESPONSES = Table(
    "catalog_responses", {"dataset_id": "string", "response_json": "string"}
)
_FILE_STATE_COLUMNS = {"size_bytes": "bigint", "etag": "string"}
REMOTE_FILES = Table("remote_files", {"url": "string"} | _FILE_STATE_COLUMNS)
LOCAL_FILES = Table(
    "local_files",
    {"dataset_key": "bigint", "file_name": "string"} | _FILE_STATE_COLUMNS,
)
CATALOG_FOLDERS = Table(
    "catalog_folders",
    {"config_id": "bigint", "file_path": "string", "content": "string"},
)
