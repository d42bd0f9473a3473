"""Streaming tables for the sensor feeds. Each builder returns a writer, ready to start."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, count, hour, lit, size, to_date
from pyspark.sql.streaming import DataStreamWriter

from roadlens.functions.temporal import make_local_timestamp
from roadlens.ingest.folders import QUARANTINE, CsvDelivery, extract_table_rows
from roadlens.schemas import RAW_SENSORS, READING_COLUMNS, STG_SENSORES, Table
from roadlens.sources.files import Folder
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from roadlens.streaming.sources import build_store_writer, stream_csv_files
from roadlens.streaming.views import CELL, Layout, IncrementalView
from roadlens.warehouse.conform import clean_sensor_rows, conform_sensors
from roadlens.warehouse.readings import (
    MEASURES,
    MINUTE_KEY,
    READING_KEY,
    to_readings,
    merge_lane_minutes,
    get_timestamped_readings,
    with_row_counts,
)

LANE_MINUTE_COLUMNS = READING_COLUMNS | {"speed_rows": "bigint", "count_rows": "bigint"}
_BATCH_COLUMNS = {"batch_id": "bigint"}
SENSOR_ARRIVALS = Table(
    "sensor_arrivals", RAW_SENSORS.columns | _BATCH_COLUMNS, tuple(_BATCH_COLUMNS)
)
QUARANTINED_ARRIVALS = Table(
    "faulty_arrivals", QUARANTINE.columns | _BATCH_COLUMNS, tuple(_BATCH_COLUMNS)
)


def build_csv_arrivals_writer(
    csv_dir: str, store: TableStore, quoting: bool = True
) -> DataStreamWriter:
    """Build a writer that appends each new sensor file's typed rows to `SENSOR_ARRIVALS` once.

    Malformed records go to `QUARANTINED_ARRIVALS`. `quoting` is passed to `CsvDelivery`.
    """

    def process_batch(store: TableStore, files: DataFrame, batch_id: int) -> None:
        delivery = CsvDelivery(Folder(files.sparkSession, csv_dir), files, quoting)
        records = pin(delivery.records(RAW_SENSORS))
        rows_by_table = {
            SENSOR_ARRIVALS: extract_table_rows(records, RAW_SENSORS),
            QUARANTINED_ARRIVALS: records.dropna(subset="fault"),
        }
        for table, rows in rows_by_table.items():
            store.replace_partitions(table, rows.withColumn("batch_id", lit(batch_id)))

    store.create_if_missing(SENSOR_ARRIVALS)
    return build_store_writer(
        stream_csv_files(store.spark, csv_dir),
        store,
        SENSOR_ARRIVALS.name,
        process_batch,
    )


def merge_minutes(minutes: DataFrame) -> DataFrame:
    return merge_lane_minutes(minutes, *CELL)


MINUTE_READINGS = IncrementalView(
    "minute_readings",
    kept=LANE_MINUTE_COLUMNS,
    merge=merge_minutes,
    derived={name: STG_SENSORES.columns[name] for name in MINUTE_KEY + MEASURES},
    derive=lambda minutes: get_timestamped_readings(to_readings(minutes)),
    split_by="cod_detector",
)


def build_minute_readings_writer(
    raw_sensors: DataFrame, store: TableStore, layout: Layout = Layout()
) -> DataStreamWriter:
    """Build a writer that maintains `MINUTE_READINGS`. Speeds and counts may arrive in any order."""

    def process_batch(store: TableStore, sensors: DataFrame, batch_id: int) -> None:
        minutes = with_row_counts(sensors).select(
            "*", *layout.cell_of("fecha", "cod_detector")
        )
        MINUTE_READINGS.absorb(store, minutes, batch_id, layout)

    sensors = conform_sensors(raw_sensors).select("feed", *READING_KEY, *MEASURES)
    return build_store_writer(sensors, store, MINUTE_READINGS.table.name, process_batch)


def _min_speed_per_reading(speeds: DataFrame) -> DataFrame:
    readings = speeds.groupBy(*CELL, "cod_detector", "id_carril", "reading_time")
    return readings.agg(F.min("velocidad").alias("velocidad"))


def _aggregate_hourly_speed(readings: DataFrame) -> DataFrame:
    hour_start = make_local_timestamp(to_date("reading_time"), hour("reading_time"))
    # A detector has few lanes, so collect_set is cheap and combines map-side with the other
    # aggregates. A distinct count would hold a task's readings in four hash tables at once.
    return readings.groupBy("cod_detector", hour_start.alias("hour_start"), *CELL).agg(
        count("*").alias("readings"),
        size(collect_set("id_carril")).alias("lanes"),
        avg("velocidad").alias("velocidad_media"),
        F.min("velocidad").alias("min_speed"),
        F.max("velocidad").alias("max_speed"),
    )


HOURLY_SPEED = IncrementalView(
    "hourly_speed",
    kept={
        "cod_detector": "bigint",
        "id_carril": "bigint",
        "reading_time": "timestamp_ntz",
        "velocidad": "double",
    },
    merge=_min_speed_per_reading,
    derived={
        "cod_detector": "bigint",
        "hour_start": "timestamp_ntz",
        "readings": "bigint",
        "lanes": "bigint",
        "velocidad_media": "double",
        "min_speed": "double",
        "max_speed": "double",
    },
    derive=_aggregate_hourly_speed,
    split_by="cod_detector",
)


def build_hourly_speed_writer(
    raw_speeds: DataFrame, store: TableStore, layout: Layout = Layout()
) -> DataStreamWriter:
    """Build a writer that maintains `HOURLY_SPEED`. Duplicate readings keep the minimum speed."""

    def process_batch(store: TableStore, speeds: DataFrame, batch_id: int) -> None:
        HOURLY_SPEED.absorb(store, speeds.dropna(), batch_id, layout)

    partition_columns = layout.cell_of("fecha", "cod_detector")
    speeds = (
        clean_sensor_rows(raw_speeds)
        .select("*", *partition_columns)
        .select(*HOURLY_SPEED.columns)
    )
    return build_store_writer(speeds, store, HOURLY_SPEED.table.name, process_batch)
