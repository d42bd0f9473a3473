"""Streaming jobs that process all available input in `data_dir` and then stop.

When rerun with the same `output_dir`, each job reads only new files. By default, the partition
grain adapts to the input: monthly for a backfill, and daily for more frequent deliveries
(`views.Layout`). To process a live feed continuously, start the writers from the other
modules in this package with a custom trigger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from roadlens import schemas
from roadlens.plans.feeds import Feeds
from roadlens.quality.accounting import summarize_sensor_files
from roadlens.sources.archives import restore_files
from roadlens.sources.inputs import read_input
from roadlens.sources.store import TableStore
from roadlens.streaming import outages, safety, sensors
from roadlens.streaming.sources import catch_up, stream_input, stream_raw_sensors
from roadlens.streaming.views import CELL, Layout


def stream_csv_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 3,
) -> DataFrame:
    """Restore an archived delivery, ingest its sensor files as a stream, and summarize each file.

    Files are restored to an inbox in the store in `instalments` batches. The stream runs after each.
    """
    store = TableStore(spark, output_dir)
    lines = read_input(spark, data_dir, schemas.FEED_LINES)
    inbox = str(store.root / "inbox")
    for instalment in range(instalments):
        in_instalment = pmod(xxhash64("file_path"), instalments) == instalment
        restore_files(lines.where(in_instalment), inbox=inbox)
        catch_up(sensors.build_csv_arrivals_writer(inbox, store, quoting=False))
    return summarize_sensor_files(store.read(sensors.SENSOR_ARRIVALS))


def stream_minute_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Update the speed and vehicle count per lane and minute from the two sensor streams."""
    store = TableStore(spark, output_dir)
    raw_sensors = stream_raw_sensors(spark, data_dir)
    catch_up(sensors.build_minute_readings_writer(raw_sensors, store, layout))
    return sensors.MINUTE_READINGS.read(store)


def stream_hourly_speed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Update hourly speed statistics per detector, deduplicating resent readings."""
    store = TableStore(spark, output_dir)
    speeds = stream_input(spark, data_dir, schemas.SPEED_READINGS)
    catch_up(sensors.build_hourly_speed_writer(speeds, store, layout))
    return sensors.HOURLY_SPEED.read(store)


def stream_detector_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Find gaps of more than two hours in each detector's vehicle count stream."""
    store = TableStore(spark, output_dir)
    counts = stream_input(spark, data_dir, schemas.VEHICLE_COUNTS)
    catch_up(outages.build_outages_writer(counts, store, layout))
    return store.read(outages.OUTAGES).drop(*CELL)


def stream_crash_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign incoming injuries to their nearest detector and count them by month."""
    store = TableStore(spark, output_dir)
    injuries = stream_input(spark, data_dir, schemas.CRASH_INJURIES)
    catch_up(
        safety.build_crash_counts_writer(
            injuries, Feeds(spark, data_dir).detectors, store
        )
    )
    return safety.CRASH_COUNTS.read(store)


def stream_camera_priorities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Update the segment indices and camera priorities from all three feeds."""
    store = TableStore(spark, output_dir)
    raw_sensors = stream_raw_sensors(spark, data_dir)
    injuries = stream_input(spark, data_dir, schemas.CRASH_INJURIES)
    catch_up(
        safety.build_camera_priorities_writer(raw_sensors, injuries, store, layout)
    )
    return store.read(schemas.RECOMENDACION_RADARES)
