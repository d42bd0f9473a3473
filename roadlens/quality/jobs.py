"""Data quality jobs. Each reads the raw tables in `data_dir`; some also write to `output_dir`."""

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans.build import ensure_tables
from roadlens.plans.feeds import Feeds
from roadlens.quality import accounting, profiles, suspects, validation
from roadlens.schemas import MODEL_TABLES
from roadlens.sources.store import TableStore
from roadlens.warehouse.conform import clean_sensor_rows
from roadlens.warehouse.readings import get_delivered_minutes


def validate_sensor_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid sensor rows in `cuarentena_sensores`; count rows by file and verdict."""
    raw_df = Feeds(spark, data_dir).raw_sensors
    store = TableStore(spark, output_dir)
    store.write(
        validation.SENSOR_QUARANTINE, validation.find_invalid_sensor_rows(raw_df)
    )
    return validation.count_verdicts(raw_df, store.read(validation.SENSOR_QUARANTINE))


def validate_injuries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid injury rows in `cuarentena_lesionados` and list every invalid value."""
    raw_df = Feeds(spark, data_dir).raw_injuries
    store = TableStore(spark, output_dir)
    store.write(
        validation.INJURY_QUARANTINE, validation.find_invalid_injury_rows(raw_df)
    )
    return validation.count_problems(store.read(validation.INJURY_QUARANTINE))


def reading_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sensor row counts from the raw feeds through to the reading fact."""
    feeds = Feeds(spark, data_dir)
    return accounting.reconcile_readings(
        get_delivered_minutes(feeds.raw_sensors, feeds.files)
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lane minutes with conflicting values. The fact table keeps only one of the values."""
    return accounting.find_conflicting_readings(
        clean_sensor_rows(Feeds(spark, data_dir).raw_sensors)
    )


def feed_calendar_coverage(
    spark: SparkSession, data_dir: str, year: int = accounting.STUDY_YEAR
) -> DataFrame:
    """Report the months and days each feed covers, to catch gaps before they skew a report."""
    return accounting.compute_calendar_coverage(Feeds(spark, data_dir).deliveries, year)


def low_volume_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each detector excluded from reports: missing counts or speeds, or low traffic."""
    feeds = Feeds(spark, data_dir)
    files, detectors = feeds.together("files", "detectors")
    return suspects.diagnose_low_volumes(
        get_delivered_minutes(feeds.raw_sensors, files), detectors
    )


def suspect_crash_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fallback coordinates assigned to crashes whose real location is unknown."""
    return suspects.find_fallback_positions(Feeds(spark, data_dir).injuries)


def warehouse_integrity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the ten model tables for null foreign keys, orphans and unreferenced parent rows."""
    return profiles.check_referential_integrity(
        ensure_tables(spark, data_dir, output_dir).read_all(MODEL_TABLES)
    )
