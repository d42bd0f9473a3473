"""CSV ingestion jobs for an archived delivery.

Each job restores a table in `data_dir` to files and then reads them. In `feed_lines`, each line is
one record. For existing folders, use `CsvDelivery.from_folder` and `build_from_csv` directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, substring_index

from roadlens.ingest.folders import (
    QUARANTINE,
    CsvDelivery,
    quarantine_malformed_records,
)
from roadlens.plans.build import build_from_csv
from roadlens.schemas import CATALOG_FOLDERS, FEED_LINES, RECOMENDACION_RADARES
from roadlens.sources.archives import restore_files, restore_folders
from roadlens.sources.inputs import read_input
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered file with whether it is read or the reason it is skipped."""
    return _load_delivery(spark, data_dir).inventory()


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's header to standard column names and flag columns not in the feed's schema."""
    return _load_delivery(spark, data_dir).headers()


def ingest_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the speed and count files into one typed table, using each file's own header."""
    return _load_delivery(spark, data_dir).sensor_rows()


def ingest_injuries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the injury files into one typed table, handling accented or garbled headers."""
    return _load_delivery(spark, data_dir).injury_rows()


def csv_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that are parsed as null, by file, column and reason."""
    return _load_delivery(spark, data_dir).cell_audit()


def csv_folders_to_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all ten tables from the CSV folders and return the camera recommendations."""
    csv_dir = restore_files(read_input(spark, data_dir, FEED_LINES))
    return build_from_csv(spark, csv_dir, output_dir, quoting=False).read(
        RECOMENDACION_RADARES
    )


def ingest_mirror_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read complete records from every download mirror's feeds and quarantine truncated ones."""
    mirrors_dir = restore_folders(read_input(spark, data_dir, CATALOG_FOLDERS))
    records = pin(
        CsvDelivery.from_folder(spark, mirrors_dir, parent="[^/]+/data/").records()
    )
    quarantine_malformed_records(TableStore(spark, output_dir), records)
    config_id = substring_index("file_path", "/", 1).cast("long").alias("config_id")
    leading_cols = ["feed", "archivo", "fecha", "hora"]
    other_cols = records.drop(*leading_cols, *QUARANTINE.columns).columns
    return records.where(isnull("fault")).select(config_id, *leading_cols, *other_cols)


def _load_delivery(spark: SparkSession, data_dir: str) -> CsvDelivery:
    csv_dir = restore_files(read_input(spark, data_dir, FEED_LINES))
    return CsvDelivery.from_folder(spark, csv_dir, quoting=False)
