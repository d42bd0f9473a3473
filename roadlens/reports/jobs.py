"""Dashboard jobs. Each reads the raw tables in `data_dir`.

These jobs match the dashboard's default filters: segment pages exclude detectors that undercount,
and the temporal page includes all detectors. Jobs that use stored tables read them from
`output_dir` and build only those that are missing or stale.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadlens import schemas
from roadlens.analytics import cameras
from roadlens.analytics.segments import MIN_RELIABLE_VOLUME
from roadlens.plans import halves
from roadlens.plans.build import ensure_tables
from roadlens.plans.feeds import Feeds
from roadlens.quality.profiles import profile_columns, count_table_rows
from roadlens.reports import charts
from roadlens.reports.model import cross_filter, export_model, import_model
from roadlens.reports.publish import union_charts, publish
from roadlens.reports.slicers import (
    category_in,
    aggregate_daily_readings,
    summarize_rating_combinations,
    volume_between,
)
from roadlens.sources.csv_store import CsvStore
from roadlens.sources.store import TableStore
from roadlens.warehouse.dimensions import CRASH_PLACE_COLUMN


def report_crash_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crash map data: injuries and risk per detector location."""
    return charts.crash_map(Feeds(spark, data_dir).segments.where(volume_between()))


def report_avenue_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare avenues by the summed efficiency and risk of their segments."""
    return charts.avenue_indices(
        Feeds(spark, data_dir).segments.where(volume_between())
    )


def report_volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detectors in twelve equal-width bins of total volume."""
    binned_segments = charts.with_volume_bins(Feeds(spark, data_dir).segments)
    return charts.volume_histogram(binned_segments.where(volume_between()))


def report_speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speed for the heatmap, with hours as rows and weekdays as columns."""
    return charts.speed_heatmap(Feeds(spark, data_dir).weekly_cycle)


def report_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total volume by hour, with one series per weekday."""
    return charts.hourly_volume(Feeds(spark, data_dir).weekly_cycle)


def report_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total volume by month."""
    return charts.monthly_volume(Feeds(spark, data_dir).weekly_cycle)


def report_danger_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donut chart data: detector count and share per danger class."""
    return charts.danger_share(
        Feeds(spark, data_dir).danger_classes.where(volume_between())
    )


def report_danger_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the danger map data: mean risk and an avenue name per class and location."""
    return charts.danger_map(
        Feeds(spark, data_dir).danger_classes.where(volume_between())
    )


def report_priority_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel chart data: detector count per camera priority."""
    return charts.priority_funnel(
        Feeds(spark, data_dir).priorities.where(volume_between())
    )


def report_camera_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's priority and score for the map of recommended cameras."""
    return charts.camera_map(Feeds(spark, data_dir).priorities.where(volume_between()))


def slicer_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the combinations of danger class and camera priority available in the slicers."""
    classes, priorities = Feeds(spark, data_dir).together(
        "danger_classes", "priorities"
    )
    return summarize_rating_combinations(classes.where(volume_between()), priorities)


def slice_volume_range(
    spark: SparkSession,
    data_dir: str,
    low: int | None = MIN_RELIABLE_VOLUME,
    high: int | None = None,
) -> DataFrame:
    """Filter segments by total volume and aggregate their readings by day."""
    return aggregate_daily_readings(
        Feeds(spark, data_dir).readings, volume_between(low, high)
    )


def slice_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "prioridad_radar",
    values: Collection[str] = (cameras.HIGH,),
) -> DataFrame:
    """Filter detectors by camera priority or danger class and return their temporal profile."""
    is_priority_column = column in schemas.RECOMENDACION_RADARES.columns
    rating_table = (
        schemas.RECOMENDACION_RADARES if is_priority_column else schemas.PUNTOS_CRITICOS
    )
    tables = (rating_table, schemas.DIM_DETECTOR, schemas.PERFIL_TEMPORAL)
    model = ensure_tables(spark, data_dir, output_dir, tables).read_all(tables)
    filtered_model = cross_filter(
        model, {rating_table: category_in(column, values) & volume_between()}
    )
    return filtered_model[schemas.PERFIL_TEMPORAL]


def cross_filter_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows per table before and after filtering to Q4, crash sites and reliable detectors."""
    model = ensure_tables(spark, data_dir, output_dir).read_all(schemas.MODEL_TABLES)
    filters = {
        schemas.DIM_FECHA: col("mes").between(10, 12),
        schemas.DIM_UBICACION: category_in("tipo", [CRASH_PLACE_COLUMN]),
        schemas.TRAMOS_ANALITICA: volume_between(),
    }
    filtered_counts = count_table_rows(cross_filter(model, filters), "visible_rows")
    return count_table_rows(model, "total_rows").join(filtered_counts, "table_name")


def report_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ten tables as CSV, import them as views for reporting, and profile each column."""
    csv_store = _export_tables(spark, data_dir, output_dir, schemas.MODEL_TABLES)
    profile = profile_columns(import_model(csv_store))
    # Danger class assignments can change between refreshes, so these columns are not comparable.
    nondeterministic_columns = (
        schemas.PUNTOS_CRITICOS.columns.keys() - schemas.TRAMOS_ANALITICA.columns.keys()
    )
    return profile.where(~col("column_name").isin(*nondeterministic_columns))


def stage_csv_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the crash tables as CSV and summarize injuries per location from the exported files."""
    tables = (schemas.DIM_FECHA, schemas.DIM_UBICACION, schemas.FACT_SINIESTROS)
    return charts.build_location_table(
        *map(_export_tables(spark, data_dir, output_dir, tables).read, tables)
    )


def publish_from_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the analytics tables and all ten charts from a warehouse and return the chart rows.

    If `warehouse_dir` is not given, first build a warehouse by loading the feeds in arrival order:
    two deliveries, followed by the reissued counts.
    """
    warehouse = TableStore(spark, warehouse_dir)
    if not warehouse_dir:
        feeds = Feeds(spark, data_dir)
        halves.run_initial_load(warehouse, feeds, schemas.WAREHOUSE_TABLES)
        halves.apply_remaining_deliveries(warehouse, feeds)
    return union_charts(publish(warehouse, TableStore(spark, output_dir)))


def _export_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tables: Collection[schemas.Table],
) -> CsvStore:
    store = ensure_tables(spark, data_dir, output_dir, tables)
    csv_store = CsvStore(spark, str(store.root / "csv"))
    export_model(store.read_all(tables), csv_store)
    return csv_store
