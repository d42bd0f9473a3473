"""Warehouse jobs. Each reads the raw tables in `data_dir` and writes its tables to `output_dir`.

A job that builds a derived table reuses its upstream tables from `output_dir` if they exist.
Fact load jobs first sync the feed files that were added, changed or deleted since the last run.
The full warehouse and the three dimensions built directly from the feeds are always rebuilt.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadlens import schemas
from roadlens.errors import DeliveryConflictError
from roadlens.plans import halves, monthly, updates
from roadlens.plans.build import (
    build,
    build_from_tables,
    build_missing,
    build_table,
    ensure_tables,
)
from roadlens.plans.feeds import Feeds
from roadlens.plans.halves import (
    INITIAL_LOAD_CUTOFF_DATE,
    INITIAL_LOAD_LAST_PERIOD,
    split,
    split_sensors,
)
from roadlens.plans.ledger import REFUSED
from roadlens.plans.refresh import refresh, sync_staging_tables
from roadlens.quality.profiles import count_rows_and_nulls
from roadlens.sources.inputs import ParquetFeeds, read_input
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from roadlens.warehouse import conform, deliveries, dimensions, history, merges

_INITIAL_PRIORITIES = schemas.Table(
    "prioridad_inicial", {"cod_detector": "bigint", "first_priority": "string"}
)


def conform_sensor_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both sensor feeds as one cleaned table with parsed dates, times and periods."""
    feeds = Feeds(spark, data_dir)
    store = TableStore(spark, output_dir)
    sensor_rows = deliveries.filter_by_periods(feeds.raw_sensors, feeds.files)
    store.write(
        schemas.STG_SENSORES,
        conform.clean_file_names(conform.clean_sensor_rows(sensor_rows)),
    )
    return store.read(schemas.STG_SENSORES)


def conform_injuries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned injury feed, with crash positions converted to degrees."""
    return _rebuild_table(spark, data_dir, output_dir, schemas.STG_LESIONADOS).drop(
        schemas.ORIGIN_COLUMN
    )


def feed_period_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months each sensor feed delivered; only those in both reach the readings fact."""
    return deliveries.summarize_period_pairing(Feeds(spark, data_dir).raw_sensors)


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the four dimensions and two fact tables, and return their row and null counts."""
    store = build_from_tables(spark, data_dir, output_dir, schemas.WAREHOUSE_TABLES)
    return count_rows_and_nulls(
        {table: store.read(table) for table in schemas.WAREHOUSE_TABLES}
    )


def build_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build `dim_fecha`: every distinct date in any feed."""
    return _rebuild_table(spark, data_dir, output_dir, schemas.DIM_FECHA)


def build_dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build `dim_ubicacion`: every sensor and crash position with all its descriptions."""
    return _rebuild_table(spark, data_dir, output_dir, schemas.DIM_UBICACION)


def build_dim_street(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build `dim_calle`: the street names at each location."""
    return build_table(spark, data_dir, output_dir, schemas.DIM_CALLE)


def build_dim_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build `dim_detector`: one row per detector code in either sensor feed."""
    return _rebuild_table(spark, data_dir, output_dir, schemas.DIM_DETECTOR)


def build_fact_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build `fact_medicion`, partitioned by month: speed and vehicle count per lane and minute."""
    return _load_fact(spark, data_dir, output_dir, schemas.FACT_MEDICION)


def build_fact_injuries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build `fact_siniestros`: one row per injured person with a known crash position."""
    return _load_fact(spark, data_dir, output_dir, schemas.FACT_SINIESTROS)


def detector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each detector was moved or renamed."""
    return history.build_detector_versions(Feeds(spark, data_dir).raw_sensors)


def resume_monthly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the readings month by month in three runs whose only shared state is the store.

    The first run stops halfway, the second loads the missing months, and the third is a no-op.
    """
    store = TableStore(spark, output_dir)
    refresh(store, ParquetFeeds(spark, data_dir), monthly.FACT_DEPENDENCIES)
    first_run_limit = len(monthly.get_staged_periods(store)) // 2
    for run_no, stop_after in ((1, first_run_limit), (2, None), (3, None)):
        monthly.load_missing_periods(store, run_no, stop_after)
    return monthly.summarize_loads(store)


def reload_reissued_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Reload the months with reissued count files, and return each detector's volume change.

    The store's ledger assigns a number to each new set of reissues, unless `delivery` sets one.
    """
    reissues = read_input(spark, data_dir, schemas.COUNT_REISSUES)
    store = ensure_tables(
        spark, data_dir, output_dir, [*monthly.FACT_DEPENDENCIES, schemas.FACT_MEDICION]
    )
    volume_before = pin(monthly.volume_by_detector(store))
    result = updates.apply_delivery(store, delivery, reissues=reissues)
    if result.outcome == REFUSED:
        raise DeliveryConflictError(result.reason)
    return monthly.compare_volume_snapshots(
        volume_before, monthly.volume_by_detector(store), list(result.periods)
    )


def rebuild_fact_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild only `fact_medicion`, using ids from the stored dimensions, or null if unmatched.

    An empty store is first seeded with `dim_fecha` and the initial load's `dim_detector`. A stale
    dimension triggers a warning and is refreshed by the next job that needs it.
    """
    store = TableStore(spark, output_dir)
    if not store.has(schemas.DIM_DETECTOR):
        initial_sensors, _ = split_sensors(Feeds(spark, data_dir))
        build_missing(
            store, [schemas.DIM_DETECTOR], {schemas.RAW_SENSORS: initial_sensors}
        )
    sync_staging_tables(store, ParquetFeeds(spark, data_dir), [schemas.FACT_MEDICION])
    if not store.has(schemas.DIM_FECHA):
        build_missing(store, [schemas.DIM_FECHA], {})
    build(store, [schemas.FACT_MEDICION])
    return store.read(schemas.FACT_MEDICION)


def upsert_dim_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_until: int = INITIAL_LOAD_LAST_PERIOD,
) -> DataFrame:
    """Upsert files after a cutoff period into `dim_detector`, seeded from the rest if missing."""
    store = TableStore(spark, output_dir)
    initial_sensors, incremental_sensors = split_sensors(
        Feeds(spark, data_dir), first_load_until
    )
    build_missing(store, [schemas.DIM_DETECTOR], {schemas.RAW_SENSORS: initial_sensors})
    dim_before = pin(store.read(schemas.DIM_DETECTOR))
    updates.merge_detectors(store, conform.detector_variants(incremental_sensors))
    return merges.with_merge_action(dim_before, store.read(schemas.DIM_DETECTOR))


def upsert_dim_location(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = INITIAL_LOAD_CUTOFF_DATE,
) -> DataFrame:
    """Upsert rows from a cutoff date on into `dim_ubicacion`, seeded from the rest if missing."""
    feeds = Feeds(spark, data_dir)
    store = TableStore(spark, output_dir)
    variants = pin(conform.detector_variants(feeds.raw_sensors, "fecha"))
    injuries = conform.conform_injuries(feeds.raw_injuries)
    crashes = pin(injuries.select("fecha", "calle", "latitud", "longitud"))
    is_initial = col("fecha") < first_load_before
    initial_places, incremental_places = map(
        dimensions.places, split(variants, is_initial), split(crashes, is_initial)
    )
    store.create_if_missing(schemas.STG_LUGARES, initial_places)
    build_missing(store, [schemas.DIM_UBICACION], {})
    dim_before = pin(store.read(schemas.DIM_UBICACION))
    updates.merge_locations(store, incremental_places)
    return merges.with_merge_action(dim_before, store.read(schemas.DIM_UBICACION))


def apply_later_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial load, then incrementally apply a second delivery and the reissued counts.

    Returns the camera recommendations, each with the priority it had after the initial load.
    """
    feeds = Feeds(spark, data_dir)
    store = TableStore(spark, output_dir)
    halves.run_initial_load(store, feeds, schemas.MODEL_TABLES)
    priorities = store.read(schemas.RECOMENDACION_RADARES)
    store.create_if_missing(
        _INITIAL_PRIORITIES,
        priorities.withColumnRenamed("prioridad_radar", "first_priority"),
    )
    halves.apply_remaining_deliveries(store, feeds)
    recommendations = store.read(schemas.RECOMENDACION_RADARES)
    joined = recommendations.join(
        store.read(_INITIAL_PRIORITIES), "cod_detector", "left"
    )
    return joined.select(*recommendations.columns, "first_priority")


def _rebuild_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: schemas.Table
) -> DataFrame:
    return build_from_tables(spark, data_dir, output_dir, [table]).read(table)


def _load_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    fact_table: schemas.Table,
) -> DataFrame:
    store = TableStore(spark, output_dir)
    sync_staging_tables(store, ParquetFeeds(spark, data_dir), [fact_table])
    return build_table(spark, data_dir, str(store.root), fact_table)
