"""Apply incremental deliveries to an existing store, preserving the ids that facts reference.

Every step is idempotent. To recover from an interruption, rerun the same call.
"""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadlens.ingest.folders import (
    CsvDelivery,
    extract_table_rows,
    quarantine_malformed_records,
)
from roadlens.plans.build import TABLE_SPECS, build
from roadlens.plans.ledger import (
    APPLIED,
    REFUSED,
    DeliveryLedger,
    SubmissionResult,
    compute_content_digest,
)
from roadlens.plans.monthly import reload_periods
from roadlens.schemas import (
    ANALYTICS_TABLES,
    COUNTS_FEED,
    CRASH_INJURIES,
    DIM_DETECTOR,
    DIM_UBICACION,
    FACT_MEDICION,
    FACT_SINIESTROS,
    INJURIES_FEED,
    RAW_SENSORS,
    REISSUES_FEED,
    STG_DETECTORES,
    STG_ENTREGAS,
    STG_FILAS,
    STG_LESIONADOS,
    STG_LUGARES,
    WAREHOUSE_TABLES,
    Table,
)
from roadlens.session import run_concurrently
from roadlens.sources.inputs import to_raw_sensor_schema
from roadlens.sources.scratch import pin, scratch_scope
from roadlens.sources.store import TableStore
from roadlens.sources.task_size import small_tasks
from roadlens.warehouse import conform, deliveries, dimensions, staging

log = logging.getLogger(__name__)


def apply_delivery(
    store: TableStore,
    number: int | None = None,
    sensors: DataFrame | None = None,
    injuries: DataFrame | None = None,
    reissues: DataFrame | None = None,
) -> SubmissionResult:
    """Check raw rows against the `DeliveryLedger` and, if accepted, update every stored table.

    Previously applied content is reported as a repeat, and different content under a used `number`
    is refused; both are no-ops. If `number` is omitted, the next one is assigned.

    `reissues` are complete count files that replace files of the same name; if a file is reissued
    more than once, the highest delivery number wins. Rows duplicated from an earlier delivery are
    handled as they would be in a single build. Only the delivered periods of `fact_medicion` are
    written, and only those are read to update the analytics tables.
    """
    store.finish_revision(STG_FILAS)
    ledger = DeliveryLedger(store)
    sensors_df = (
        store.no_rows(RAW_SENSORS)
        if sensors is None
        else sensors.select(*RAW_SENSORS.columns)
    )
    if reissues is not None:
        sensors_df = sensors_df.union(
            to_raw_sensor_schema(reissues, REISSUES_FEED).select(*RAW_SENSORS.columns)
        )
    injuries_df = store.no_rows(CRASH_INJURIES) if injuries is None else injuries
    injuries_df = injuries_df.select(*CRASH_INJURIES.columns)

    digest = compute_content_digest(
        {RAW_SENSORS: sensors_df, CRASH_INJURIES: injuries_df}
    )
    result = ledger.decide(digest, number)
    if result.outcome != APPLIED:
        level = logging.WARNING if result.outcome == REFUSED else logging.INFO
        log.log(level, "%s: %s", result.outcome, result.reason)
        return result

    ledger.record_start(result.number, digest)
    existing_tables = {table for table in TABLE_SPECS if store.path(table).exists()}
    periods = _stage_delivery(
        store, existing_tables, result.number, sensors_df, injuries_df
    )
    reusable_facts = (
        {FACT_MEDICION, FACT_SINIESTROS} if injuries is None else {FACT_MEDICION}
    )
    tables_to_rebuild = existing_tables.intersection(WAREHOUSE_TABLES).difference(
        filter(store.has, reusable_facts)
    )
    build(store, tables_to_rebuild)
    if FACT_MEDICION in existing_tables - tables_to_rebuild:
        reload_periods(store, periods)
    build(store, existing_tables.intersection(ANALYTICS_TABLES))
    ledger.record_end(result.number, digest, periods)
    log.info("applied as delivery %d", result.number)
    return replace(result, periods=tuple(periods))


def apply_csv_delivery(
    store: TableStore, number: int | None, csv_dir: str, reissue: bool = False
) -> SubmissionResult:
    """Run `apply_delivery` on CSV feed folders. With `reissue`, treat count files as reissues."""
    with scratch_scope():
        records = pin(CsvDelivery.from_folder(store.spark, csv_dir).records())
        sensors = extract_table_rows(records, RAW_SENSORS)
        injuries = extract_table_rows(records, CRASH_INJURIES)
        is_reissue = (col("feed") == COUNTS_FEED) & reissue
        new_sensors = sensors.where(~is_reissue)
        reissues = sensors.where(is_reissue)
        result = apply_delivery(store, number, new_sensors, injuries, reissues)
        if result.outcome != REFUSED:
            delivery_dir = store.root / f"delivery_{result.number}"
            quarantine_malformed_records(
                TableStore(store.spark, str(delivery_dir)), records
            )
    return result


def merge_detectors(store: TableStore, variants: DataFrame) -> None:
    """Upsert detectors by code. The batch's attributes overwrite existing ones, even with nulls.

    Tables that denormalize those attributes are treated as missing until they are rebuilt.
    """
    store.finish_revision(DIM_DETECTOR)
    store.create_if_missing(
        STG_DETECTORES, conform.with_origin(store.read(DIM_DETECTOR))
    )
    with scratch_scope():
        batch_df = pin(variants)

        def upsert_batch(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.join(batch_df, "codigo", "left_anti")
                .unionByName(batch_df)
                .distinct()
            )

        store.revise(STG_DETECTORES, upsert_batch)
    build(store, [DIM_DETECTOR])


def merge_locations(store: TableStore, new_locations: DataFrame) -> None:
    """Extend the descriptions of existing locations and append new locations.

    `dim_calle` and the analytics tables are treated as missing until they are rebuilt.
    """
    store.add_missing(STG_LUGARES, new_locations)
    build(store, [DIM_UBICACION])


def _stage_delivery(
    store: TableStore,
    existing_tables: set[Table],
    number: int,
    sensors: DataFrame,
    injuries: DataFrame,
) -> list[int]:
    """Add the delivery to the existing `stg_` tables and return its sensor periods."""
    with scratch_scope(), small_tasks(store.spark):
        summaries = {
            STG_ENTREGAS: deliveries.daily_deliveries(sensors, injuries),
            STG_DETECTORES: conform.detector_variants(sensors),
            STG_LESIONADOS: conform.conform_injuries(injuries),
        }
        pinned_dfs = run_concurrently(
            store.spark, [partial(pin, df) for df in summaries.values()]
        )
        new_dfs = dict(zip(summaries, pinned_dfs, strict=True))
        new_dfs[STG_LUGARES] = dimensions.places(
            new_dfs[STG_DETECTORES], new_dfs[STG_LESIONADOS]
        )

        def stage_sensor_rows() -> None:
            staging.SensorDelivery(sensors, number).add_to(store)

        insert_steps = [
            partial(store.add_missing, table, new_dfs[table])
            for table in existing_tables & new_dfs.keys()
        ]
        run_concurrently(store.spark, [stage_sensor_rows, *insert_steps])
        periods_by_feed = deliveries.get_periods_by_feed(new_dfs[STG_ENTREGAS])
    return sorted(
        {
            p
            for feed, periods in periods_by_feed.items()
            if feed != INJURIES_FEED
            for p in periods
        }
    )
