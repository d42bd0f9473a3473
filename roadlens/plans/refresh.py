"""Incrementally refresh the warehouse after feed files are added, changed or deleted.

Only new and changed files are read. Old rows from changed and deleted files are removed from the
`stg_` tables, and downstream tables are stale until `build` updates them. Rows from incremental
deliveries are retained. To recover from an interruption, rerun the same call.
"""

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Set
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadlens.functions.numeric import isin_integers
from roadlens.ingest.folders import (
    QUARANTINE,
    CsvDelivery,
    require_feed_folders,
    warn_malformed_records,
)
from roadlens.plans.build import (
    TABLE_SPECS,
    STAGING_TABLES,
    build_missing,
    get_downstream_tables,
    resolve_dependencies,
)
from roadlens.schemas import (
    FACT_MEDICION,
    LEDGER,
    MODEL_TABLES,
    NO_FILE_ORIGIN,
    ORIGIN_COLUMN,
    RAW_SENSORS,
    STG_FILAS,
    Table,
)
from roadlens.session import run_concurrently
from roadlens.sources.manifest import (
    CHANGED,
    NEW,
    TOUCHED,
    UNCHANGED,
    FeedFiles,
    FileChanges,
)
from roadlens.sources.scratch import scratch_scope
from roadlens.sources.store import TableStore
from roadlens.sources.task_size import small_tasks
from roadlens.warehouse.staging import SensorDelivery

log = logging.getLogger(__name__)


def refresh_from_csv(
    spark: SparkSession, csv_dir: str, output_dir: str, quoting: bool = True
) -> Counter[str]:
    """Refresh the ten model tables from the three feed folders. See `CsvDelivery` for `quoting`."""
    require_feed_folders(spark, csv_dir)
    with scratch_scope():
        feeds = CsvDelivery.from_folder(spark, csv_dir, quoting)
        return refresh(TableStore(spark, output_dir), feeds)


def refresh(
    store: TableStore, feeds: FeedFiles, targets: Collection[Table] = MODEL_TABLES
) -> Counter[str]:
    """Update `targets` to match a full rebuild, ids included, and return file counts by state.

    If existing dates and detectors keep their ids, as when a month is appended, only the affected
    months of `fact_medicion` are written. If no file has changed, no table is written.
    """
    file_counts = sync_staging_tables(store, feeds, targets)
    build_missing(store, targets, {})
    return file_counts


def sync_staging_tables(
    store: TableStore, feeds: FeedFiles, targets: Iterable[Table]
) -> Counter[str]:
    """Sync the existing `stg_` tables, and any that `targets` depend on, with the feed files."""
    for table in (*STAGING_TABLES, QUARANTINE):
        store.finish_revision(table)
    existing_tables = set(filter(store.has, STAGING_TABLES))
    with scratch_scope():
        changes = FileChanges(store, feeds)
        if changes:
            changes.record_start()
        if changes and existing_tables:
            keep_condition = isin_integers(
                ORIGIN_COLUMN, [NO_FILE_ORIGIN, *changes.origins(UNCHANGED, TOUCHED)]
            )
            _restage(
                store,
                existing_tables,
                feeds.rows(changes.origins(NEW, CHANGED)),
                keep_condition,
            )
        if (
            missing_tables := STAGING_TABLES.intersection(resolve_dependencies(targets))
            - existing_tables
        ):
            _restage(store, missing_tables, feeds.rows(), lit(False))
        if changes or changes.counts[TOUCHED]:
            changes.record_end()
    log.info(
        "files: %s", ", ".join(f"{n:,} {state}" for state, n in changes.counts.items())
    )
    return changes.counts


def _restage(
    store: TableStore,
    tables: Set[Table],
    raw_dfs: dict[Table, DataFrame],
    stays: Column,
) -> None:
    """Keep each table's rows that match the `stays` predicate and add rows built from `raw_dfs`."""
    for table in get_downstream_tables(tables) - {FACT_MEDICION}:
        store.mark_behind(table)

    def replace_rows(table: Table, new_df: DataFrame) -> int:
        if store.has(table):
            return store.revise(
                table, lambda existing_df: existing_df.where(stays).unionByName(new_df)
            )
        return store.write(table, new_df)

    steps = [
        partial(
            replace_rows,
            table,
            TABLE_SPECS[table].make(*map(raw_dfs.get, TABLE_SPECS[table].needs)),
        )
        for table in tables - {STG_FILAS}
    ]
    if STG_FILAS in tables:
        steps.append(partial(_replace_sensor_rows, store, raw_dfs[RAW_SENSORS], stays))
    if QUARANTINE in raw_dfs:
        steps.append(
            lambda: warn_malformed_records(
                store, replace_rows(QUARANTINE, raw_dfs[QUARANTINE])
            )
        )
    with small_tasks(store.spark):
        run_concurrently(store.spark, steps)


def _replace_sensor_rows(
    store: TableStore, raw_sensors: DataFrame, stays: Column
) -> None:
    """Drop the partitions that do not match `stays` and stage the incoming sensor rows.

    Each file has its own partitions, so retained rows are neither read nor rewritten.
    """
    incoming = SensorDelivery(raw_sensors)
    if not store.has(STG_FILAS):
        store.mark_behind(FACT_MEDICION)
        store.invalidate(LEDGER)
        incoming.write(store)
        return

    obsolete_partitions = (
        store.read(STG_FILAS)
        .where(~stays)
        .select(*STG_FILAS.partition_by)
        .distinct()
        .collect()
    )
    for period in {partition.periodo for partition in obsolete_partitions}.union(
        incoming.rows_by_period
    ):
        store.mark_behind(FACT_MEDICION, period)
    run_concurrently(
        store.spark,
        [
            partial(store.clear_partition, STG_FILAS, tuple(p))
            for p in obsolete_partitions
        ],
    )
    incoming.add_to(store)
