"""Build the stored tables in dependency order, each from its stored upstream tables."""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadlens.analytics import cameras, danger, segments, sums, traffic
from roadlens.errors import BuildError, RoadlensError
from roadlens.functions.geo import GLOBE
from roadlens.ingest.folders import (
    QUARANTINE,
    CsvDelivery,
    require_feed_folders,
    quarantine_malformed_records,
)
from roadlens.schemas import (
    CRASH_INJURIES,
    DIM_CALLE,
    DIM_DETECTOR,
    DIM_FECHA,
    DIM_UBICACION,
    FACT_MEDICION,
    FACT_SINIESTROS,
    LEDGER,
    MANIFEST,
    MODEL_TABLES,
    PERFIL_TEMPORAL,
    PUNTOS_CRITICOS,
    RAW_SENSORS,
    RECOMENDACION_RADARES,
    STG_DETECTORES,
    STG_ENTREGAS,
    STG_FILAS,
    STG_LESIONADOS,
    STG_LUGARES,
    SUMAS_DETECTOR,
    SUMAS_HORARIAS,
    AGGREGATE_TABLES,
    TRAMOS_ANALITICA,
    Table,
)
from roadlens.session import submit
from roadlens.sources.inputs import ParquetFeeds
from roadlens.sources.manifest import FeedFiles, record_all
from roadlens.sources.scratch import scratch_scope
from roadlens.sources.store import TableStore
from roadlens.sources.task_size import small_tasks
from roadlens.warehouse import conform, deliveries, dimensions, facts, merges, staging

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """How to build a table: `make` takes the DataFrames of `needs`, in order, and returns its rows.

    A dimension whose ids are referenced by fact tables can also define `extend`, which takes the
    existing rows as its first argument and adds to them. `key` is the dimension's natural key.
    """

    make: Callable[..., DataFrame]
    needs: tuple[Table, ...]
    extend: Callable[..., DataFrame] | None = None
    key: tuple[str, ...] = ()


# In topological order: every table is listed after its dependencies.
TABLE_SPECS = {
    STG_ENTREGAS: TableSpec(deliveries.daily_deliveries, (RAW_SENSORS, CRASH_INJURIES)),
    STG_DETECTORES: TableSpec(conform.detector_variants, (RAW_SENSORS,)),
    STG_LESIONADOS: TableSpec(conform.conform_injuries, (CRASH_INJURIES,)),
    STG_LUGARES: TableSpec(dimensions.places, (STG_DETECTORES, STG_LESIONADOS)),
    STG_FILAS: TableSpec(staging.staged_rows, (RAW_SENSORS,)),
    DIM_FECHA: TableSpec(
        dimensions.date_dimension, (STG_ENTREGAS,), merges.extend_dates, ("fecha",)
    ),
    DIM_UBICACION: TableSpec(
        dimensions.location_dimension,
        (STG_LUGARES,),
        merges.extend_locations,
        GLOBE.columns,
    ),
    DIM_CALLE: TableSpec(dimensions.street_dimension, (DIM_UBICACION,)),
    DIM_DETECTOR: TableSpec(
        dimensions.detector_dimension,
        (STG_DETECTORES,),
        merges.extend_detectors,
        ("codigo",),
    ),
    FACT_MEDICION: TableSpec(facts.reading_fact, (STG_FILAS, DIM_FECHA, DIM_DETECTOR)),
    FACT_SINIESTROS: TableSpec(
        facts.injury_fact, (STG_LESIONADOS, DIM_FECHA, DIM_UBICACION)
    ),
    SUMAS_DETECTOR: TableSpec(sums.detector_sums, (FACT_MEDICION,)),
    SUMAS_HORARIAS: TableSpec(sums.hourly_sums, (FACT_MEDICION, DIM_FECHA)),
    TRAMOS_ANALITICA: TableSpec(
        segments.rate_warehouse,
        (DIM_DETECTOR, DIM_UBICACION, SUMAS_DETECTOR, FACT_SINIESTROS),
    ),
    PERFIL_TEMPORAL: TableSpec(
        traffic.temporal_profile, (DIM_DETECTOR, SUMAS_HORARIAS)
    ),
    PUNTOS_CRITICOS: TableSpec(danger.classify, (TRAMOS_ANALITICA,)),
    RECOMENDACION_RADARES: TableSpec(cameras.prioritize, (TRAMOS_ANALITICA,)),
}
_FACT_TABLES = {FACT_MEDICION, FACT_SINIESTROS}
_RAW_TABLES = {RAW_SENSORS, CRASH_INJURIES}
# Tables built directly from the raw feeds. Their rows record the source file.
STAGING_TABLES = frozenset(
    table for table, spec in TABLE_SPECS.items() if _RAW_TABLES.intersection(spec.needs)
)


def build_from_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Iterable[Table] = MODEL_TABLES,
) -> TableStore:
    """Fully rebuild `targets` and their dependencies from the raw Parquet feeds in `data_dir`."""
    store = TableStore(spark, output_dir)
    _build_with_feeds(store, resolve_dependencies(targets), data_dir)
    return store


def build_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    targets: Iterable[Table] = MODEL_TABLES,
    quoting: bool = True,
) -> TableStore:
    """Build `targets` and their dependencies from the three feed folders in `csv_dir`.

    `quoting` is passed to `CsvDelivery`. Malformed records are written to `csv_quarantine`.
    """
    require_feed_folders(spark, csv_dir)
    store = TableStore(spark, output_dir)
    with scratch_scope():
        feeds = CsvDelivery.from_folder(spark, csv_dir, quoting)
        raw = feeds.rows()
        quarantine_malformed_records(store, raw[QUARANTINE])
        build(store, resolve_dependencies(targets) - _RAW_TABLES, raw, feeds=feeds)
    return store


def build_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    """Write one table and read it back. Its dependencies are built only if missing or stale."""
    store = TableStore(spark, output_dir)
    required = resolve_dependencies([table], _get_reusable_tables(store) - {table})
    _build_with_feeds(store, required, data_dir, catch_up=required - {table})
    return store.read(table)


def ensure_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tables: Iterable[Table] = MODEL_TABLES,
) -> TableStore:
    """Return a store with `tables` up to date. Nothing is written if they already are."""
    store = TableStore(spark, output_dir)
    required = resolve_dependencies(tables, _get_reusable_tables(store))
    _build_with_feeds(store, required, data_dir, catch_up=required)
    return store


def build_missing(
    store: TableStore, tables: Iterable[Table], raw: Mapping[Table, DataFrame]
) -> None:
    """Bring `tables` up to date by building anything missing or stale from the `raw` feeds."""
    required = resolve_dependencies(tables, _get_reusable_tables(store)) - _RAW_TABLES
    build(store, required, raw, catch_up=required)


def build(
    store: TableStore,
    tables: Iterable[Table],
    raw: Mapping[Table, DataFrame] | None = None,
    *,
    feeds: FeedFiles | None = None,
    catch_up: Collection[Table] = (),
) -> None:
    """Write exactly `tables`. Their dependencies must be in `tables`, in `raw`, or already stored.

    Each table starts as soon as its inputs are written, so independent tables build concurrently.
    After the first failure no further table is started, and that failure is raised.

    Replacing a table invalidates its downstream tables, so old facts are never joined to new ids.
    Without `raw` feeds, a stored dimension keeps its members and their ids, and the facts stay
    valid.

    `feeds` are the source files of `raw`, recorded in the manifest. Tables in `catch_up` match a
    full rebuild at lower cost: the facts stay valid unless an id changes, in which case they are
    rebuilt; otherwise only the stale periods of `fact_medicion` are rewritten. That fact's
    `AGGREGATE_TABLES` need not be listed: they are refreshed incrementally, by period, whenever a
    table is built from them.
    """
    raw, tables = raw or {}, set(tables)
    tables.update(
        [
            dep
            for table in tables
            for dep in TABLE_SPECS[table].needs
            if dep in AGGREGATE_TABLES
        ]
    )
    build_order = sorted(tables, key=list(TABLE_SPECS).index)
    for table in build_order:
        for dep in TABLE_SPECS[table].needs:
            if dep not in build_order and dep not in raw:
                store.require(dep)

    steps = {
        table: (
            TABLE_SPECS[table].needs,
            partial(_write_table, store, table, raw, table in catch_up),
        )
        for table in build_order
    }
    if staged := STAGING_TABLES.intersection(build_order):
        store.invalidate(MANIFEST)
        # The manifest covers all staging tables, so it cannot be written while older ones remain.
        if feeds and not any(map(store.has, STAGING_TABLES - staged)):
            steps[MANIFEST] = staged, partial(record_all, store, feeds)
    if STG_FILAS in staged:
        store.invalidate(LEDGER)

    futures: dict[Table, Future] = {}
    failures: list[tuple[Table, Exception]] = []

    def write_when_ready(table: Table) -> None:
        deps, write = steps[table]
        wait([futures[dep] for dep in deps if dep in futures])
        if failures:
            return
        try:
            write()
        except Exception as error:
            failures.append((table, error))

    with small_tasks(store.spark), ThreadPoolExecutor(len(TABLE_SPECS) + 1) as pool:
        for table in steps:
            futures[table] = submit(pool, store.spark, partial(write_when_ready, table))
    if failures:
        table, error = failures[0]
        if isinstance(error, RoadlensError):
            raise error
        raise BuildError(f"building {table.name} failed: {error}") from error


def write_periods(store: TableStore, periods: Collection[int]) -> list[int]:
    """Overwrite the given `periods` of `fact_medicion` and return those with paired feeds.

    Unpaired periods are cleared. Each period is built only from its own `stg_filas` partitions,
    bucket by bucket.
    """
    with (
        scratch_scope(),
        store.reading(STG_FILAS, periods) as staged,
        _configure_reading_join(store, staged) as layout,
        store.catching_up(FACT_MEDICION, periods),
    ):
        paired_periods = staging.get_paired_periods(
            deliveries.get_periods_by_feed(staged)
        )
        if paired_periods:
            dates = store.read(DIM_FECHA)
            detectors = store.read(DIM_DETECTOR)
            fact_df = facts.reading_fact(staged, dates, detectors, *layout)
            store.replace_partitions(FACT_MEDICION, fact_df)
        for period in set(periods).difference(paired_periods):
            store.clear_partition(FACT_MEDICION, period)
    return paired_periods


def get_downstream_tables(
    tables: Iterable[Table], through_facts: bool = True
) -> set[Table]:
    """Return the other tables that depend on `tables`, directly or transitively."""
    reachable = set(roots := list(tables))
    for table, spec in TABLE_SPECS.items():
        if reachable.intersection(spec.needs) and (
            through_facts or table not in _FACT_TABLES
        ):
            reachable.add(table)
    return reachable.difference(roots)


def invalidate_downstream(
    store: TableStore, table: Table, ids_change: bool = True
) -> None:
    """Mark the tables downstream of `table` as missing.

    Fact tables reference only its ids, so they are skipped unless `ids_change` is set.
    """
    for downstream in get_downstream_tables([table], ids_change):
        store.invalidate(downstream)


def resolve_dependencies(
    tables: Iterable[Table], available: Collection[Table] = ()
) -> set[Table]:
    """Return `tables` and their transitive dependencies, excluding and stopping at `available`."""
    required = set(tables).difference(available)
    for table in reversed(TABLE_SPECS):
        if table in required:
            required.update(set(TABLE_SPECS[table].needs).difference(available))
    return required


def model_needs(table: Table) -> set[Table]:
    """Return the model tables that `table` depends on, directly or through `AGGREGATE_TABLES`."""
    deps = set(TABLE_SPECS[table].needs)
    return deps.union(
        *map(model_needs, deps.intersection(AGGREGATE_TABLES))
    ).intersection(MODEL_TABLES)


def warn_if_stale(store: TableStore, tables: Iterable[Table], consumer: str) -> bool:
    if stale_names := ", ".join(
        table.name for table in tables if store.is_behind(table)
    ):
        log.warning(
            "%s is made from %s, which may lack part of the feeds",
            consumer,
            stale_names,
        )
    return bool(stale_names)


def _write_table(
    store: TableStore, table: Table, raw: Mapping[Table, DataFrame], catch_up: bool
) -> None:
    spec = TABLE_SPECS[table]
    store.finish_revision(table)
    is_stored = store.has(table)
    is_incremental = (
        table is FACT_MEDICION and is_stored and not store.is_behind(table, wholly=True)
    )
    if catch_up and is_incremental:
        invalidate_downstream(store, table)
        log.info(
            "%s: periods %s",
            table.name,
            write_periods(store, store.partitions_behind(table)),
        )
        return

    if table in AGGREGATE_TABLES:
        fact_table, *dim_tables = spec.needs
        dim_dfs = list(map(store.read, dim_tables))
        refreshed_periods = store.derive_partitions(
            table, fact_table, lambda df: spec.make(df, *dim_dfs)
        )
        log.info("%s: periods %s", table.name, refreshed_periods)
    else:
        log.info(
            "%s: %s rows",
            table.name,
            f"{_write_full_table(store, table, raw, catch_up):,}",
        )
    if warn_if_stale(store, spec.needs, table.name):
        store.mark_behind(table)


def _write_full_table(
    store: TableStore, table: Table, raw: Mapping[Table, DataFrame], catch_up: bool
) -> int:
    spec = TABLE_SPECS[table]
    is_stored = store.has(table)
    with scratch_scope(), ExitStack() as stack:
        inputs = [
            raw[dep] if dep in raw else stack.enter_context(store.reading(dep))
            for dep in spec.needs
        ]
        if table is FACT_MEDICION:
            inputs.extend(
                stack.enter_context(_configure_reading_join(store, inputs[0]))
            )
        if spec.extend and is_stored and not raw and not catch_up:
            invalidate_downstream(store, table, ids_change=False)
            return store.revise(
                table, lambda existing_df: spec.extend(existing_df, *inputs)
            )
        if spec.key and is_stored and catch_up:
            df = spec.make(*inputs)
            invalidate_downstream(
                store, table, merges.has_changed_ids(store.read(table), df, spec.key)
            )
            return store.write(table, df)

        if table is STG_FILAS:
            write = partial(staging.SensorDelivery(*inputs).write, store)
        else:
            write = partial(store.write, table, spec.make(*inputs))
        if table in MODEL_TABLES or is_stored and not catch_up:
            invalidate_downstream(store, table)
        return write()


@contextmanager
def _configure_reading_join(
    store: TableStore, staged: DataFrame
) -> Iterator[tuple[list[list[int]], int]]:
    """Configure small tasks for the `staged` rows and yield the layout arguments to `reading_fact`."""
    period_counts = dict(staged.groupBy("periodo").count().collect())
    buckets = store.buckets(STG_FILAS)
    total_rows = sum(period_counts.values())
    with small_tasks(store.spark, total_rows):
        yield (
            (staging.group_periods(period_counts, buckets), 0)
            if buckets
            else ([], total_rows)
        )


def _build_with_feeds(
    store: TableStore,
    required: set[Table],
    data_dir: str,
    catch_up: Collection[Table] = (),
) -> None:
    feeds = ParquetFeeds(store.spark, data_dir, required)
    build(store, required - _RAW_TABLES, feeds.rows(), feeds=feeds, catch_up=catch_up)


def _get_reusable_tables(store: TableStore) -> set[Table]:
    """Return the up-to-date tables, excluding any that an upstream rebuild would invalidate."""
    reusable: set[Table] = set()
    for table in TABLE_SPECS:
        store.finish_revision(table)
        if (
            store.has(table)
            and reusable >= model_needs(table)
            and not store.is_behind(table)
        ):
            reusable.add(table)
    return reusable
