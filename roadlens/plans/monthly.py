"""Incrementally load and reload `fact_medicion`, one delivery month at a time.

Each month is built only from its own `stg_filas` partitions, so the cost of loading it does not
grow with the history. The latest version of each file is always used.
"""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
)

from roadlens.functions.numeric import mean_or_zero, sum_or_zero
from roadlens.plans.build import TABLE_SPECS, invalidate_downstream, write_periods
from roadlens.schemas import DIM_DETECTOR, FACT_MEDICION, STG_FILAS, Table
from roadlens.session import submit
from roadlens.sources.store import TableStore
from roadlens.warehouse import facts, staging
from roadlens.warehouse.deliveries import get_periods_by_feed

log = logging.getLogger(__name__)

# Tables that must exist before any month can be loaded.
FACT_DEPENDENCIES = TABLE_SPECS[FACT_MEDICION].needs
LOADED_PERIODS = Table("periodos_cargados", {"periodo": "bigint", "run_no": "bigint"})
# The `run_no` for periods written by a build or an incremental delivery.
UNTRACKED_RUN_NO = 0

# Overlap monthly loads so the cluster does not sit idle during each month's last tasks.
_MAX_CONCURRENT_MONTHS = 3


def get_staged_periods(store: TableStore) -> list[int]:
    """Return the paired periods in staging, which the fact table should contain."""
    return staging.get_paired_periods(get_periods_by_feed(store.read(STG_FILAS)))


def load_missing_periods(
    store: TableStore, run_no: int, stop_after: int | None = None
) -> list[int]:
    """Load the paired periods that are stale or missing from `periodos_cargados`, oldest first.

    A period is recorded under `run_no` only after its readings are written, so after an
    interruption it is either skipped as complete or fully rewritten. `stop_after` limits the
    periods per run, to spread a long backfill over several nights. Returns the loaded periods.
    """
    if store.is_behind(FACT_MEDICION, wholly=True):
        store.invalidate(FACT_MEDICION)
    loaded = _get_loaded_periods(store)
    paired = get_staged_periods(store)
    # Mark these stale up front so other jobs can tell the fact is incomplete if the load stops early.
    for period in set(paired) - loaded:
        store.mark_behind(FACT_MEDICION, period)
    if stale := set(store.partitions_behind(FACT_MEDICION)):
        invalidate_downstream(store, FACT_MEDICION)
    if unpaired := stale.difference(paired):
        write_periods(store, unpaired)
    pending = sorted(stale - unpaired)[:stop_after]
    with ThreadPoolExecutor(_MAX_CONCURRENT_MONTHS) as pool:
        futures = {
            p: submit(pool, store.spark, partial(write_periods, store, [p]))
            for p in pending
        }
        try:
            for period, future in futures.items():
                future.result()
                if period not in loaded:
                    _record_loaded_periods(store, [period], run_no)
        finally:
            pool.shutdown(cancel_futures=True)
    return pending


def reload_periods(store: TableStore, periods: Sequence[int]) -> None:
    """Rewrite and record the paired periods among `periods`, leaving other periods untouched."""
    loaded = _get_loaded_periods(store)
    invalidate_downstream(store, FACT_MEDICION)
    paired = write_periods(store, periods)
    if new_periods := [period for period in paired if period not in loaded]:
        _record_loaded_periods(store, new_periods, UNTRACKED_RUN_NO)


def summarize_loads(store: TableStore) -> DataFrame:
    """Return each loaded period with its run number and summary statistics of its readings."""
    period_stats = (
        store.read(FACT_MEDICION)
        .groupBy("periodo")
        .agg(
            count("*").alias("readings"),
            count_distinct("detector_id").alias("detectors"),
            mean_or_zero("velocidad").alias("velocidad_media"),
            sum_or_zero("volume").alias("volumen_total"),
        )
    )
    return store.read(LOADED_PERIODS).join(period_stats, "periodo")


def volume_by_detector(store: TableStore) -> DataFrame:
    """Return the stored fact's reading count and total volume per period and detector code."""
    totals = (
        store.read(FACT_MEDICION)
        .groupBy("periodo", "detector_id")
        .agg(count("*").alias("readings"), sum_or_zero("volume").alias("volume"))
    )
    return totals.join(
        facts.get_detector_keys(store.read(DIM_DETECTOR)), "detector_id", "left"
    )


def compare_volume_snapshots(
    before: DataFrame, after: DataFrame, reloaded_periods: list[int]
) -> DataFrame:
    """Join two `volume_by_detector` snapshots to compare volumes before and after a reload."""
    join_key = struct("periodo", "cod_detector").alias("key")
    previous_volumes = before.select(join_key, col("volume").alias("earlier"))
    return (
        after.select("*", join_key)
        .join(previous_volumes, "key", "left")
        .select(
            "periodo",
            "cod_detector",
            col("periodo").isin(reloaded_periods).alias("reloaded"),
            "readings",
            coalesce("earlier", lit(0)).alias("volume_before"),
            col("volume").alias("volume_after"),
        )
    )


def _get_loaded_periods(store: TableStore) -> set[int]:
    """Return the periods recorded in the control table.

    The table is reset if the fact is missing, and seeded from the fact's partitions if absent.
    """
    if not store.has(FACT_MEDICION):
        store.invalidate(LOADED_PERIODS)
        store.create_if_missing(FACT_MEDICION)
    if not store.has(LOADED_PERIODS):
        store.write(
            LOADED_PERIODS,
            _build_load_records(
                store, store.partitions(FACT_MEDICION), UNTRACKED_RUN_NO
            ),
        )
    return {row.periodo for row in store.read(LOADED_PERIODS).collect()}


def _build_load_records(
    store: TableStore, periods: list[int], run_no: int
) -> DataFrame:
    period_col = explode(lit(periods).cast("array<long>"))
    return (
        store.spark.range(1)
        .select(period_col, lit(run_no))
        .toDF(*LOADED_PERIODS.columns)
    )


def _record_loaded_periods(store: TableStore, periods: list[int], run_no: int) -> None:
    store.append(LOADED_PERIODS, _build_load_records(store, periods, run_no))
    log.info("periods loaded: %s", ", ".join(map(str, periods)))
