"""Streaming tables that use the injury feed. Each builder returns a writer, ready to start."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    least,
    lit,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from roadlens.analytics import cameras, segments
from roadlens.analytics.injuries import is_fatal
from roadlens.functions.text import strip_columns
from roadlens.plans.assignments import ASSIGNMENTS, update_assignments
from roadlens.schemas import (
    INJURIES_FEED,
    RAW_SENSORS,
    RECOMENDACION_RADARES,
    STG_DETECTORES,
    STG_LESIONADOS,
)
from roadlens.session import run_concurrently
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from roadlens.streaming.sensors import LANE_MINUTE_COLUMNS, merge_minutes
from roadlens.streaming.sources import build_store_writer
from roadlens.streaming.views import CELL, Layout, IncrementalView
from roadlens.warehouse import conform, dimensions
from roadlens.warehouse.facts import PERSON_KEY, deduplicate_persons
from roadlens.warehouse.readings import has_complete_key, with_row_counts

_PERSON_COLUMNS = {name: STG_LESIONADOS.columns[name] for name in PERSON_KEY}


def _count_monthly_crashes(persons: DataFrame) -> DataFrame:
    return (
        persons.withColumns(strip_columns("tipo_resultado"))
        .groupBy(*CELL, "cod_detector", trunc("fecha", "month").alias("month_start"))
        .agg(
            count("*").alias("cantidad_siniestros"), count_if(is_fatal()).alias("fatal")
        )
    )


CRASH_COUNTS = IncrementalView(
    "crash_counts",
    kept=_PERSON_COLUMNS | {"cod_detector": "bigint"},
    merge=lambda persons: persons.distinct(),
    derived={
        "cod_detector": "bigint",
        "month_start": "date",
        "cantidad_siniestros": "bigint",
        "fatal": "bigint",
    },
    derive=_count_monthly_crashes,
)


def build_crash_counts_writer(
    raw_injuries: DataFrame,
    detectors: DataFrame,
    store: TableStore,
    num_buckets: int = Layout.buckets,
) -> DataStreamWriter:
    """Build a writer that maintains `CRASH_COUNTS` for a static set of `detectors`."""
    layout = Layout("month", num_buckets)

    def process_batch(store: TableStore, injuries: DataFrame, batch_id: int) -> None:
        persons = pin(deduplicate_persons(injuries))
        sites = segments.assign_sites(
            pin(segments.aggregate_sites_from_persons(persons)), detectors
        )
        assigned_persons = segments.join_persons_to_sites(persons, sites)
        partition_columns = layout.cell_of("fecha", "cod_detector")
        CRASH_COUNTS.absorb(
            store, assigned_persons.select("*", *partition_columns), batch_id, layout
        )

    injuries = conform.clean_values(raw_injuries.select(*PERSON_KEY))
    return build_store_writer(injuries, store, CRASH_COUNTS.table.name, process_batch)


def _aggregate_traffic(minutes: DataFrame) -> DataFrame:
    """Compute partial aggregates per partition. Unpaired periods are kept, as they may pair later."""
    has_speed = col("speed_rows") > 0
    return minutes.groupBy(*CELL, "periodo", "cod_detector").agg(
        F.sum("speed_rows").alias("speed_rows"),
        F.sum("count_rows").alias("count_rows"),
        F.sum("velocidad").alias("speed_sum"),
        count("velocidad").alias("speeds"),
        F.sum(when(has_speed & has_complete_key(), col("volume"))).alias("volume"),
    )


def _count_injuries_by_site(persons: DataFrame) -> DataFrame:
    return persons.groupBy(*CELL, "x", "y").agg(count("*").alias("injuries"))


_DETECTOR_TRAFFIC = IncrementalView(
    "detector_traffic",
    kept=LANE_MINUTE_COLUMNS,
    merge=merge_minutes,
    derived={
        "periodo": "bigint",
        "cod_detector": "bigint",
        "speed_rows": "bigint",
        "count_rows": "bigint",
        "speed_sum": "double",
        "speeds": "bigint",
        "volume": "bigint",
    },
    derive=_aggregate_traffic,
    split_by="cod_detector",
)
_CRASH_SITES = IncrementalView(
    "crash_sites",
    kept=_PERSON_COLUMNS,
    merge=lambda persons: persons.distinct(),
    derived={"x": "double", "y": "double", "injuries": "bigint"},
    derive=_count_injuries_by_site,
)


def build_camera_priorities_writer(
    raw_sensors: DataFrame,
    raw_injuries: DataFrame,
    store: TableStore,
    layout: Layout = Layout(),
) -> DataStreamWriter:
    """Build a writer that keeps `RECOMENDACION_RADARES` equal to a full build of all ingested rows.

    A single new row can change a maximum, a quantile or the nearest detector of earlier crashes.
    Scores are therefore recomputed after every batch, from totals per detector and crash site
    rather than from readings. The nearest-detector search runs only for new sites and sites near a
    changed detector. While a batch is running, `store.read` returns the previous scores.
    """

    def merge_detector_variants(sensors: DataFrame) -> None:
        variants = conform.detector_variants(sensors)
        store.revise(
            STG_DETECTORES, lambda existing: existing.union(variants).distinct()
        )

    def process_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        sensors = batch.where(col("feed") != INJURIES_FEED).select(*RAW_SENSORS.columns)
        injuries = batch.where(col("feed") == INJURIES_FEED).select(*PERSON_KEY)
        minutes = with_row_counts(conform.conform_sensors(sensors))
        minutes = minutes.select("*", *layout.cell_of("fecha", "cod_detector"))
        persons = deduplicate_persons(conform.clean_values(injuries))
        persons = persons.select("*", *layout.cell_of("fecha", "x", "y"))
        steps = [
            partial(store.serve_copy, RECOMENDACION_RADARES),
            partial(_DETECTOR_TRAFFIC.absorb, store, minutes, batch_id, layout),
            partial(_CRASH_SITES.absorb, store, persons, batch_id, layout),
            partial(merge_detector_variants, sensors),
        ]
        run_concurrently(batch.sparkSession, steps)
        store.write(
            RECOMENDACION_RADARES, cameras.prioritize(_rate_current_segments(store))
        )

    store.create_if_missing(STG_DETECTORES)
    store.create_if_missing(RECOMENDACION_RADARES)
    tagged_injuries = raw_injuries.select(lit(INJURIES_FEED).alias("feed"), *PERSON_KEY)
    feeds = raw_sensors.unionByName(tagged_injuries, allowMissingColumns=True)
    return build_store_writer(feeds, store, RECOMENDACION_RADARES.name, process_batch)


def _rate_current_segments(store: TableStore) -> DataFrame:
    partial_sums = _DETECTOR_TRAFFIC.read(store)
    period_counts = partial_sums.groupBy("periodo").agg(
        least(F.sum("speed_rows"), F.sum("count_rows"))
    )
    # Safe to broadcast: there are at most twelve periods per four-digit year.
    paired_periods = broadcast(
        period_counts.toDF("periodo", "in_both").where("in_both > 0")
    )
    traffic = (
        partial_sums.join(paired_periods, "periodo", "left_semi")
        .groupBy("cod_detector")
        .agg(
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("velocidad_media"),
            F.sum("volume").alias("volumen_total"),
        )
    )
    sites = (
        _CRASH_SITES.read(store)
        .groupBy("x", "y")
        .agg(F.sum("injuries").alias("injuries"))
    )
    detectors = dimensions.detector_dimension(store.read(STG_DETECTORES))
    update_assignments(store, sites, detectors)
    return segments.score_segments(detectors, traffic, store.read(ASSIGNMENTS))
