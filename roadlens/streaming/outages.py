"""Detect outages as gaps in each detector's readings.

Each day is divided into blocks as long as the maximum allowed gap, so no outage fits within one
block. The state therefore needs only the first and last reading time per block: a dozen rows per
detector per day, regardless of input volume. Likewise, outages that span time slices are derived
from the first and last reading time in each slice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit
from pyspark.sql.streaming import DataStreamWriter

from roadlens.functions.temporal import epoch_minutes, minutes_between
from roadlens.schemas import Table
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from roadlens.streaming.sources import build_store_writer
from roadlens.streaming.views import (
    BUCKET,
    CELL,
    CELL_COLUMNS,
    SLICE,
    Layout,
    IncrementalView,
    overwrite_cells,
)
from roadlens.warehouse.conform import clean_sensor_rows

MAX_SILENCE_MINUTES = 120

OUTAGES = Table(
    "detector_outages",
    {
        "cod_detector": "bigint",
        "last_heard": "timestamp_ntz",
        "heard_again": "timestamp_ntz",
        "silent_minutes": "bigint",
        **CELL_COLUMNS,
    },
    partition_by=CELL,
)
# Sentinel slice value for outages that start in one time slice and end in another.
ACROSS_SLICES = -1

_SPAN_COLUMNS = {
    "cod_detector": "bigint",
    "first": "timestamp_ntz",
    "last": "timestamp_ntz",
}


def _aggregate_spans(heard: DataFrame, *by: str) -> DataFrame:
    return heard.groupBy(*CELL, "cod_detector", *by).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


_DETECTOR_ACTIVITY = IncrementalView(
    "detectors_heard",
    kept=_SPAN_COLUMNS | {"block": "bigint"},
    merge=lambda blocks: _aggregate_spans(blocks, "block"),
    derived=_SPAN_COLUMNS,
    derive=_aggregate_spans,
)


def build_outages_writer(
    raw_counts: DataFrame,
    store: TableStore,
    layout: Layout = Layout(),
    max_gap_minutes: int = MAX_SILENCE_MINUTES,
) -> DataStreamWriter:
    """Build a writer that maintains `OUTAGES`. A late row within an outage splits or removes it."""

    def process_batch(store: TableStore, heard: DataFrame, batch_id: int) -> None:
        updated_partitions = _DETECTOR_ACTIVITY.absorb(
            store, _aggregate_spans(heard.dropna(), "block"), batch_id, layout
        )
        if updated_partitions:
            _refresh_outages(store, updated_partitions, max_gap_minutes)

    epoch_minute = epoch_minutes(col("fecha"), col("hora"), col("minuto"))
    activity = clean_sensor_rows(raw_counts).select(
        *layout.cell_of("fecha", "cod_detector"),
        "cod_detector",
        floor(epoch_minute / max_gap_minutes).alias("block"),
        col("reading_time").alias("first"),
        col("reading_time").alias("last"),
    )
    store.create_if_missing(OUTAGES)
    return build_store_writer(activity, store, OUTAGES.name, process_batch)


def _refresh_outages(
    store: TableStore, updated_partitions: list[tuple[int, int]], max_gap_minutes: int
) -> None:
    def find_gaps(spans: DataFrame) -> DataFrame:
        previous_end = lag("last").over(
            Window.partitionBy(SLICE, "cod_detector").orderBy("last")
        )
        return (
            spans.withColumns({"last_heard": previous_end, "heard_again": col("first")})
            .withColumn(
                "silent_minutes", minutes_between(col("last_heard"), col("first"))
            )
            .where(col("silent_minutes") > max_gap_minutes)
            .select(*OUTAGES.columns)
        )

    buckets = {bucket for _, bucket in updated_partitions}
    slice_spans = store.read(_DETECTOR_ACTIVITY.table).where(col(BUCKET).isin(buckets))
    cross_slice_gaps = find_gaps(slice_spans.withColumn(SLICE, lit(ACROSS_SLICES)))
    outages = pin(
        find_gaps(
            store.read_partitions(_DETECTOR_ACTIVITY.state, updated_partitions)
        ).union(cross_slice_gaps)
    )

    recomputed_partitions = [
        *updated_partitions,
        *((ACROSS_SLICES, bucket) for bucket in buckets),
    ]
    stale_partitions = (
        store.read_partitions(OUTAGES, recomputed_partitions)
        .select(*CELL)
        .subtract(outages.select(*CELL))
    )
    for partition in stale_partitions.collect():
        store.clear_partition(OUTAGES, tuple(partition))
    overwrite_cells(store, OUTAGES, outages)
