"""Incrementally maintained views that stay exact with arbitrarily late data.

A watermark would drop late rows, and without one Spark's state store would grow without bound.
State is therefore stored in a table with one row per key, partitioned by time slice and detector
hash bucket (the `CELL` columns). A batch reads and writes only the partitions it has rows for.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, pmod, when, xxhash64

from roadlens.functions.temporal import date_to_period
from roadlens.schemas import Table
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from roadlens.sources.task_size import TASK_ROWS, small_tasks

SLICE, BUCKET = CELL = ("slice", "bucket")
CELL_COLUMNS = dict.fromkeys(CELL, "bigint")
# Each row's original slice, retained so that a monthly partition can later be split into days.
_ORIGINAL_SLICE_COLUMN = "own_slice"
# With at least this many days in a batch, rewriting the month has at most 4x write amplification.
_BULK_MIN_DAYS = 8
# Skew detection counts rows per hash slot. With this many per task, only a hot key overflows one.
_SLOTS_PER_TASK = 8

Cell = tuple[int, int]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme for a view. It must not change after a store is first written.

    Daily partitions suit a live feed, whose batches touch only the latest day. Monthly partitions
    suit monthly deliveries and produce a thirtieth as many files. With `auto`, a month keeps its
    monthly partitions as long as each of its batches covers more than a week. The first smaller
    batch permanently splits it into daily partitions, and later batches rewrite only their own days.

    Choose `buckets` so that rewriting one partition is an acceptable cost for a single late row.
    """

    grain: Literal["auto", "day", "month"] = "auto"
    buckets: int = 4

    def cell_of(self, date: Column | str, *key: str) -> list[Column]:
        """Return the slice (`yyyymmdd`, `yyyymm`, or 0 for a null date) and the key's hash bucket."""
        slice_id = date_to_period(date)
        if self.grain != "month":
            slice_id = slice_id * 100 + dayofmonth(date)
        bucket = pmod(xxhash64(*key), self.buckets)
        return [
            coalesce(slice_id, lit(0)).cast("long").alias(SLICE),
            bucket.alias(BUCKET),
        ]


class IncrementalView:
    """A `table` computed by applying `derive` to each partition of a compacted `state` table.

    `merge` reduces rows with the state schema to one per key. Partitions are snapshotted before a
    batch overwrites them, so the batch can be safely replayed after a failure at any point.

    `split_by` is a key column used to range-partition a large backlog into task-sized ranges.
    """

    def __init__(
        self,
        name: str,
        kept: Mapping[str, str],
        merge: Transform,
        derived: Mapping[str, str],
        derive: Transform,
        split_by: str | None = None,
    ) -> None:
        self.columns = [*kept, *CELL]
        self.state = Table(
            f"{name}_state",
            {**kept, _ORIGINAL_SLICE_COLUMN: "bigint", **CELL_COLUMNS},
            CELL,
        )
        self.table = Table(name, {**derived, **CELL_COLUMNS}, CELL)
        self._saved = Table(f"{name}_saved", self.state.columns)
        self._merge = merge
        self._derive = derive
        self._split_by = split_by

    def absorb(
        self, store: TableStore, rows: DataFrame, batch_id: int, layout: Layout
    ) -> list[Cell]:
        """Merge a batch, which must include the `CELL` columns, and return the updated partitions."""
        # A streaming micro-batch has its own SparkSession, so configure both sessions.
        with small_tasks(rows.sparkSession), small_tasks(store.spark):
            return self._absorb(
                store, pin(rows.select(*self.columns)), batch_id, layout
            )

    def read(self, store: TableStore) -> DataFrame:
        """Return the current contents of the view, which is empty before the first batch."""
        return store.read_or_empty(self.table).drop(*CELL)

    def _absorb(
        self, store: TableStore, rows: DataFrame, batch_id: int, layout: Layout
    ) -> list[Cell]:
        batch_partitions = _collect_distinct(rows, *CELL)
        store.path(self.state).make_folder()
        whole_months, partitions_to_split = (
            self._months(store, batch_partitions)
            if layout.grain == "auto"
            else (set(), set())
        )
        target_partitions = {
            (_month(day) if _month(day) in whole_months else day, bucket)
            for day, bucket in batch_partitions
        }

        snapshot = self._save(store, target_partitions | partitions_to_split, batch_id)
        stale_partitions = set()
        if partitions_to_split:
            slice_mappings = _collect_distinct(
                snapshot.where(col(SLICE) != col(_ORIGINAL_SLICE_COLUMN)),
                _ORIGINAL_SLICE_COLUMN,
                *CELL,
            )
            stale_partitions = {
                (month, bucket) for _, month, bucket in slice_mappings
            } & partitions_to_split
            target_partitions |= {
                (day, bucket)
                for day, month, bucket in slice_mappings
                if (month, bucket) in stale_partitions
            }

        existing_rows = snapshot.withColumn(SLICE, col(_ORIGINAL_SLICE_COLUMN)).select(
            *self.columns
        )
        combined_rows = existing_rows.union(rows)
        with small_tasks(store.spark, row_count := combined_rows.count()):
            self._write_state(store, combined_rows, row_count, whole_months)
            updated_state = store.read_partitions(
                self.state, sorted(target_partitions)
            ).drop(_ORIGINAL_SLICE_COLUMN)
            overwrite_cells(store, self.table, self._derive(updated_state))
        for table in (self.table, self.state):
            for partition in stale_partitions:
                store.clear_partition(table, partition)
        return sorted(target_partitions | stale_partitions)

    def _write_state(
        self, store: TableStore, rows: DataFrame, size: int, whole: set[int]
    ) -> None:
        """Merge `size` rows and write them to the state table.

        Range partitioning needs only one shuffle, as each range holds complete keys from few table
        partitions. A hot key that would overflow its range needs pre-aggregation and two shuffles.
        """
        num_tasks = ceil(size / TASK_ROWS)
        if (
            self._split_by
            and num_tasks > 1
            and not _has_hot_key(rows, num_tasks, SLICE, self._split_by)
        ):
            num_tasks = max(num_tasks, store.spark.sparkContext.defaultParallelism)
            repartitioned = rows.repartitionByRange(
                num_tasks, BUCKET, SLICE, self._split_by
            )
            store.replace_partitions(
                self.state, _compact_slices(self._merge(repartitioned), whole)
            )
        else:
            overwrite_cells(
                store, self.state, _compact_slices(self._merge(rows), whole)
            )

    def _months(
        self, store: TableStore, batch_partitions: set[Cell]
    ) -> tuple[set[int], set[Cell]]:
        """Return the months to store at monthly grain and the existing partitions to split by day."""
        state_dir = store.path(self.state)

        def has_daily_partitions(month: int) -> bool:
            slice_dirs = state_dir.glob(f"{SLICE}={month // 100}??")
            return any(not slice_dir.name.endswith("00") for slice_dir in slice_dirs)

        days_per_month = Counter(map(_month, {day for day, _ in batch_partitions}))
        whole_months = {
            month
            for month in days_per_month
            if days_per_month[month] >= _BULK_MIN_DAYS
            and not has_daily_partitions(month)
        }
        split_candidates = {
            (_month(day), bucket)
            for day, bucket in batch_partitions
            if day and _month(day) not in whole_months
        }
        return whole_months, {
            partition
            for partition in split_candidates
            if store.has_partition(self.state, partition)
        }

    def _save(self, store: TableStore, cells: set[Cell], batch_id: int) -> DataFrame:
        """Snapshot the given state partitions on a batch's first attempt and return the snapshot."""
        snapshot_marker = store.path(self._saved) / f"_batch-{batch_id}"
        if not snapshot_marker.exists():
            store.write(self._saved, store.read_partitions(self.state, sorted(cells)))
            snapshot_marker.touch()
        return store.read(self._saved)


def overwrite_cells(store: TableStore, table: Table, rows: DataFrame) -> None:
    """Overwrite partitions, writing one file per small partition and splitting large ones by task."""
    store.replace_partitions(table, rows.hint("rebalance", *CELL))


def _has_hot_key(rows: DataFrame, num_tasks: int, *key: str) -> bool:
    slot_counts = rows.groupBy(
        pmod(xxhash64(*key), _SLOTS_PER_TASK * num_tasks)
    ).count()
    return slot_counts.agg(F.max("count")).first()[0] > TASK_ROWS


def _month(day: int) -> int:
    """Convert a daily slice (`yyyymmdd`) to its monthly slice (`yyyymm00`)."""
    return day - day % 100


def _compact_slices(rows: DataFrame, whole: set[int]) -> DataFrame:
    """Move rows of the months in `whole` to monthly slices, recording each row's original slice."""
    original_slice = col(SLICE)
    month = original_slice - pmod(original_slice, 100)
    stored_slice = when(month.isin(sorted(whole)), month).otherwise(original_slice)
    return rows.withColumns(
        {_ORIGINAL_SLICE_COLUMN: original_slice, SLICE: stored_slice}
    )


def _collect_distinct(rows: DataFrame, *columns: str) -> set[tuple[int, ...]]:
    # Safe to collect: there is at most one row per day and bucket, regardless of batch size.
    return set(map(tuple, rows.select(*columns).distinct().collect()))
