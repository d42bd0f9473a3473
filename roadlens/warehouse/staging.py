"""Stage cleaned sensor rows in `STG_FILAS` and select the current ones.

Each delivery has its own partitions, and later deliveries are never removed. Re-ingesting a
delivery is therefore idempotent and cannot restore a file that a reissue superseded.

Rows are bucketed once, on ingestion. All rows for a lane and minute are then in the same bucket,
regardless of feed or delivery, so a month can be reloaded without a shuffle.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, pmod, when

from roadlens.functions.numeric import isin_integers
from roadlens.operators.lookup import lookup_join
from roadlens.schemas import (
    COUNTS_FEED,
    INITIAL_DELIVERY_NO,
    ORIGIN_COLUMN,
    REISSUES_FEED,
    SPEED_FEED,
    STG_FILAS,
)
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from roadlens.sources.task_size import TASK_ROWS, coalesce_for_aggregation, small_tasks
from roadlens.warehouse.conform import clean_sensor_rows, with_origin, with_period
from roadlens.warehouse.deliveries import get_periods_by_feed, filter_by_periods
from roadlens.warehouse.readings import merge_lane_minutes, with_row_counts

# These affect only the physical layout, never results. A bucket holds about this many rows per
# month, and the table is rebucketed when a bucket would exceed `_REBUCKET_FACTOR` times as many.
_BUCKET_ROWS = 2 * TASK_ROWS
_REBUCKET_FACTOR = 4
# Small months are grouped into shared tasks, up to a quarter of a bucket.
_GROUP_SHARE = 4
# Minimum row count that justifies a separate task or file.
_MIN_ROWS = 2**16
_SMALL_PARTITION_COUNT = 64
_DETECTOR_CODE_EXPR = "coalesce(cod_detector, -1)"
# Keys that co-locate the rows to pair in one task: detector and month, falling back to day.
_REPARTITION_KEYS = ("periodo", "cod_detector"), ("periodo", "cod_detector", "fecha")


class SensorDelivery:
    """A batch of raw sensor rows to be staged in `STG_FILAS`.

    Rows from files with no month in their name can never be paired and are dropped.
    """

    def __init__(
        self, raw_sensors: DataFrame, number: int = INITIAL_DELIVERY_NO
    ) -> None:
        self._raw = with_origin(raw_sensors)
        self._number = number
        self._files = pin(
            with_period(self._raw.groupBy("feed", "archivo", ORIGIN_COLUMN).count())
        )
        files_by_period = (
            self._files.dropna(subset="periodo").coalesce(1).groupBy("periodo")
        )
        period_stats = files_by_period.agg(
            F.sum("count"), count_distinct("feed", ORIGIN_COLUMN)
        ).collect()
        self.rows_by_period = {
            period: row_count for period, row_count, _ in period_stats
        }
        self._total = sum(self.rows_by_period.values())
        self._partitions = sum(partition_count for *_, partition_count in period_stats)

    def write(self, store: TableStore) -> int:
        """Overwrite the staging table with this delivery and return the number of rows written."""
        buckets = self._best_buckets()
        with small_tasks(store.spark, self._total):
            return store.write(STG_FILAS, self.rows(buckets), buckets)

    def add_to(self, store: TableStore) -> None:
        """Add this delivery to the staging table, rebucketing only if the bucket count no longer fits."""
        buckets = store.buckets(STG_FILAS)
        with small_tasks(store.spark, self._total):
            if buckets and (self._outgrows(buckets) or self._splinters(buckets)):
                buckets = self._best_buckets()
                store.revise(STG_FILAS, lambda df: df, buckets)
            store.replace_partitions(STG_FILAS, self.rows(buckets))

    def rows(self, buckets: int | None = None) -> DataFrame:
        """Return the cleaned rows, prepared for writing to the given number of `buckets`.

        Skewed detectors, which could overflow a bucket by resending the same minute, are first
        pre-aggregated per file, lane and minute. The fact table would drop those duplicates anyway.
        """
        rows = filter_by_periods(self._raw, self._files).dropna(subset="periodo")
        if not (skewed_codes := self._busy_codes(buckets or 1)):
            return self._cleaned(rows)
        is_skewed = isin_integers(_DETECTOR_CODE_EXPR, skewed_codes)
        skewed_minutes = with_row_counts(self._cleaned(rows.where(is_skewed)))
        aggregated = merge_lane_minutes(
            skewed_minutes, "archivo", "feed", "entrega", ORIGIN_COLUMN
        )
        return self._cleaned(rows.where(~is_skewed)).union(
            aggregated.select(*STG_FILAS.columns)
        )

    def _cleaned(self, rows: DataFrame) -> DataFrame:
        with_delivery_no = clean_sensor_rows(rows).withColumn(
            "entrega", lit(self._number)
        )
        return with_delivery_no.select(*STG_FILAS.columns)

    def _busy_codes(self, buckets: int) -> list[int]:
        """Return the skewed detector codes, those with over twice the average rows per bucket.

        There are always fewer such codes than buckets, so they are safe to collect.
        """
        if buckets <= 2:
            return []
        row_counts = (
            coalesce_for_aggregation(self._raw)
            .groupBy(expr(_DETECTOR_CODE_EXPR))
            .count()
        )
        skewed = row_counts.where(col("count") > 2 * self._total / buckets)
        return [code for code, _ in skewed.collect()]

    def _needed_buckets(self) -> int:
        return ceil(max(self.rows_by_period.values(), default=1) / _BUCKET_ROWS)

    def _outgrows(self, buckets: int) -> bool:
        return self._needed_buckets() > _REBUCKET_FACTOR * buckets

    def _best_buckets(self) -> int | None:
        cores = self._raw.sparkSession.sparkContext.defaultParallelism
        buckets = max(self._needed_buckets(), min(cores, self._total // _MIN_ROWS))
        return None if self._splinters(buckets) else buckets

    def _splinters(self, buckets: int) -> bool:
        """Return whether bucketing would create many small files, which cost more than a shuffle."""
        has_small_files = self._total < self._partitions * buckets * _MIN_ROWS
        return (
            buckets > 1
            and self._partitions > _SMALL_PARTITION_COUNT
            and has_small_files
        )


def staged_rows(raw_sensors: DataFrame) -> DataFrame:
    """Return the staging rows for an initial delivery, independent of bucketing."""
    return SensorDelivery(raw_sensors).rows()


def get_paired_periods(periods_by_feed: dict[str, set[int]]) -> list[int]:
    """Return the periods with both speeds and counts (original or reissued), oldest first."""
    return sorted(
        periods_by_feed[SPEED_FEED]
        & (periods_by_feed[COUNTS_FEED] | periods_by_feed[REISSUES_FEED])
    )


def group_periods(rows_by_period: Mapping[int, int], buckets: int) -> list[list[int]]:
    """Group periods so that one task can pair each bucket. A large month gets its own group."""
    groups: list[list[int]] = []
    remaining_capacity = 0
    for period, row_count in sorted(rows_by_period.items()):
        if row_count > remaining_capacity:
            groups.append([])
            remaining_capacity = buckets * _BUCKET_ROWS // _GROUP_SHARE
        groups[-1].append(period)
        remaining_capacity -= row_count
    return groups


def repartition_by_detector(rows: DataFrame, total: int) -> DataFrame:
    """Repartition about `total` unbucketed staged rows so that pairing needs no further shuffle.

    Plain rows are smaller to shuffle than partially aggregated ones, and are sorted only once.
    Co-locating a detector's readings also lets later fact aggregations do most work map-side.

    If even a single day would overload a task, the rows are returned unchanged. Pairing then
    collapses the duplicates before its own shuffle.
    """
    num_hash_bins = 16 * (total // _BUCKET_ROWS + 1)
    for partition_key in _REPARTITION_KEYS:
        bin_sizes = (
            coalesce_for_aggregation(rows)
            .groupBy(pmod(F.hash(*partition_key), num_hash_bins))
            .count()
        )
        if bin_sizes.where(col("count") > _BUCKET_ROWS // 2).isEmpty():
            return rows.repartition(*partition_key)
    return rows


def filter_current_paired_rows(staged: DataFrame) -> DataFrame:
    """Return the speed and count rows of paired periods, using each count file's latest version.

    Rows are only filtered, so bucketing is preserved.
    """
    periods_by_feed = get_periods_by_feed(staged)
    paired_rows = staged.where(col("periodo").isin(get_paired_periods(periods_by_feed)))
    if not periods_by_feed[REISSUES_FEED]:
        return paired_rows

    feed = col("feed")
    latest_delivery = col("latest")
    latest_reissues = (
        paired_rows.where(feed == REISSUES_FEED)
        .groupBy("archivo")
        .agg(F.max("entrega").alias("latest"))
    )
    is_latest = latest_delivery.eqNullSafe(when(feed == REISSUES_FEED, col("entrega")))
    current_rows = lookup_join(paired_rows, pin(latest_reissues), ["archivo"]).where(
        (feed == SPEED_FEED) | is_latest
    )
    return current_rows.drop("latest").replace(REISSUES_FEED, COUNTS_FEED, "feed")
