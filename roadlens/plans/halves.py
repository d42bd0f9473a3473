"""Replay the year's feeds as an initial load followed by incremental deliveries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from roadlens.functions.temporal import parse_date
from roadlens.plans.build import build_missing
from roadlens.plans.feeds import Feeds
from roadlens.plans.updates import apply_delivery
from roadlens.schemas import COUNT_REISSUES, CRASH_INJURIES, RAW_SENSORS, Table
from roadlens.sources.inputs import read_input
from roadlens.sources.store import TableStore
from roadlens.warehouse.deliveries import filter_by_files

# The initial load covers sensor files through this period and injuries before this date.
INITIAL_LOAD_LAST_PERIOD = 202206
INITIAL_LOAD_CUTOFF_DATE = date(2022, 7, 1)


def run_initial_load(
    store: TableStore, feeds: Feeds, tables: Collection[Table]
) -> None:
    """Build any of `tables` that are missing from the initial load's data."""
    initial_inputs = {
        RAW_SENSORS: split_sensors(feeds)[0],
        CRASH_INJURIES: _split_injuries(feeds)[0],
    }
    build_missing(store, tables, initial_inputs)


def apply_remaining_deliveries(store: TableStore, feeds: Feeds) -> None:
    """Apply the rows outside the initial load as one delivery, then reissued counts as another."""
    reissues = read_input(feeds.spark, feeds.data_dir, COUNT_REISSUES)
    apply_delivery(
        store, sensors=split_sensors(feeds)[1], injuries=_split_injuries(feeds)[1]
    )
    apply_delivery(store, reissues=reissues)


def split_sensors(
    feeds: Feeds, until: int = INITIAL_LOAD_LAST_PERIOD
) -> tuple[DataFrame, DataFrame]:
    initial_files, remaining_files = split(feeds.files, col("periodo") <= until)
    return filter_by_files(feeds.raw_sensors, initial_files), filter_by_files(
        feeds.raw_sensors, remaining_files
    )


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where `condition` is true and rows where it is false or null."""
    return df.where(condition), df.where(~condition.eqNullSafe(True))


def _split_injuries(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    return split(
        feeds.raw_injuries, parse_date(col("fecha")) < INITIAL_LOAD_CUTOFF_DATE
    )
