"""Answering one question straight from the raw feeds, without storing a warehouse first.

The functions are those that build the stored tables, so the figures are the same. But dates and
codes stand in for ids, and the reading fact is aggregated as it is made instead of being written.
"""

from collections.abc import Callable
from functools import partial, wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from roadlens.analytics import cameras, danger, segments, traffic
from roadlens.schemas import CRASH_INJURIES
from roadlens.session import run_concurrently
from roadlens.sources.inputs import read_input, read_raw_sensors
from roadlens.sources.scratch import pin
from roadlens.warehouse import conform, dimensions, facts
from roadlens.warehouse.deliveries import daily_deliveries, get_sensor_files
from roadlens.warehouse.readings import get_paired_readings


def _computed_once(compute: Callable[["Feeds"], DataFrame]) -> property:
    """Like `cached_property`, but a second thread waits for the value instead of computing it."""
    name = compute.__name__

    @wraps(compute)
    def get(feeds: "Feeds") -> DataFrame:
        with feeds._locks.setdefault(name, Lock()):
            if name not in feeds._values:
                feeds._values[name] = compute(feeds)
            return feeds._values[name]

    return property(get)


class Feeds:
    """What follows from the feeds in a folder, worked out when it is first asked for.

    Small results that many steps use are pinned. Those as large as the feeds stay lazy.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._values: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @_computed_once
    def raw_sensors(self) -> DataFrame:
        return read_raw_sensors(self.spark, self.data_dir)

    @_computed_once
    def raw_injuries(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, CRASH_INJURIES)

    @_computed_once
    def injuries(self) -> DataFrame:
        """Every injury row, cleaned, with its position still in metres."""
        return conform.clean_values(self.raw_injuries)

    @_computed_once
    def persons(self) -> DataFrame:
        return facts.get_cleaned_persons(self.injuries)

    @_computed_once
    def crash_sites(self) -> DataFrame:
        return pin(segments.aggregate_sites_from_persons(self.persons))

    @_computed_once
    def deliveries(self) -> DataFrame:
        return pin(daily_deliveries(self.raw_sensors, self.raw_injuries))

    @_computed_once
    def files(self) -> DataFrame:
        return pin(get_sensor_files(self.raw_sensors))

    @_computed_once
    def detectors(self) -> DataFrame:
        return dimensions.detector_dimension(
            conform.detector_variants(self.raw_sensors)
        )

    @_computed_once
    def readings(self) -> DataFrame:
        return get_paired_readings(self.raw_sensors, self.files)

    @_computed_once
    def weekly_cycle(self) -> DataFrame:
        """The temporal profile, less the avenue and position of each detector."""
        return traffic.weekly_cycle(self.readings)

    @_computed_once
    def detector_traffic(self) -> DataFrame:
        return pin(
            self.readings.groupBy("cod_detector").agg(*segments.traffic_aggregates())
        )

    @_computed_once
    def assigned_sites(self) -> DataFrame:
        """Every crash site, with the detector it belongs to or null."""
        return pin(segments.assign_sites(*self.together("crash_sites", "detectors")))

    @_computed_once
    def assigned_persons(self) -> DataFrame:
        """The counted persons that a detector is near enough to, with its `cod_detector`."""
        return segments.join_persons_to_sites(self.persons, self.assigned_sites)

    @_computed_once
    def segments(self) -> DataFrame:
        measures = self.together("detector_traffic", "assigned_sites")
        return segments.score_segments(self.detectors, *measures)

    @_computed_once
    def danger_classes(self) -> DataFrame:
        return danger.classify_repeatably(self.segments)

    @_computed_once
    def priorities(self) -> DataFrame:
        return cameras.prioritize(self.segments)

    def together(self, *names: str) -> list[DataFrame]:
        """Several of the properties above, computed side by side."""
        return run_concurrently(
            self.spark, [partial(getattr, self, name) for name in names]
        )
