"""Test that a backlog is partitioned by month and live batches rewrite only the affected days."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from roadlens import schemas
from roadlens.sources.store import TableStore
from roadlens.streaming import jobs
from tests.support import (
    SqlSpecRunner,
    assert_same_rows,
    get_parquet_mtimes,
    write_input,
)

MONTH_NAMES = {1: "enero", 2: "febrero"}
SENSOR_FEEDS = (schemas.SPEED_READINGS, schemas.VEHICLE_COUNTS)
BACKLOG_DAYS = [(month, day) for month in MONTH_NAMES for day in range(1, 9)]
FEBRUARY_SLICES = {20220200 + day for day in range(1, 9)}


class FeedSimulator:
    """Write synthetic sensor files to an inbox and keep the cumulative rows as batch tables."""

    def __init__(self, root: Path) -> None:
        self.inbox = root / "inbox"
        self.so_far = root / "so_far"
        self.store = root / "store"
        self._rows: list[dict] = []
        for directory in (self.inbox, self.so_far):
            directory.mkdir()
            write_input(directory, schemas.CRASH_INJURIES, [])
        write_input(self.so_far, schemas.COUNT_REISSUES, [])

    def deliver(
        self, days: list[tuple[int, int]], hours: list[int], speed: float
    ) -> None:
        base_row = {"cod_detector": 1, "id_carril": 1, "velocidad": speed, "volume": 5}
        rows = [
            base_row
            | {
                "fecha": f"2022-{m}-{d}",
                "hora": str(h),
                "archivo": f"{MONTH_NAMES[m]}_2022",
            }
            for m, d in days
            for h in hours
        ]
        self._rows += rows
        for table in SENSOR_FEEDS:
            write_input(self.inbox, table, rows, part=str(len(self._rows)))
            write_input(self.so_far, table, self._rows)

    def slices_changed_by(self, run_job) -> set[int]:
        mtimes_before = get_parquet_mtimes(self.store)
        run_job()
        changed_files = mtimes_before.items() ^ get_parquet_mtimes(self.store).items()
        partition_dirs = (
            path.split("/")[1] for path, _ in changed_files if "/slice=" in path
        )
        return {
            slice_id
            for dirname in partition_dirs
            if (slice_id := int(dirname.split("=")[1])) > 0
        }


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_minute_readings,
        jobs.stream_hourly_speed,
        jobs.stream_detector_outages,
        jobs.stream_camera_priorities,
    ],
)
def test_month_partition_is_split_once_then_only_affected_days_are_rewritten(
    spark, tmp_path, job
):
    feeds = FeedSimulator(tmp_path)
    run_job = partial(job, spark, str(feeds.inbox), str(feeds.store))

    feeds.deliver([*BACKLOG_DAYS, (2, 31)], hours=[6, 10], speed=50.0)
    assert feeds.slices_changed_by(run_job) == {20220100, 20220200}
    feeds.deliver([(2, 8), (2, 31)], hours=[8, 10], speed=40.0)
    assert feeds.slices_changed_by(run_job) == {20220200} | FEBRUARY_SLICES
    feeds.deliver([(2, 3)], hours=[6, 23], speed=30.0)
    assert feeds.slices_changed_by(run_job) == {20220203}
    assert_same_rows(run_job(), SqlSpecRunner(feeds.so_far)[job.__name__])


@pytest.mark.parametrize("cleared_before_the_stop", [0, 2])
def test_failure_during_month_split_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, cleared_before_the_stop
):
    feeds = FeedSimulator(tmp_path)
    original_clear = TableStore.clear_partition
    cleared = []
    run_job = partial(
        jobs.stream_hourly_speed, spark, str(feeds.inbox), str(feeds.store)
    )

    def clear_some_then_crash(*args):
        if cleared_before_the_stop:
            cleared.append(original_clear(*args))
        if len(cleared) == cleared_before_the_stop:
            raise OSError("made-up power cut")

    feeds.deliver(BACKLOG_DAYS, hours=[6], speed=50.0)
    run_job()
    feeds.deliver([(2, 9)], hours=[6], speed=40.0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "clear_partition", clear_some_then_crash)
        run_job()
    run_job()

    feeds.deliver(BACKLOG_DAYS, hours=[6, 7], speed=30.0)
    assert feeds.slices_changed_by(run_job) == {20220100} | FEBRUARY_SLICES
    assert_same_rows(run_job(), SqlSpecRunner(feeds.so_far)["stream_hourly_speed"])
