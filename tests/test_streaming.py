"""Test streaming jobs with out-of-order batches, a restart per batch and a mid-batch crash."""

import os
import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadlens import schemas
from roadlens.sources.store import TableStore
from roadlens.streaming import jobs, outages, sensors
from roadlens.streaming.sources import catch_up, stream_input
from roadlens.streaming.views import Layout
from tests.support import (
    SqlSpecRunner,
    as_tuples,
    assert_same_rows,
    get_parquet_mtimes,
    write_input,
)

FEEDS = (schemas.SPEED_READINGS, schemas.VEHICLE_COUNTS, schemas.CRASH_INJURIES)


def deliver_half(
    source_dir: str, target_dir: Path, table: schemas.Table, half: int
) -> None:
    arrow_table = pq.read_table(f"{source_dir}/{table.name}.parquet")
    indices = np.random.default_rng(1).permutation(arrow_table.num_rows)[half::2]
    table_dir = target_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table.take(indices), table_dir / f"{half}.parquet")


def crash_after_first_write(monkeypatch, run_job) -> None:
    original_replace = TableStore.replace_partitions

    def replace_then_crash(*args):
        original_replace(*args)
        raise OSError("made-up power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "replace_partitions", replace_then_crash)
        run_job()


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (jobs.stream_minute_readings, FEEDS),
        (jobs.stream_hourly_speed, FEEDS),
        (jobs.stream_detector_outages, FEEDS),
        (jobs.stream_crash_counts, (schemas.CRASH_INJURIES,)),
        (jobs.stream_camera_priorities, FEEDS),
    ],
)
def test_output_is_unaffected_by_batching_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, job, streamed
):
    inbox = tmp_path / "inbox"
    run_job = partial(job, spark, str(inbox), str(tmp_path / "store"))
    for table in FEEDS:
        for half in (0,) if table in streamed else (0, 1):
            deliver_half(awkward_dir, inbox, table, half)
    run_job()
    for table in streamed:
        deliver_half(awkward_dir, inbox, table, 1)
    crash_after_first_write(monkeypatch, run_job)
    assert_same_rows(run_job(), SqlSpecRunner(awkward_dir)[job.__name__])


def test_late_row_removes_next_day_outage_without_rewriting_older_partitions(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    store = TableStore(spark, tmp_path / "store")
    feed_dir = inbox / "vehicle_counts.parquet"
    feed_dir.mkdir(parents=True)

    def process_batch(name, *event_times):
        rows = [
            {"cod_detector": 1, "fecha": f"2022-1-{day}", "hora": time}
            for day, time in event_times
        ]
        write_input(tmp_path, schemas.VEHICLE_COUNTS, rows)
        shutil.copy(tmp_path / "vehicle_counts.parquet", feed_dir / f"{name}.parquet")
        counts_df = stream_input(spark, str(inbox), schemas.VEHICLE_COUNTS)
        catch_up(outages.build_outages_writer(counts_df, store))
        return as_tuples(store.read(outages.OUTAGES).select("slice", "silent_minutes"))

    assert process_batch("nothing usable", (1, "99:99")) == []
    initial_outages = process_batch(
        "first", (1, "1:00"), (1, "9:00"), (2, "21:30"), (3, "1:30")
    )
    assert initial_outages == [
        (outages.ACROSS_SLICES, 240),
        (outages.ACROSS_SLICES, 2190),
        (20220101, 480),
    ]
    oldest_partition = tmp_path / "store" / "detector_outages" / "slice=20220101"
    mtimes_before = get_parquet_mtimes(oldest_partition)
    assert process_batch("late", (2, "23:30")) == initial_outages[1:]
    assert get_parquet_mtimes(oldest_partition) == mtimes_before


def test_csv_job_runs_multiple_batches_and_resumes_after_crash(
    spark, sample_dir, tmp_path, monkeypatch
):
    run_job = partial(jobs.stream_csv_arrivals, spark, sample_dir, str(tmp_path))
    crash_after_first_write(monkeypatch, run_job)
    assert_same_rows(run_job(), SqlSpecRunner(sample_dir)["stream_csv_arrivals"])
    assert len(list(tmp_path.glob("sensor_arrivals/batch_id=*"))) == 3


def test_late_row_rewrites_one_partition_even_if_crash_cleared_it(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    store = TableStore(spark, tmp_path / "store")
    (inbox / "speed_readings.parquet").mkdir(parents=True)

    def deliver(name, rows):
        write_input(tmp_path, schemas.SPEED_READINGS, rows)
        shutil.copy(
            tmp_path / "speed_readings.parquet", inbox / "speed_readings.parquet" / name
        )

    def run_job():
        speeds_df = stream_input(spark, str(inbox), schemas.SPEED_READINGS)
        catch_up(
            sensors.build_hourly_speed_writer(
                speeds_df, store, Layout("month", buckets=8)
            )
        )

    def clear_then_crash(store, table, df):
        store.clear_partition(table, tuple(df.select(*table.partition_by).first()))
        raise OSError("made-up power cut")

    base_row = {"id_carril": 1, "fecha": "2022-1-1", "hora": "8", "velocidad": 50.0}
    deliver("first.parquet", [base_row | {"cod_detector": code} for code in range(100)])
    run_job()
    mtimes_before = get_parquet_mtimes(tmp_path / "store" / "hourly_speed")
    deliver("late.parquet", [base_row | {"cod_detector": 7, "velocidad": 20.0}])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "replace_partitions", clear_then_crash)
        run_job()
    run_job()

    mtimes_after = get_parquet_mtimes(tmp_path / "store" / "hourly_speed")
    assert (
        len(mtimes_before) == len(mtimes_after) == 8
        and len(mtimes_before.items() & mtimes_after.items()) == 7
    )
    speeds_df = sensors.HOURLY_SPEED.read(store).select("cod_detector", "max_speed")
    assert as_tuples(speeds_df) == [
        (code, 20 if code == 7 else 50) for code in range(100)
    ]
    assert store.read(sensors.HOURLY_SPEED.state).count() == 100
