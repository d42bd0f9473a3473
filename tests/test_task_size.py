"""Test that larger sensor inputs increase the task count rather than the task size."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from roadlens import schemas
from roadlens.models.jobs import missing_volume_imputation
from roadlens.plans.build import build_from_tables, write_periods
from roadlens.sources.task_size import TASK_ROWS, small_tasks
from roadlens.streaming import jobs, safety, sensors
from roadlens.warehouse import facts, readings, staging
from tests.feeds import make_crash_row, reading
from tests.support import write_input

NUM_ROWS = 1_200_000


@pytest.fixture(scope="module")
def backlog(tmp_path_factory) -> str:
    """Write synthetic feeds that repeat one reading with random speeds (10 MB on disk)."""
    input_dir = tmp_path_factory.mktemp("backlog")
    path = write_input(input_dir, schemas.SPEED_READINGS, [reading(30, "marzo")])
    duplicates = (
        pq.read_table(path).take(np.zeros(NUM_ROWS, int)).drop_columns("velocidad")
    )
    speeds = pa.array(np.random.default_rng(0).uniform(1, 90, NUM_ROWS))
    pq.write_table(
        duplicates.append_column("velocidad", speeds),
        path,
        row_group_size=NUM_ROWS // 24,
    )
    write_input(input_dir, schemas.VEHICLE_COUNTS, [reading(30, "marzo", volume=3)])
    write_input(
        input_dir,
        schemas.CRASH_INJURIES,
        [make_crash_row("2022-3-5", "Sur", 575_000.0)],
    )
    return str(input_dir)


@pytest.fixture
def busy(spark):
    """Return a session that does not split input files just to use idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def largest_tasks(monkeypatch):
    """Return a spy factory that records the largest input partition's row count on each call."""

    def install_spy(target, name):
        max_sizes = []
        original_func = getattr(target, name)

        def spy(df):
            partition_sizes_df = (
                df.select(spark_partition_id().alias("task")).groupBy("task").count()
            )
            max_sizes.append(partition_sizes_df.agg(F.max("count")).first()[0])
            return original_func(df)

        monkeypatch.setattr(target, name, spy)
        return max_sizes

    return install_spy


def test_small_tasks_keeps_lower_size_limits_and_restores_conf(busy):
    busy.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    original_conf = busy.conf.getAll
    with pytest.raises(KeyError), small_tasks(busy):
        with small_tasks(busy, 500 * TASK_ROWS):
            num_partitions = busy.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        assert num_partitions == "500"
        assert busy.conf.get("spark.sql.files.maxPartitionBytes") == "2048"
        raise KeyError
    assert busy.conf.getAll == original_conf


def test_minute_readings_backlog_is_merged_in_small_tasks(busy, backlog, largest_tasks):
    task_sizes = largest_tasks(sensors.MINUTE_READINGS, "_merge")
    assert jobs.stream_minute_readings(busy, backlog).count() == 1
    assert max(task_sizes) <= NUM_ROWS / 2


def test_reading_fact_is_built_in_small_tasks(
    busy, backlog, largest_tasks, monkeypatch
):
    monkeypatch.setattr(staging.SensorDelivery, "_splinters", lambda *_: True)
    task_sizes = largest_tasks(facts, "lane_minutes")
    store = build_from_tables(busy, backlog, targets=[schemas.FACT_MEDICION])
    write_periods(store, [202203])
    assert store.read(schemas.FACT_MEDICION).count() == 1
    assert len(task_sizes) == 2 and max(task_sizes) <= NUM_ROWS / 2


def test_hourly_speed_backlog_is_merged_in_small_tasks(busy, backlog, largest_tasks):
    task_sizes = largest_tasks(sensors.HOURLY_SPEED, "_merge")
    assert jobs.stream_hourly_speed(busy, backlog).count() == 1
    assert max(task_sizes) <= NUM_ROWS / 2


def test_imputation_pairs_readings_in_small_tasks(busy, backlog, largest_tasks):
    task_sizes = largest_tasks(readings, "lane_minutes")
    missing_volume_imputation(busy, backlog)
    assert max(task_sizes) <= NUM_ROWS / 2


def test_camera_priorities_stream_merges_traffic_in_small_tasks(
    busy, backlog, largest_tasks
):
    task_sizes = largest_tasks(safety._DETECTOR_TRAFFIC, "_merge")
    assert jobs.stream_camera_priorities(busy, backlog).count() == 1
    assert max(task_sizes) <= NUM_ROWS / 2
