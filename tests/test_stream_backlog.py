"""Test that a synthetic backlog is merged in task-sized range partitions with one shuffle."""

import pytest

from roadlens.sources.store import TableStore
from roadlens.streaming import jobs, views
from tests.support import SqlSpecRunner, assert_same_rows
from tests.test_stream_layout import BACKLOG_DAYS, FeedSimulator

STATE_TABLES = {
    jobs.stream_hourly_speed: "hourly_speed_state",
    jobs.stream_minute_readings: "minute_readings_state",
    jobs.stream_camera_priorities: "detector_traffic_state",
}


@pytest.fixture
def shuffles(monkeypatch):
    """Record the number of shuffles in each table's latest write, with 24 rows per task."""
    shuffle_counts = {}
    original_replace = TableStore.replace_partitions

    def spy_replace(store, table, df):
        shuffle_counts[table.name] = (
            df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        original_replace(store, table, df)

    monkeypatch.setattr(views, "TASK_ROWS", 24, raising=False)
    monkeypatch.setattr(TableStore, "replace_partitions", spy_replace)
    return shuffle_counts


@pytest.mark.parametrize("job", STATE_TABLES)
def test_backlog_with_resent_rows_is_merged_in_one_shuffle(
    spark, tmp_path, shuffles, job
):
    feeds = FeedSimulator(tmp_path)
    for speed in (50.0, 40.0):
        feeds.deliver(BACKLOG_DAYS, hours=[6], speed=speed)
        result_df = job(spark, str(feeds.inbox), str(feeds.store))
    assert shuffles[STATE_TABLES[job]] == 1
    assert_same_rows(result_df, SqlSpecRunner(feeds.so_far)[job.__name__])


def test_hot_key_is_preaggregated_before_range_partitioning(spark, tmp_path, shuffles):
    feeds = FeedSimulator(tmp_path)
    feeds.deliver(BACKLOG_DAYS + [(1, 1)] * 50, hours=[6], speed=50.0)
    result_df = jobs.stream_hourly_speed(spark, str(feeds.inbox), str(feeds.store))
    assert shuffles["hourly_speed_state"] == 2
    assert_same_rows(result_df, SqlSpecRunner(feeds.so_far)["stream_hourly_speed"])
