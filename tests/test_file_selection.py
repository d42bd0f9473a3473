"""Tests for reading a subset of feed files via filter pushdown, using synthetic feeds."""

import pytest
from pyspark.sql.functions import col

from roadlens.plans.feeds import Feeds
from roadlens.plans.halves import split_sensors
from roadlens.warehouse import deliveries
from tests.feeds import write_small_feeds
from tests.support import assert_same_rows


@pytest.fixture
def feeds(spark, tmp_path):
    write_small_feeds(tmp_path)
    return Feeds(spark, str(tmp_path))


def test_split_sensors_pushes_file_name_filters_to_scans(feeds):
    for batch_df in split_sensors(feeds):
        plan = batch_df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("PushedFilters: [") == 2 and "Join" not in plan
        assert "[In(archivo" in plan or "EqualTo(archivo" in plan


@pytest.mark.parametrize("pushed_names", [0, 1000])
def test_split_sensors_result_is_independent_of_pushdown_limit(
    feeds, monkeypatch, pushed_names
):
    monkeypatch.setattr(deliveries, "_PUSHED_NAMES", pushed_names)
    early_df, late_df = split_sensors(feeds)
    is_late = col("archivo").startswith("agosto")
    assert_same_rows(early_df, feeds.raw_sensors.where(~is_late))
    assert_same_rows(late_df, feeds.raw_sensors.where(is_late))
    assert [batch_df.count() for batch_df in split_sensors(feeds, until=0)] == [0, 10]
