"""Check that no single task has to sort all the months in a bucket. All feeds are synthetic."""

import pytest
from pyspark.sql.functions import collect_set, spark_partition_id

from roadlens import schemas
from roadlens.analytics import jobs as analytics
from roadlens.quality import jobs as quality
from roadlens.reports import jobs as reports
from roadlens.sources.inputs import read_raw_sensors
from roadlens.sources.store import TableStore
from roadlens.warehouse import facts, staging
from roadlens.warehouse import jobs as warehouse
from tests.feeds import write_small_feeds

JOBS = [
    reports.cross_filter_model,
    quality.warehouse_integrity_check,
    reports.slice_by_category,
    analytics.temporal_profile,
    analytics.critical_points,
    analytics.segment_analytics,
    warehouse.build_warehouse,
    analytics.camera_priorities,
    warehouse.reload_reissued_counts,
    warehouse.build_fact_readings,
    warehouse.rebuild_fact_readings,
]


@pytest.fixture
def feeds(tmp_path, monkeypatch) -> str:
    """Write feeds and lower the bucket size so that each month gets its own tasks."""
    monkeypatch.setattr(staging, "_BUCKET_ROWS", 3)
    write_small_feeds(tmp_path)
    return str(tmp_path)


@pytest.mark.parametrize("job", JOBS)
def test_each_lane_minutes_task_processes_one_month(spark, feeds, monkeypatch, job):
    task_months = []
    original_lane_minutes = facts.lane_minutes

    def spy_lane_minutes(df):
        by_task = (
            original_lane_minutes(df)
            .select("periodo", spark_partition_id().alias("task"))
            .groupBy("task")
        )
        task_months.extend(
            months for _, months in by_task.agg(collect_set("periodo")).collect()
        )
        return original_lane_minutes(df)

    monkeypatch.setattr(facts, "lane_minutes", spy_lane_minutes)
    job(spark, feeds)
    assert (
        max(map(len, task_months)) == 1
        and [202203] in task_months
        and [202208] in task_months
    )


def test_staging_splits_bucket_months_across_tasks(cluster, feeds):
    store = TableStore(cluster)
    assert staging.SensorDelivery(read_raw_sensors(cluster, feeds)).write(store) == 10
    files = store.read(schemas.STG_FILAS).inputFiles()
    task_ids = {file.rpartition("/part-")[2][:5] for file in files}
    assert len(task_ids) > store.buckets(schemas.STG_FILAS) == 2


def test_fact_only_load_stages_with_small_input_splits(spark, feeds, monkeypatch):
    split_sizes = []
    original_rows = staging.SensorDelivery.rows

    def spy_rows(*args):
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return original_rows(*args)

    monkeypatch.setattr(staging.SensorDelivery, "rows", spy_rows)
    assert warehouse.build_fact_readings(spark, feeds).count() == 5
    assert split_sizes == [str(4 * 2**20)]
