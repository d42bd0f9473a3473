"""Tests for publishing from a live warehouse, which must be treated as read-only."""

import shutil

import pytest

from roadlens import schemas
from roadlens.errors import MissingColumnError, MissingInputError, RoadlensError
from roadlens.plans.build import build_from_tables
from roadlens.reports.dashboard import CHARTS
from roadlens.reports.jobs import publish_from_stored_warehouse
from roadlens.reports.publish import publish
from roadlens.sources.store import TableStore
from roadlens.warehouse.jobs import apply_later_deliveries
from tests.feeds import write_current_feeds, write_small_feeds
from tests.support import SqlSpecRunner, assert_same_rows

READER_JOBS = """nearest_detector unmonitored_crash_sites street_injury_ranking slice_by_category
    cross_filter_model report_model_refresh warehouse_integrity_check stage_csv_handover""".split()


def test_published_charts_reflect_current_rows(spark, sample_dir, tmp_path):
    write_current_feeds(sample_dir, tmp_path)
    specs = SqlSpecRunner(tmp_path)
    published_df = publish_from_stored_warehouse(spark, sample_dir)
    for name in (f"report_{chart}" for chart in CHARTS):
        chart_table = published_df.where(published_df.chart == name).toArrow()
        assert_same_rows(chart_table.select(specs[name].column_names), specs[name])
        unused_columns = chart_table.drop_columns(["chart", *specs[name].column_names])
        assert all(
            column.null_count == len(chart_table) for column in unused_columns.columns
        )


def test_publish_reports_missing_table_or_column_before_writing(spark, tmp_path):
    write_small_feeds(tmp_path)
    warehouse = build_from_tables(
        spark, str(tmp_path), str(tmp_path / "in"), schemas.WAREHOUSE_TABLES
    )

    def run_publish(target="out"):
        publish(
            TableStore(spark, tmp_path / "in"), TableStore(spark, tmp_path / target)
        )

    with pytest.raises(RoadlensError, match="other than the warehouse"):
        run_publish("in")
    partition_df = warehouse.read(schemas.FACT_MEDICION).drop("periodo")
    renamed_df = partition_df.withColumnRenamed("volume", "volumen")
    renamed_df.write.parquet(str(tmp_path / "in" / "fact_medicion" / "periodo=202204"))
    with pytest.raises(
        MissingColumnError, match="fact_medicion has no column volume: .*202204"
    ):
        run_publish()
    shutil.rmtree(tmp_path / "in" / "dim_fecha")
    with pytest.raises(MissingInputError, match="dim_fecha"):
        run_publish()
    assert not (tmp_path / "out").exists()
