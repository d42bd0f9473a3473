"""Tests for the physical plans of the highest-volume queries."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, repeat, struct

from roadlens import schemas
from roadlens.operators.lookup import fits_broadcast
from roadlens.plans.feeds import Feeds
from roadlens.reports.model import cross_filter
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from roadlens.warehouse import conform, deliveries


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_scan_each_feed_once_and_shuffle_once(spark, tiny_dir):
    plan_text = plan(Feeds(spark, tiny_dir).readings)
    assert len(re.findall(r"FileScan parquet \[cod_detector", plan_text)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\(.*cod_detector", plan_text)) == 1
    assert "partial_min(velocidad" in plan_text
    assert "dsc_avenida" not in plan_text


def test_no_extra_shuffle_when_file_list_is_too_large_to_broadcast(cluster, tiny_dir):
    plan_text = plan(Feeds(cluster, tiny_dir).readings)
    assert plan_text.count("Exchange") == 1 and "Join" not in plan_text


def test_cleaning_uses_no_shuffles_or_python_udfs(spark, tiny_dir):
    feeds = Feeds(spark, tiny_dir)
    assert not re.search(
        "Exchange|Python", plan(conform.conform_sensors(feeds.raw_sensors))
    )
    assert not re.search(
        "Exchange|Python", plan(conform.conform_injuries(feeds.raw_injuries))
    )


def test_filter_on_parsed_columns_does_not_repeat_parsing(spark, tiny_dir):
    readings_df = Feeds(spark, tiny_dir).readings
    assert (
        plan(readings_df.dropna()).count("RLIKE")
        == plan(readings_df).count("RLIKE")
        > 0
    )


def test_delivery_summary_reads_only_two_columns(spark, tiny_dir):
    feeds = Feeds(spark, tiny_dir)
    plan_text = plan(deliveries.daily_deliveries(feeds.raw_sensors, feeds.raw_injuries))
    read_schemas = [
        sorted(fields.split(","))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]
    assert read_schemas == [["archivo:string", "fecha:string"]] * 3


def test_counting_cross_filtered_fact_reads_only_join_key(cluster):
    store = TableStore(cluster)
    tables = (schemas.DIM_DETECTOR, schemas.FACT_MEDICION)
    for table in tables:
        store.write(
            table,
            cluster.range(2000).selectExpr(*(f"id AS {n}" for n in table.columns)),
        )
    filtered = cross_filter(
        store.read_all(tables), {schemas.DIM_DETECTOR: col("codigo") > 3}
    )
    plan_text = plan(filtered[schemas.FACT_MEDICION].groupBy().count())
    assert (
        "_salt" in plan_text and "ReadSchema: struct<detector_id:bigint>" in plan_text
    )
    assert "velocidad" not in plan_text


def test_selective_filter_scans_small_fraction_of_readings(spark):
    store, num_rows = TableStore(spark), 400_000
    detectors_df = spark.range(200).selectExpr(
        *(f"id AS {n}" for n in schemas.DIM_DETECTOR.columns)
    )
    interleaved_keys = {"detector_id": col("id") % 200, "periodo": col("id") % 3}
    default_columns = dict.fromkeys(schemas.FACT_MEDICION.columns, lit(1))
    readings_df = spark.range(num_rows, numPartitions=1).withColumns(
        default_columns | interleaved_keys
    )
    store.write(schemas.DIM_DETECTOR, detectors_df)
    store.write(schemas.FACT_MEDICION, readings_df)

    model = store.read_all((schemas.DIM_DETECTOR, schemas.FACT_MEDICION))
    filtered = cross_filter(model, {schemas.DIM_DETECTOR: col("codigo").isin(17, 150)})
    assert len(filtered[schemas.FACT_MEDICION].collect()) == num_rows // 100
    scan = (
        filtered[schemas.FACT_MEDICION]
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert scan.metrics().apply("numOutputRows").value() < num_rows // 15


def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark):
    def make_table(text_bytes):
        nested_col = array(struct(repeat(lit("x"), text_bytes).alias("text")))
        return pin(spark.range(20_000).withColumn("notes", nested_col))

    assert fits_broadcast(make_table(10)) and not fits_broadcast(make_table(10_000))
