"""Test that bucketed staging and per-period aggregates limit a reload to the affected month."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from roadlens import schemas
from roadlens.plans.build import build_from_tables
from roadlens.plans.updates import apply_delivery
from roadlens.schemas import STG_FILAS, Table
from roadlens.sources.inputs import read_input
from roadlens.sources.store import TableStore
from roadlens.warehouse import staging
from roadlens.warehouse.facts import reading_fact
from roadlens.warehouse.readings import lane_minutes
from roadlens.warehouse.staging import SensorDelivery, filter_current_paired_rows
from tests.feeds import write_small_feeds
from tests.support import as_tuples, assert_same_rows


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Return a store with a target bucket size of 1,000 rows per month."""
    monkeypatch.setattr(staging, "_BUCKET_ROWS", 1000)
    return TableStore(spark, tmp_path / "it's a store")


def make_march_rows(spark, feed, num_rows, value_expr="id", **overrides):
    """Build raw rows for 50 detectors, one per lane-minute unless `overrides` change the key."""
    column_exprs = dict.fromkeys(schemas.RAW_SENSORS.columns, "NULL") | {
        "feed": f"'{feed}'",
        "archivo": "'marzo_2022.csv'",
        "cod_detector": "id % 50",
        "id_carril": "1",
        "fecha": "concat('2022-3-', 1 + id DIV 1200)",
        "hora": "id DIV 50 % 24",
        "velocidad" if feed == schemas.SPEED_FEED else "volume": value_expr,
    }
    dtypes = schemas.RAW_SENSORS.columns
    cast_exprs = (
        f"CAST({expr} AS {dtypes[name]}) AS {name}"
        for name, expr in (column_exprs | overrides).items()
    )
    return spark.range(num_rows).selectExpr(*cast_exprs)


def test_reissued_month_reloads_without_shuffle(spark, store):
    initial_df = make_march_rows(spark, schemas.SPEED_FEED, 2000).union(
        make_march_rows(spark, schemas.COUNTS_FEED, 2000)
    )
    SensorDelivery(initial_df).write(store)
    SensorDelivery(
        make_march_rows(spark, schemas.REISSUES_FEED, 1500, "2 * id"), 2
    ).add_to(store)
    dimensions = schemas.DIM_FECHA, schemas.DIM_DETECTOR
    for table in dimensions:
        column_exprs = dict.fromkeys(table.columns, col("id")) | {
            "fecha": lit("2022-03-01")
        }
        store.write(table, spark.range(1).withColumns(column_exprs))

    with store.reading(STG_FILAS, [202203]) as staged_df:
        fact_df = reading_fact(staged_df, *map(store.read, dimensions))
        actual = sorted((row.velocidad, row.volume) for row in fact_df.collect())
        plan = fact_df._jdf.queryExecution().executedPlan().toString()
    assert actual == [(n, 2 * n if n < 1500 else None) for n in range(2000)]
    assert "SelectedBucketsCount: 4 out of 4" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert len(store.read(STG_FILAS).inputFiles()) == 3 * 4
    assert spark.sql("SHOW TABLES LIKE 'roadlens_*'").isEmpty()


@pytest.mark.parametrize("code", ["7", "NULL"])
def test_hot_key_does_not_skew_buckets(spark, store, code):
    hot_key_df = make_march_rows(
        spark, schemas.SPEED_FEED, 3000, "-id", cod_detector=code, fecha="'?'", hora="8"
    )
    assert (
        SensorDelivery(
            make_march_rows(spark, schemas.SPEED_FEED, 6000).union(hot_key_df)
        ).write(store)
        == 6001
    )
    staged_df = store.read(STG_FILAS)
    assert as_tuples(staged_df.where("fecha IS NULL").select("velocidad")) == [(-2999,)]
    assert (
        max(n for _, n in staged_df.groupBy("_metadata.file_name").count().collect())
        < 1000
    )


def test_staging_is_rebucketed_when_data_grows(spark, store):
    speeds_df = make_march_rows(spark, schemas.SPEED_FEED, 100)
    counts_df = make_march_rows(spark, schemas.COUNTS_FEED, 6000)
    SensorDelivery(speeds_df).write(store)
    assert store.buckets(STG_FILAS) == 1
    SensorDelivery(counts_df, 2).add_to(store)
    assert store.buckets(STG_FILAS) == 6
    with store.reading(STG_FILAS) as staged_df:
        expected_df = lane_minutes(staging.staged_rows(speeds_df.union(counts_df)))
        assert_same_rows(
            lane_minutes(filter_current_paired_rows(staged_df)), expected_df
        )


def test_bucketing_is_skipped_for_many_small_input_files(spark, store):
    raw_df = make_march_rows(spark, schemas.SPEED_FEED, 3000)
    SensorDelivery(
        raw_df.withColumn(schemas.ORIGIN_COLUMN, F.expr("bigint(velocidad) % 70"))
    ).write(store)
    with store.reading(STG_FILAS, [202203]) as staged_df:
        assert store.buckets(STG_FILAS) is None and staged_df.count() == 3000


def test_delivery_reads_only_affected_fact_partitions(spark, tmp_path):
    write_small_feeds(tmp_path)
    warehouse = build_from_tables(spark, str(tmp_path), str(tmp_path / "store"))
    for path in tmp_path.glob("store/fact_medicion/periodo=202208/*.parquet"):
        path.write_bytes(b"made-up damage")
    apply_delivery(
        warehouse, reissues=read_input(spark, str(tmp_path), schemas.COUNT_REISSUES)
    )

    columns = "cod_detector", "velocidad_media", "volumen_total"
    metrics = as_tuples(warehouse.read(schemas.TRAMOS_ANALITICA).select(*columns))
    assert metrics == [(5, 0, 0), (10, 10, 1), (20, 20, 2), (30, 30, 5300), (40, 40, 0)]
    monthly_df = (
        warehouse.read(schemas.PERFIL_TEMPORAL).groupBy("mes").sum("volumen_total")
    )
    assert as_tuples(monthly_df) == [(1, 0), (3, 302), (5, 5000), (8, 1)]


def test_derived_partitions_sync_with_source_and_recover_from_failure(spark, tmp_path):
    columns = {"n": "bigint", "part": "bigint"}
    source, target = (
        Table(name, columns, partition_by=("part",)) for name in ("source", "sums")
    )
    store = TableStore(spark, tmp_path)

    def refresh(agg_expr=F.sum("n")):
        return store.derive_partitions(
            target, source, lambda df: df.groupBy("part").agg(agg_expr.alias("n"))
        )

    store.create_if_missing(source)
    assert refresh() == [] and store.read(target).isEmpty()
    store.write(source, spark.range(8).selectExpr("id AS n", "id % 4 AS part"))
    assert (refresh(), refresh()) == ([0, 1, 2, 3], [])

    store.replace_partitions(source, spark.sql("SELECT 50 AS n, 1 AS part"))
    store.clear_partition(source, 2)
    shutil.rmtree(tmp_path / "source" / "part=3")
    with pytest.raises(Exception, match="power cut"):
        refresh(F.max(raise_error("made-up power cut").cast("long")))
    assert not store.has(target)
    assert (refresh(), refresh()) == ([1], [])
    assert as_tuples(store.read(target)) == [(4, 0), (50, 1)]
