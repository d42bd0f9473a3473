"""Tests for pairing unbucketed staging rows by detector, using synthetic feeds."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from roadlens import schemas
from roadlens.plans.build import build, write_periods
from roadlens.sources.store import TableStore
from roadlens.warehouse import staging
from tests.test_staging import make_march_rows


def test_each_detector_month_is_written_to_one_fact_file(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = TableStore(session)
    raw_df = make_march_rows(session, schemas.SPEED_FEED, 3000).union(
        make_march_rows(session, schemas.COUNTS_FEED, 3000, "2 * id")
    )
    store.write(schemas.STG_FILAS, staging.staged_rows(raw_df))
    store.create_if_missing(schemas.DIM_FECHA)
    detector_columns = dict.fromkeys(schemas.DIM_DETECTOR.columns, col("id"))
    store.write(schemas.DIM_DETECTOR, session.range(50).withColumns(detector_columns))

    for load_fn, targets in (build, [schemas.FACT_MEDICION]), (write_periods, [202203]):
        load_fn(store, targets)
        rows = (
            store.read(schemas.FACT_MEDICION)
            .select("*", "_metadata.file_name")
            .collect()
        )
        assert sorted((r.velocidad, r.volume) for r in rows) == [
            (n, 2 * n) for n in range(3000)
        ]
        assert len({(row.detector_id, row.file_name) for row in rows}) == 50


@pytest.mark.parametrize("code", ["7L", "bigint(NULL)"])
@pytest.mark.parametrize("days", [1, 300])
def test_skewed_detector_is_spread_across_partitions(cluster, monkeypatch, code, days):
    monkeypatch.setattr(staging, "_BUCKET_ROWS", 1000)
    df = cluster.range(6000, numPartitions=4).selectExpr(
        "202203L AS periodo",
        f"{code} AS cod_detector",
        f"date_add(DATE '2022-03-01', int(id % {days})) AS fecha",
    )
    partition_ids_df = staging.repartition_by_detector(df, 6000).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3000
