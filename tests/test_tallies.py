"""Test that per-detector aggregation shuffles few rows regardless of input partition count."""

from roadlens import schemas
from roadlens.warehouse import conform


def test_small_partitions_are_coalesced_before_detector_aggregation(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_tally = conform.clean_tally
    # Synthetic rows for ten detectors.
    exprs = (
        f"CAST(id % 10 AS {dtype}) AS {name}"
        for name, dtype in schemas.RAW_SENSORS.columns.items()
    )
    raw_df = spark.range(1000 * num_cores, numPartitions=20 * num_cores).selectExpr(
        *exprs
    )

    def spy_tally(df, *columns):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_tally(df, *columns)

    monkeypatch.setattr(conform, "clean_tally", spy_tally)
    assert conform.detector_variants(raw_df).count() == 10
    assert partition_counts == [2 * num_cores]
