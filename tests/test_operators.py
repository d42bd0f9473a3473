"""Compare the relational operators with plain Python results on skewed, multi-partition input."""

from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    spark_partition_id,
    xxhash64,
)

from roadlens.operators.components import with_connected_components
from roadlens.operators.intervals import find_overlapping_pairs
from roadlens.operators.kmeans import fit_kmeans, refine_kmeans
from roadlens.operators.lookup import lookup_join
from roadlens.operators.ranking import (
    exact_quantiles,
    with_row_numbers,
    with_running_total,
)
from roadlens.operators.scaling import scale_by_max, with_equal_width_bins
from tests.support import as_tuples, assert_same_rows


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a skewed DataFrame where 40% of rows have key 7 and another 40% have a null key."""
    key_expr = "CASE WHEN id % 5 < 2 THEN 7 WHEN id % 5 = 2 THEN id END AS key"
    return cluster.range(20_000).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def labels(cluster):
    return cluster.range(10_000).selectExpr(
        "CAST(id DIV 2 AS INT) AS key", "-id AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, labels, how):
    assert_same_rows(
        lookup_join(skewed, labels, ["key"], how), skewed.join(labels, "key", how)
    )


def test_salted_lookup_spreads_hot_and_null_keys(skewed, labels):
    joined_df = lookup_join(skewed, labels, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    hot_keys_df = (
        joined_df.where("key IS NULL OR key = 7")
        .groupBy("key")
        .agg(count_distinct("task"))
    )
    assert all(num_partitions >= 3 for _, num_partitions in hot_keys_df.collect())


def test_salted_lookup_spreads_identical_rows(cluster, labels):
    df = cluster.range(100_000, numPartitions=16).selectExpr(
        "IF(id % 10 = 0, id, 7) AS key"
    )
    joined_df = lookup_join(df, labels, ["key"], "left_semi")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_500 and max(partition_sizes) < 45_000


def test_lookup_broadcasts_small_aggregate_of_large_input(spark):
    df = spark.range(5_000_000).selectExpr("id % 3 AS key")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("size", [0, 1, 3, 5000])
def test_row_numbers_are_consecutive_and_ordered(cluster, size):
    df = cluster.range(size).select(xxhash64("id").alias("value"))
    numbered_rows = sorted(
        with_row_numbers(df, [desc("value")], start=10).collect(), reverse=True
    )
    assert [row.id for row in numbered_rows] == list(range(10, 10 + size))


def test_running_totals_accumulate_across_partitions(cluster):
    result_df = with_running_total(cluster.range(1000), "id", "id")
    assert as_tuples(result_df) == [
        (n, sum(range(n)), sum(range(1000))) for n in range(1000)
    ]


def test_quantiles_use_nearest_index_rounding_half_up(cluster):
    rows = [(n, float(v)) for n in (1, 4, 6, 11, 20) for v in range(1, n + 1)] + [
        (4, None)
    ]
    df = cluster.createDataFrame(rows, "size int, value double")
    result_df = exact_quantiles(df, "value", {"p50": 0.5, "p85": 0.85}, ["size"]).drop(
        "size"
    )
    assert as_tuples(result_df) == [
        (1, 1, 1),
        (4, 3, 4),
        (6, 4, 5),
        (11, 6, 10),
        (20, 11, 17),
    ]


def test_quantiles_handle_groups_spanning_partitions(cluster):
    rng = Random(1)
    groups = {None: [rng.random() for _ in range(3001)], 1: [0.5] * 900 + [0.1] * 101}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = cluster.createDataFrame(rows, "key int, value double")
    result_df = exact_quantiles(df, "value", {"p10": 0.1}, ["key"])
    expected = [
        (key, len(group), sorted(group)[len(group) // 10])
        for key, group in groups.items()
    ]
    assert as_tuples(result_df) == expected


def test_scale_by_max_treats_zero_maximum_as_one(spark):
    df = spark.createDataFrame([(1, 0), (1, -3), (2, 1), (2, 4)], "key int, value int")
    scaled_df = scale_by_max(df, {"share": col("value")}, ["key"])
    assert [row[2] for row in as_tuples(scaled_df)] == [-3, 0, 0.25, 1]


@pytest.mark.parametrize(
    "starts", [{0: 0, 9: 0, 10: 10, 119: 110, 120: 110, None: None}, {5: 5}]
)
def test_maximum_falls_in_last_bin(spark, starts):
    df = spark.createDataFrame([(value,) for value in starts], "value bigint")
    assert (
        dict(with_equal_width_bins(df, "value", 12).drop("bin_no").collect()) == starts
    )


@pytest.mark.parametrize("block_edges", [1, 1_000_000])
def test_connected_components_on_long_chain_and_star_graphs(
    cluster, monkeypatch, block_edges
):
    monkeypatch.setattr("roadlens.operators.components._BLOCK_EDGES", block_edges)
    nodes = [2**40 * n for n in range(-300, 300)]
    Random(2).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:590]
    isolated = nodes[590:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((node, star[0]) for node in star),
    ] * 2
    result_df = with_connected_components(
        cluster.createDataFrame([(node,) for node in nodes], "node bigint"),
        "node",
        cluster.createDataFrame(edges, "a bigint, b bigint"),
        "component",
    )
    components = [chain, star, *([node] for node in isolated)]
    assert dict(result_df.collect()) == {
        node: min(component) for component in components for node in component
    }


def test_interval_join_finds_each_overlap_once(cluster):
    rng = Random(3)
    intervals = [(0, 0, date.min, date.max)]
    for interval_id in range(1, 200):
        start = date(2000, 1, 1) + timedelta(rng.randrange(0, 9000, 30))
        duration = timedelta(rng.choice([0, 30, 360, 390, 4500, 60_000]))
        intervals.append((interval_id % 2, interval_id, start, start + duration))
    df = cluster.createDataFrame(
        intervals, "family int, name int, first date, last date"
    )
    pairs_df = find_overlapping_pairs(df, "first", "last", ["family"])
    result_df = pairs_df.select("earlier.name", "later.name")
    expected = [
        [a[1], b[1]]
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    assert sorted(map(sorted, result_df.collect())) == expected


def test_kmeans_assigns_every_point_to_nearest_centroid(cluster):
    points = np.random.default_rng(4).exponential(size=(300, 2))
    df = cluster.createDataFrame(points.tolist(), "a double, b double")
    model = fit_kmeans(df, ["a", "b"], 4)
    assignments = np.array([row[0] for row in df.select(model.member).collect()])
    centroids = np.array([points[assignments == n].mean(axis=0) for n in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).all()
    assert model.cost == pytest.approx(squared_distances.min(axis=1).sum())


@pytest.mark.parametrize(
    ("others", "k", "sizes"),
    [
        ([], 3, [999]),
        ([0.1 + 1e-9, 50.0], 3, [1, 1, 999]),
        ([0.1 + 1e-9, 50.0], 5, [1, 1, 999]),
        ([20.0, 50.0, 50.001], 3, [1, 2, 999]),
    ],
)
def test_kmeans_has_no_empty_clusters_with_duplicate_points(spark, others, k, sizes):
    df = spark.createDataFrame([(value,) for value in [0.1] * 999 + others], "a double")
    assert sorted(fit_kmeans(df, ["a"], k).sizes) == sizes


def test_refine_kmeans_assigns_ties_to_first_centroid_and_keeps_empty_cluster(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,)], "a double")
    model = refine_kmeans(df, ["a"], [(1.0,), (3.0,), (99.0,)])
    assert (model.centres, model.sizes) == ([(1.0,), (4.0,), (99.0,)], [2, 1, 0])
