"""Check scores against hand-computed values, and invariants of clustered or approximate results."""

import numpy as np
import pytest

from roadlens.analytics import cameras, danger, jobs, segments
from roadlens.errors import TooFewPointsError
from tests.support import (
    SqlSpecRunner,
    as_tuples,
    assert_same_rows,
    assert_clusters_converged,
)

FEATURES = list(danger.FEATURES)


@pytest.fixture(scope="module")
def specs(sample_dir):
    return SqlSpecRunner(sample_dir)


def collect_segment_ratings(spark, *measures):
    measures_df = spark.createDataFrame(measures, ["cod_detector", *segments.MEASURES])
    ratings_df = cameras.prioritize(segments.with_indices(measures_df))
    return [row[4:] for row in as_tuples(ratings_df.drop("prioridad_radar"))]


def make_points_df(spark, *indices):
    schema = "cod_detector long, indice_riesgo double, indice_eficiencia double"
    return spark.createDataFrame(
        [(n, *map(float, point)) for n, point in enumerate(indices)], schema
    )


def test_indices_scores_and_priorities_match_hand_computed_values(spark):
    idle_segment = (4, None, None, 1)
    ratings = collect_segment_ratings(
        spark, (1, 40.0, 1000, 2), (2, 60.0, 500, 1), (3, 20.0, 250, 3), idle_segment
    )
    assert ratings == [
        pytest.approx((66.666667, 0.199800, 73.333333, "Rojo"), abs=1e-6),
        pytest.approx((50.000000, 0.199601, 63.333333, "Amarillo"), abs=1e-6),
        pytest.approx((8.333333, 1.195219, 58.333333, "Gris"), abs=1e-6),
        pytest.approx((0.000000, 100.000000, 13.333333, "Gris"), abs=1e-6),
    ]


def test_all_zero_measures_score_zero_and_tie_for_top_priority(spark):
    assert (
        collect_segment_ratings(spark, (1, 0.0, 0, 0), (2, 0.0, 0, 0))
        == [(0.0, 0.0, 0.0, "Rojo")] * 2
    )


@pytest.mark.parametrize("classify", [danger.classify, danger.classify_repeatably])
def test_classes_are_ordered_from_safe_to_critical(spark, classify):
    classified_df = classify(
        make_points_df(spark, (96, 2), (0, 90), (10, 20), (2, 94), (12, 24), (100, 4))
    )
    colours = [row[-1] for row in as_tuples(classified_df)]
    assert colours == ["Rojo", "Verde", "Amarillo", "Verde", "Amarillo", "Rojo"]


@pytest.mark.parametrize("indices", [[], [(1, 9), (1, 9), (50, 2)]])
def test_too_few_points_raise_unless_initial_centroids_are_fixed(spark, indices):
    with pytest.raises(TooFewPointsError):
        danger.classify(make_points_df(spark, *indices))
    assert danger.classify_repeatably(make_points_df(spark, *indices)).count() == len(
        indices
    )


def assert_ranked_by_danger(pdf, labels):
    centroids = pdf.groupby(labels)[FEATURES].mean()
    assert (
        centroids.indice_riesgo - centroids.indice_eficiencia
    ).is_monotonic_increasing


def test_critical_points_form_three_converged_clusters(spark, sample_dir, specs):
    result_df = jobs.critical_points(spark, sample_dir)
    expected = specs["segment_analytics"]
    assert_same_rows(result_df.select(expected.column_names), expected)
    pdf = result_df.toPandas()
    ranks = pdf.categoria_peligrosidad.map(list(danger.CLASS_COLOURS).index)
    assert set(ranks) == {0, 1, 2}
    assert_clusters_converged(pdf[FEATURES], ranks)
    assert_ranked_by_danger(pdf, ranks)


def test_sweep_returns_converged_clusters_and_cost_for_each_k(spark, sample_dir):
    by_k = jobs.danger_cluster_sweep(spark, sample_dir).toPandas().groupby("k")
    assert list(by_k.groups) == [2, 3, 4, 5, 6]
    for k, pdf in by_k:
        assert set(pdf.cluster_no) == set(range(1, k + 1))
        cost = assert_clusters_converged(pdf[FEATURES], pdf.cluster_no)
        assert list(pdf.total_cost.unique()) == [pytest.approx(cost)]
        assert_ranked_by_danger(pdf, "cluster_no")


def test_sweep_caps_k_at_distinct_point_count(spark):
    sweep_df = danger.sweep_cluster_counts(
        make_points_df(spark, (0, 1), (0, 1), (0, 2), (9, 0))
    )
    assert as_tuples(sweep_df.groupBy("k").count()) == [(2, 4), (3, 4)]


def assert_near_quantile(values, estimate, q, tolerance):
    positions = np.flatnonzero(np.sort(values) == estimate)
    assert (
        np.abs(positions - (len(values) - 1) * q).min() <= tolerance * len(values) + 1
    )


def test_enforcement_hours_have_exact_scores_and_approximate_thresholds(
    spark, sample_dir, specs
):
    result = jobs.approx_enforcement_hours(spark, sample_dir).toArrow()
    expected = specs["enforcement_scores"]
    pdf = result.to_pandas()
    assert_same_rows(result.select(expected.column_names), expected)
    for threshold_col, q in cameras.PRIORITY_QUANTILES.items():
        (estimate,) = pdf[threshold_col].unique()
        assert_near_quantile(pdf.score_radar, estimate, q, 0.005)
    conditions = [pdf.score_radar >= pdf.cut_p85, pdf.score_radar >= pdf.cut_p50]
    priorities = np.select(conditions, [cameras.HIGH, cameras.MEDIUM], cameras.LOW)
    assert list(pdf.prioridad_radar) == list(priorities)


def test_estimated_speed_quantiles_are_within_one_percent(spark, sample_dir, specs):
    readings = specs["conform_sensor_feeds"].to_pandas().fillna({"dsc_avenida": ""})
    valid_readings = readings[readings.reading_time.notna() & (readings.velocidad >= 0)]
    groups = valid_readings.groupby(["dsc_avenida", "hora"])
    estimates = jobs.approx_speed_quantiles(spark, sample_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        speeds = groups.get_group((row.avenida or "", row.hora)).velocidad
        assert row.readings == len(speeds)
        assert_near_quantile(speeds, row.speed_p50, 0.50, 0.01)
        assert_near_quantile(speeds, row.speed_p85, 0.85, 0.01)


def test_estimated_coverage_is_within_three_percent(spark, sample_dir, specs):
    estimates = as_tuples(jobs.approx_reporting_coverage(spark, sample_dir))
    for estimate, exact in zip(
        estimates, as_tuples(specs["reporting_coverage"]), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03)
