"""Tests for model output rows, accuracy on held-out data and absence of data leakage."""

from datetime import date

import pytest
from pyspark.sql.functions import bool_and, col, dayofmonth, when

from roadlens.models import estimates, jobs, severity
from roadlens.plans.feeds import Feeds
from roadlens.sources.scratch import pin
from roadlens.warehouse.readings import get_timestamped_readings
from roadlens.warehouse.jobs import conform_injuries
from tests.support import SqlSpecRunner, assert_same_rows, assert_clusters_converged


@pytest.fixture(scope="module")
def specs(sample_dir):
    return SqlSpecRunner(sample_dir)


@pytest.fixture(scope="module")
def awkward_readings(spark, awkward_dir):
    return pin(Feeds(spark, awkward_dir).readings)


def mean_absolute_error(pdf, label_col, prediction_col):
    return (pdf[label_col] - pdf[prediction_col]).abs().mean()


def test_daily_profiles_converge_to_three_clusters(spark, sample_dir, specs):
    hourly_means = (
        specs["working_day_means"]
        .to_pandas()
        .pivot(index="cod_detector", columns="hora")
    )
    profiles = hourly_means.div(hourly_means.sum(axis=1), axis=0).dropna()
    clusters_pdf = jobs.traffic_pattern_clusters(spark, sample_dir).toPandas()
    clusters_pdf = clusters_pdf.set_index("cod_detector").sort_index()
    assert list(clusters_pdf.index) == list(profiles.index)
    assert list(clusters_pdf.peak_hour) == list(profiles.to_numpy().argmax(axis=1))
    assert list(clusters_pdf.peak_share) == pytest.approx(list(profiles.max(axis=1)))
    assert list(clusters_pdf.cluster_no.unique()) == [1, 2, 3]
    assert_clusters_converged(profiles, clusters_pdf.cluster_no)


def test_severity_model_auc_and_calibration_on_last_quarter(spark, sample_dir, specs):
    result = jobs.injury_severity_model(spark, sample_dir).toArrow()
    assert_same_rows(result.drop("probability"), specs["persons_to_score"])
    pdf = result.to_pandas()
    severe_scores, non_severe_scores = (
        pdf.probability[mask].to_numpy() for mask in (pdf.severe, ~pdf.severe)
    )
    assert (severe_scores[:, None] > non_severe_scores).mean() >= 0.72
    assert pdf.probability.mean() == pytest.approx(pdf.severe.mean(), abs=0.04)


def test_severity_scoring_works_after_table_write_in_same_session(spark, tiny_dir):
    conform_injuries(spark, tiny_dir)
    assert 0 < jobs.injury_severity_model(spark, tiny_dir).first().probability < 1


def test_volume_imputation_outperforms_detector_mean_baseline(spark, sample_dir, specs):
    result = jobs.missing_volume_imputation(spark, sample_dir).toArrow()
    baseline = specs["readings_to_impute"]
    assert_same_rows(result.drop("estimated_volume"), baseline.drop("naive"))
    model_pdf, baseline_pdf = (
        table.to_pandas().query("held_out") for table in (result, baseline)
    )
    assert mean_absolute_error(
        model_pdf, "volume", "estimated_volume"
    ) <= 0.4 * mean_absolute_error(baseline_pdf, "volume", "naive")


def test_speed_forecast_outperforms_detector_mean_baseline(spark, sample_dir, specs):
    result = jobs.hourly_speed_forecast(spark, sample_dir).toArrow()
    baseline = specs["hours_to_forecast"]
    assert_same_rows(result.drop("forecast_speed"), baseline.drop("naive"))
    model_mae = mean_absolute_error(
        result.to_pandas(), "velocidad_media", "forecast_speed"
    )
    assert model_mae <= 0.7 * mean_absolute_error(
        baseline.to_pandas(), "velocidad_media", "naive"
    )


def test_held_out_volumes_do_not_leak_into_estimates(awkward_readings):
    readings_df = get_timestamped_readings(awkward_readings)
    is_held_out = (dayofmonth("fecha") % 5 == 0) & (col("volume") >= 0)
    perturbed_df = readings_df.withColumn(
        "volume", when(is_held_out, 1).otherwise(col("volume"))
    )
    expected_df = estimates.impute_volumes(readings_df).drop("volume")
    actual_df = estimates.impute_volumes(perturbed_df).drop("volume")
    assert expected_df.agg(bool_and(col("estimated_volume").between(0, 1e6))).first()[0]
    assert_same_rows(expected_df, actual_df)


def test_future_speeds_do_not_leak_into_forecast(awkward_readings):
    factor = when(col("fecha") >= estimates.FORECAST_START_DATE, 3).otherwise(1)
    perturbed_df = awkward_readings.withColumn("velocidad", col("velocidad") * factor)
    expected_df = estimates.forecast_speeds(awkward_readings).drop("velocidad_media")
    actual_df = estimates.forecast_speeds(perturbed_df).drop("velocidad_media")
    assert expected_df.agg(bool_and(col("forecast_speed").between(0, 200))).first()[0]
    assert_same_rows(expected_df, actual_df)


@pytest.mark.parametrize("start", [date(1000, 1, 1), date(2022, 2, 1)])
def test_severity_scores_edge_cases_with_little_training_data(
    spark, awkward_dir, start
):
    scored = severity.score_severity(
        Feeds(spark, awkward_dir).injuries, start
    ).toArrow()
    assert scored.num_rows and all(
        0 <= prob <= 1 for prob in scored["probability"].to_pylist()
    )
