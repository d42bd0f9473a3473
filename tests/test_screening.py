"""Check empirical Bayes screening against Poisson regression in NumPy and hand-computed values."""

import numpy as np
import pytest

from roadlens.analytics.jobs import excess_injury_screening
from roadlens.analytics.screening import estimate_excess_injuries
from tests.support import SqlSpecRunner, as_tuples


def run_screening(spark, *segments):
    rows = [(code, *segment) for code, segment in enumerate(segments)]
    schema = "cod_detector long, volumen_total long, cantidad_siniestros long"
    return estimate_excess_injuries(spark.createDataFrame(rows, schema))


def assert_matches_model(result_df):
    _, volume, y, mu, k, expected, excess = map(
        np.array, zip(*as_tuples(result_df), strict=True)
    )
    log_volume = np.log(volume)
    # The log-likelihood is concave, so a power-law fit with zero gradient is the global maximum.
    assert np.polyval(
        np.polyfit(log_volume, np.log(mu), 1), log_volume
    ) == pytest.approx(np.log(mu), abs=1e-7)
    assert (mu.sum(), mu @ log_volume) == pytest.approx(
        (y.sum(), y @ log_volume), rel=1e-10
    )
    assert k == pytest.approx(max(((y - mu) ** 2 - mu).sum() / (mu**2).sum(), 0))
    weight = 1 / (1 + k * mu)
    assert expected == pytest.approx(weight * mu + (1 - weight) * y)
    assert excess == pytest.approx((1 - weight) * (y - mu))


def test_screening_covers_sample_segments_with_traffic_and_coordinates(
    spark, sample_dir
):
    result_df = excess_injury_screening(spark, sample_dir)
    specs = SqlSpecRunner(sample_dir)
    assert_matches_model(result_df)
    geolocated_codes = set(specs["detector_distances"]["cod_a"].to_pylist())
    segment_rows = as_tuples(specs["segment_analytics"].select(result_df.columns[:3]))
    expected = [
        row for row in segment_rows if row[0] in geolocated_codes and row[1] > 0
    ]
    assert [row[:3] for row in as_tuples(result_df)] == expected


@pytest.mark.parametrize(
    "segments",
    [
        [(1, 900), (2, 1), (10**12, 0)],
        [(10, 0), (1000, 1), (1500, 4000)],
        [(5, 3), (10**15, 3)],
    ],
)
def test_fits_steep_decreasing_and_flat_curves(spark, segments):
    assert_matches_model(run_screening(spark, *segments))


def test_too_few_injuries_use_fixed_exponent_or_predict_zero(spark):
    rows = as_tuples(run_screening(spark, (100, 8), (300, 0), (0, 5)))
    assert [row[3:5] for row in rows] == [
        pytest.approx((2, 1.6)),
        pytest.approx((6, 1.6)),
    ]
    assert as_tuples(run_screening(spark, (100, 0))) == [(0, 100, 0, 0, 0, 0, 0)]
    assert run_screening(spark).isEmpty()
