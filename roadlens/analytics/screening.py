"""Screen the network for segments with more injuries than their traffic predicts.

The risk index uses raw counts, so a low-volume street with two chance crashes can rank highest.
The empirical Bayes estimate shrinks each count towards the prediction for that volume, with
stronger shrinkage for smaller predictions (Hauer, Harwood, Council and Griffith, "Estimating Safety
by the Empirical Bayes Method", 2002).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, try_divide, when

from roadlens.sources.scratch import pin

# Relative convergence tolerance for the fitted exponent.
_TOLERANCE = 1e-12


def estimate_excess_injuries(segments: DataFrame) -> DataFrame:
    """Estimate predicted, expected and excess injuries for each segment with traffic.

    The prediction is `a * volume ** b`, fitted by Poisson maximum likelihood; `b` is fixed at 1
    unless injuries occur at two or more distinct volumes. `dispersion` measures overdispersion
    relative to the Poisson model. When it is 0, all excess values are 0.
    """
    with_traffic = segments.where(col("volumen_total") > 0)
    measures = pin(
        with_traffic.select("cod_detector", "volumen_total", "cantidad_siniestros")
    )
    observed = col("cantidad_siniestros")
    predicted = col("predicted_injuries")
    fitted = measures.withColumn(
        "predicted_injuries", _fit_poisson_model(measures, observed)
    )

    raw_dispersion = try_divide(
        F.sum((observed - predicted) ** 2 - predicted), F.sum(predicted**2)
    )
    dispersion = fitted.agg(greatest(raw_dispersion, lit(0.0))).first()[0]
    observed_weight = 1 - 1 / (1 + dispersion * predicted)
    excess = when(
        observed_weight > 0, observed_weight * (observed - predicted)
    ).otherwise(0.0)
    return fitted.withColumns(
        {
            "dispersion": lit(dispersion),
            "expected_injuries": predicted + excess,
            "excess_injuries": excess,
        }
    )


def _fit_poisson_model(df: DataFrame, observed: Column) -> Column:
    """Return the prediction column, fitted by Newton's method with one aggregation per iteration.

    For any `b`, the optimal `a` makes the predictions sum to the observed total. The optimal `b`
    then gives predicted and observed injuries the same mean log volume. The predicted mean
    increases monotonically with `b`.
    """
    log_volume = log("volumen_total")
    volume_if_injuries = when(observed > 0, col("volumen_total"))
    total_injuries, observed_mean, min_log_volume, max_log_volume, can_fit_slope = (
        df.agg(
            F.sum(observed),
            try_divide(F.sum(observed * log_volume), F.sum(observed)),
            F.min(log_volume),
            F.max(log_volume),
            F.min(volume_if_injuries) < F.max(volume_if_injuries),
        ).first()
    )
    if not total_injuries:
        return lit(0.0)

    exponent, low, high = 1.0, -math.inf, math.inf
    while True:
        # Scale relative to the largest weight to avoid overflow.
        weight = exp(
            exponent
            * (log_volume - (max_log_volume if exponent > 0 else min_log_volume))
        )
        moments = (
            F.sum(weight * (log_volume - observed_mean) ** power) for power in range(3)
        )
        weight_sum, moment1, moment2 = df.agg(*moments).first()
        residual = moment1 / weight_sum
        variance = moment2 / weight_sum - (moment1 / weight_sum) ** 2
        max_step = 1 + abs(exponent)
        step = (
            residual / variance
            if abs(residual) < max_step * variance
            else math.copysign(max_step, residual)
        )
        low, high = (low, exponent) if residual > 0 else (exponent, high)
        if (
            not can_fit_slope
            or not residual
            or min(abs(step), high - low) < _TOLERANCE * max_step
        ):
            return weight * (total_injuries / weight_sum)
        exponent = exponent - step if low < exponent - step < high else (low + high) / 2
