"""Volume imputation and speed forecasting, both based on the weekly seasonality of traffic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, dayofmonth, expm1, greatest, lit, log1p

from roadlens.analytics.traffic import aggregate_hourly_speeds
from roadlens.functions.temporal import is_weekend, make_local_timestamp
from roadlens.models.effects import GroupEffects
from roadlens.sources.scratch import pin
from roadlens.warehouse.readings import MINUTE_KEY

HOLDOUT_INTERVAL_DAYS = 5
FORECAST_START_DATE = date(2022, 12, 1)

# Effects: a per-detector baseline, network-wide daily seasonality, and their interaction.
_DETECTOR_KEYS = ["cod_detector"]
_TIME_KEYS = ["weekend", "hora"]
_SPEED_GROUPINGS = (_DETECTOR_KEYS, _TIME_KEYS, _DETECTOR_KEYS + _TIME_KEYS)
_VOLUME_GROUPINGS = (
    _DETECTOR_KEYS,
    _TIME_KEYS,
    [*_DETECTOR_KEYS, "id_carril"],
    _DETECTOR_KEYS + _TIME_KEYS,
)


def impute_volumes(timestamped_readings: DataFrame) -> DataFrame:
    """Impute missing volumes for detectors that have training data.

    Known volumes on every fifth day of the month are flagged `held_out` and also estimated, so that
    accuracy can be measured from the output. The model is fitted in log space, which makes effects
    multiplicative and limits the influence of error codes such as 9999.
    """
    has_volume = coalesce(col("volume") >= 0, lit(False))
    readings = pin(
        timestamped_readings.select(
            *MINUTE_KEY,
            (has_volume & (dayofmonth("fecha") % HOLDOUT_INTERVAL_DAYS == 0)).alias(
                "held_out"
            ),
            "volume",
            is_weekend("fecha").alias("weekend"),
            "hora",
        )
    )
    is_training = has_volume & ~col("held_out")
    model = GroupEffects.fit(
        readings.where(is_training), log1p("volume"), _VOLUME_GROUPINGS
    )
    estimated_volume = greatest(expm1("estimate"), lit(0.0)).alias("estimated_volume")
    predictions = model.estimate(readings.where(~is_training))
    return predictions.select(*MINUTE_KEY, "held_out", "volume", estimated_volume)


def forecast_speeds(
    readings: DataFrame, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Return actual and forecast speeds per observed hour from `start`, trained on earlier data."""
    hourly_speeds = pin(
        aggregate_hourly_speeds(readings).withColumn("weekend", is_weekend("fecha"))
    )
    is_training = col("fecha") < start
    model = GroupEffects.fit(
        hourly_speeds.where(is_training), col("velocidad_media"), _SPEED_GROUPINGS
    )
    return model.estimate(hourly_speeds.where(~is_training)).select(
        "cod_detector",
        make_local_timestamp(col("fecha"), col("hora")).alias("hour_start"),
        "velocidad_media",
        greatest("estimate", lit(0.0)).alias("forecast_speed"),
    )
