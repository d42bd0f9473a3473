"""Model jobs. Each trains on the raw tables in `data_dir` and returns its predictions."""

from pyspark.sql import DataFrame, SparkSession

from roadlens.models import estimates, patterns, severity
from roadlens.plans.feeds import Feeds
from roadlens.sources.task_size import small_tasks
from roadlens.warehouse.readings import (
    to_readings,
    get_delivered_minutes,
    get_timestamped_readings,
)


def traffic_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detectors by their weekday traffic profile, such as a morning or an evening peak."""
    return patterns.cluster_daily_profiles(Feeds(spark, data_dir).readings)


def injury_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an injury severity model on the first three quarters of the year and score the last."""
    return severity.score_severity(Feeds(spark, data_dir).injuries)


def missing_volume_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the volumes missing from speed readings, including in months with no count file."""
    feeds = Feeds(spark, data_dir)
    with small_tasks(spark, feeds.raw_sensors.count()):
        readings = to_readings(get_delivered_minutes(feeds.raw_sensors, feeds.files))
        return estimates.impute_volumes(get_timestamped_readings(readings))


def hourly_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's hourly speed in December from the preceding months."""
    return estimates.forecast_speeds(Feeds(spark, data_dir).readings)
