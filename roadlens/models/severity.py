"""Injury severity prediction: logistic regression on person, vehicle and time-of-day features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from roadlens.analytics.injuries import SLIGHT, age_group, is_fatal, is_serious
from roadlens.functions.text import strip_columns
from roadlens.sources.scratch import new_scratch_path, pin, register_cleanup

SCORING_START_DATE = date(2022, 10, 1)

_CATEGORICAL_COLUMNS = (
    "sexo",
    "rol",
    "zona",
    "tipo_vehiculo",
    "tipo_siniestro",
    "usa_cinturon",
    "usa_casco",
)
_FEATURE_COLUMNS = [*_CATEGORICAL_COLUMNS, "age_group", "time_of_day"]
# Feature hashing bounds the model size regardless of how many spelling variants the feed contains.
_NUM_HASH_FEATURES = 2**12
_HOURS_PER_BAND = 3
_RIDGE_PENALTY = 0.01


def build_labelled_persons(injuries: DataFrame) -> DataFrame:
    """Return deduplicated person records with a date and a known outcome, labelled by `severe`."""
    is_severe = when(is_serious() | is_fatal(), True).when(
        col("tipo_resultado") == SLIGHT, False
    )
    return (
        injuries.withColumns(strip_columns(*_CATEGORICAL_COLUMNS, "tipo_resultado"))
        .select(
            "novedad",
            "fecha",
            "hora",
            "edad",
            *_CATEGORICAL_COLUMNS,
            is_severe.alias("severe")
        )
        .dropna(subset=["fecha", "severe"])
        .distinct()
    )


def score_severity(injuries: DataFrame, start: date = SCORING_START_DATE) -> DataFrame:
    """Score persons from `start` on with a severity `probability`, training only on earlier data."""
    persons = pin(build_labelled_persons(injuries))
    hour_band = when(col("hora").between(0, 23), floor(col("hora") / _HOURS_PER_BAND))
    features = persons.withColumns(
        {"age_group": age_group(), "time_of_day": hour_band.cast("string")}
    )
    is_training = col("fecha") < start
    if persons.where(is_training).isEmpty():
        return persons.withColumn("probability", lit(0.5))

    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    # Aggregate identical examples into one weighted row, so iterations stay cheap at any scale.
    label = col("severe").cast("int").alias("label")
    training_groups = features.where(is_training).groupBy(*_FEATURE_COLUMNS, label)
    estimator = LogisticRegression(weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-4)
    model = _strip_training_summary(
        persons.sparkSession, estimator.fit(hasher.transform(training_groups.count()))
    )
    scored = model.transform(hasher.transform(features.where(~is_training)))
    return scored.select(
        *persons.columns, vector_to_array("probability")[1].alias("probability")
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Drop the model's training summary by saving and reloading the model.

    The summary references the session, which cannot be serialized to tasks once it has observed
    a write.
    """
    path = new_scratch_path(spark, "model")
    model.save(str(path))
    register_cleanup(path)
    return LogisticRegressionModel.load(str(path))
