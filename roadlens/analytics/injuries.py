"""Injury analysis by demographics, severity and location.

`persons` holds the person records counted in the injury fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, desc, struct, when

from roadlens.functions.geo import is_valid_utm
from roadlens.functions.text import null_if_empty, strip_columns
from roadlens.operators.density import with_dbscan_clusters
from roadlens.operators.lookup import lookup_join
from roadlens.operators.ranking import with_running_total
from roadlens.sources.scratch import pin

# Outcome values in `tipo_resultado`. Deaths at the scene and in hospital share a prefix.
SLIGHT = "HERIDO LEVE"
SERIOUS = "HERIDO GRAVE"
FATAL_PREFIX = "FALLECIDO"

MAX_PLAUSIBLE_AGE = 119
HOTSPOT_RADIUS_M = 50
HOTSPOT_MIN_INJURIES = 10


def is_serious() -> Column:
    return col("tipo_resultado") == SERIOUS


def is_fatal() -> Column:
    return col("tipo_resultado").startswith(FATAL_PREFIX)


def age_group() -> Column:
    """Bucket `edad` by decade, e.g. `20-29`. Sentinel values such as -1 and 999 map to null."""
    age = col("edad")
    decade = age - age % 10
    return when(age.between(0, MAX_PLAUSIBLE_AGE), concat_ws("-", decade, decade + 9))


def _outcome_counts(total_alias: str) -> list[Column]:
    return [
        count("*").alias(total_alias),
        count_if(is_serious()).alias("serious"),
        count_if(is_fatal()).alias("fatal"),
    ]


def rank_streets_by_injuries(injury_facts: DataFrame, streets: DataFrame) -> DataFrame:
    """Rank street names by injury count, with ties sharing a rank.

    An injury at an intersection counts towards both streets.
    """
    by_location = injury_facts.groupBy(col("ubicacion_id").alias("ubicacion")).agg(
        *_outcome_counts("injuries")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("injuries", "serious", "fatal"))
    by_street = pin(
        lookup_join(
            streets.select("ubicacion", "nombre"), by_location, ["ubicacion"], "inner"
        )
        .groupBy("nombre")
        .agg(count("*").alias("locations"), *sum_exprs)
    )
    histogram = with_running_total(
        by_street.groupBy("injuries").count(), "count", desc("injuries")
    )
    ranks = histogram.select("injuries", (col("before") + 1).alias("injury_rank"))
    return lookup_join(by_street, ranks, ["injuries"]).select(
        *by_street.columns, "injury_rank"
    )


def summarize_outcomes(persons: DataFrame) -> DataFrame:
    """Compute outcome counts and shares by crash type, belt use, helmet use, sex and age group."""
    attributes = ["tipo_siniestro", "usa_cinturon", "usa_casco", "sexo", "edad"]
    # Wrapping the key in a struct makes the join null-safe.
    group_key = struct("attribute", "attribute_value").alias("group")
    counts = pin(
        persons.withColumn("edad", age_group())
        .unpivot("tipo_resultado", attributes, "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value", "tipo_resultado")
        .agg(count("*").alias("injuries"))
    )
    totals = counts.groupBy(group_key).agg(F.sum("injuries").alias("total"))
    share = (col("injuries") / col("total")).alias("share")
    return lookup_join(counts.select("*", group_key), totals, ["group"]).select(
        *counts.columns, share
    )


def aggregate_crash_events(injuries: DataFrame) -> DataFrame:
    """Aggregate cleaned injury rows to one row per report number, across all files."""
    person_cols = ("sexo", "rol", "tipo_vehiculo", "tipo_resultado")
    position = when(is_valid_utm(col("x"), col("y")), struct("x", "y"))
    crash_aggs = [
        F.min(name).alias(name) for name in ("fecha", "position", "tipo_siniestro")
    ]
    return (
        injuries.dropna(subset="novedad")
        .withColumns(strip_columns(*person_cols, "tipo_siniestro"))
        .withColumns(
            {"position": position, "tipo_siniestro": null_if_empty("tipo_siniestro")}
        )
        .groupBy("novedad", "edad", *person_cols)
        .agg(*crash_aggs)
        .groupBy("novedad")
        .agg(*crash_aggs, *_outcome_counts("persons"))
        .select(
            "novedad",
            "fecha",
            "position.*",
            "tipo_siniestro",
            "persons",
            "serious",
            "fatal",
        )
    )


def find_hotspots(
    persons: DataFrame,
    radius: float = HOTSPOT_RADIUS_M,
    min_injuries: int = HOTSPOT_MIN_INJURIES,
) -> DataFrame:
    """Cluster crash sites with DBSCAN, identifying each hotspot by its westernmost core point."""
    sites = persons.groupBy("x", "y").agg(count("*").alias("injuries"))
    clustered = pin(with_dbscan_clusters(sites, "injuries", radius, min_injuries))
    westernmost_core = F.min(when(col("is_core"), struct("x", "y")))
    hotspots = (
        clustered.dropna(subset="cluster")
        .groupBy("cluster")
        .agg(
            westernmost_core["x"].alias("hotspot_x"),
            westernmost_core["y"].alias("hotspot_y"),
            F.sum("injuries").alias("hotspot_injuries"),
        )
    )
    return lookup_join(clustered, hotspots, ["cluster"]).drop("cluster")
