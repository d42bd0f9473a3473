"""Analytics jobs. Each reads the raw tables in `data_dir`; some write tables to `output_dir`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadlens import schemas
from roadlens.analytics import (
    cameras,
    capacity,
    coverage,
    danger,
    exposure,
    injuries,
    screening,
    segments,
    sketches,
    traffic,
)
from roadlens.plans.assignments import ASSIGNMENTS, diff_assignments, update_assignments
from roadlens.plans.build import build_table, ensure_tables
from roadlens.plans.feeds import Feeds
from roadlens.plans.halves import INITIAL_LOAD_CUTOFF_DATE, split_sensors
from roadlens.sources.inputs import read_input
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from roadlens.warehouse.conform import clean_sensor_rows, detector_variants
from roadlens.warehouse.deliveries import get_paired_periods
from roadlens.warehouse.dimensions import (
    date_dimension,
    get_distinct_dates,
    deduplicate_detectors,
)
from roadlens.warehouse.readings import get_paired_readings

_INITIAL_ASSIGNMENTS = schemas.Table("asignacion_inicial", ASSIGNMENTS.columns)


def segment_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `tramos_analitica`: each segment's traffic, nearby injuries, efficiency and risk."""
    return build_table(spark, data_dir, output_dir, schemas.TRAMOS_ANALITICA)


def temporal_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `perfil_temporal`: each detector's traffic by month, weekday and hour."""
    return build_table(spark, data_dir, output_dir, schemas.PERFIL_TEMPORAL)


def critical_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `puntos_criticos`: the segments clustered into three danger classes."""
    return build_table(spark, data_dir, output_dir, schemas.PUNTOS_CRITICOS)


def camera_priorities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `recomendacion_radares`: each segment's speed camera priority."""
    return build_table(spark, data_dir, output_dir, schemas.RECOMENDACION_RADARES)


def critical_points_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign danger classes with deterministic initialization, so refreshes are reproducible."""
    return Feeds(spark, data_dir).danger_classes


def danger_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the segments for k = 2 to 6 to evaluate the choice of three danger classes."""
    return danger.sweep_cluster_counts(Feeds(spark, data_dir).segments)


def assignment_radius_sweep(
    spark: SparkSession, data_dir: str, radii: Sequence[int] = (100, 250, 500, 1000)
) -> DataFrame:
    """Measure the sensitivity of each segment's injuries and risk to the assignment radius."""
    inputs = Feeds(spark, data_dir).together(
        "detectors", "detector_traffic", "crash_sites"
    )
    return segments.score_segments_by_radius(*inputs, radii)


def monthly_segment_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's efficiency and risk for every paired month."""
    feeds = Feeds(spark, data_dir)
    facts = feeds.together("readings", "assigned_persons")
    return segments.score_segments_by_month(
        feeds.detectors, get_paired_periods(feeds.files), *facts
    )


def rescore_without_low_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute risk and camera priorities, excluding detectors that undercount."""
    feeds = Feeds(spark, data_dir)
    return cameras.rescore_reliable_detectors(feeds.priorities, feeds.crash_sites)


def camera_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select camera sites by score, avoiding overlapping coverage."""
    feeds = Feeds(spark, data_dir)
    return cameras.select_sites(feeds.priorities, feeds.detectors)


def approx_enforcement_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every detector, weekday and hour for mobile speed checks."""
    profile, sites = Feeds(spark, data_dir).together("weekly_cycle", "assigned_sites")
    return cameras.score_enforcement_hours(
        profile, segments.count_injuries_by_detector(sites)
    )


def nearest_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign every crash location in the warehouse to its nearest detector within 500 metres."""
    return segments.assign_sites(
        *_load_sites_and_detectors(spark, data_dir, output_dir)
    ).select(
        "ubicacion_id",
        "injuries",
        col("cod_detector").alias("cod_detector_asignado"),
        col("distance").alias("distancia_a_detector_m"),
    )


def unmonitored_crash_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank crash locations outside detector coverage to guide new sensor placement."""
    return coverage.find_unmonitored_sites(
        *_load_sites_and_detectors(spark, data_dir, output_dir)
    )


def _load_sites_and_detectors(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    tables = (schemas.FACT_SINIESTROS, schemas.DIM_UBICACION, schemas.DIM_DETECTOR)
    store = ensure_tables(spark, data_dir, output_dir, tables)
    injury_facts, locations, detectors = map(store.read, tables)
    return pin(segments.aggregate_sites_from_facts(injury_facts, locations)), detectors


def update_crash_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored site-to-detector assignments for new crashes and relocated detectors.

    An empty store is first seeded from the initial load. The result compares each site's current
    assignment with that baseline.
    """
    feeds = Feeds(spark, data_dir)
    store = TableStore(spark, output_dir)
    initial, updates = (
        deduplicate_detectors(detector_variants(df)) for df in split_sensors(feeds)
    )
    store.finish_revision(ASSIGNMENTS)
    if not store.has(ASSIGNMENTS):
        initial_persons = feeds.persons.where(col("fecha") < INITIAL_LOAD_CUTOFF_DATE)
        update_assignments(
            store, segments.aggregate_sites_from_persons(initial_persons), initial
        )
    store.create_if_missing(_INITIAL_ASSIGNMENTS, store.read(ASSIGNMENTS))

    detectors = updates.union(initial.join(updates, "codigo", "left_anti"))
    update_assignments(
        store, segments.aggregate_sites_from_persons(feeds.persons), detectors
    )
    return diff_assignments(store.read(_INITIAL_ASSIGNMENTS), store.read(ASSIGNMENTS))


def excess_injury_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments with more injuries than their traffic predicts, allowing for random variation."""
    feeds = Feeds(spark, data_dir)
    scored = feeds.segments
    valid_detectors = coverage.filter_valid_positions(feeds.detectors)
    return screening.estimate_excess_injuries(
        scored.join(valid_detectors, "cod_detector", "left_semi")
    )


def segment_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's lane capacity, utilisation and speed-flow relationship."""
    return capacity.estimate_lane_capacities(Feeds(spark, data_dir).readings)


def detector_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List detector pairs within the crash assignment radius of each other."""
    return coverage.find_nearby_detector_pairs(Feeds(spark, data_dir).detectors)


def avenue_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected segments into corridors, with traffic and injury totals for each."""
    return coverage.build_corridors(Feeds(spark, data_dir).segments)


def street_injury_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank street names by the number of people injured at their locations."""
    tables = (schemas.FACT_SINIESTROS, schemas.DIM_CALLE)
    store = ensure_tables(spark, data_dir, output_dir, tables)
    return injuries.rank_streets_by_injuries(*map(store.read, tables))


def injury_outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down injury outcomes by crash type, belt use, helmet use, sex and age group."""
    return injuries.summarize_outcomes(Feeds(spark, data_dir).persons)


def crash_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate injured persons into crash events by report number."""
    return injuries.aggregate_crash_events(Feeds(spark, data_dir).injuries)


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of injuries, regardless of detector coverage."""
    return injuries.find_hotspots(Feeds(spark, data_dir).persons)


def daily_traffic_and_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, injuries and injuries per million vehicles for each date."""
    feeds = Feeds(spark, data_dir)
    dates = date_dimension(feeds.deliveries)
    readings = get_paired_readings(feeds.raw_sensors, feeds.deliveries)
    return exposure.compute_daily_exposure(dates, readings, feeds.persons)


def average_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's daily traffic and injury rate, correcting for gaps in its counts."""
    feeds = Feeds(spark, data_dir)
    scored, deliveries = feeds.together("segments", "deliveries")
    counts = clean_sensor_rows(read_input(spark, data_dir, schemas.VEHICLE_COUNTS))
    num_days = get_distinct_dates(deliveries).count()
    return exposure.compute_segment_injury_rates(
        scored, exposure.estimate_daily_traffic(counts), num_days
    )


def hourly_injury_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute injuries per million vehicles for each hour of the week."""
    facts = Feeds(spark, data_dir).together("weekly_cycle", "assigned_persons")
    return exposure.compute_hour_of_week_exposure(*facts)


def traffic_at_crash_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic at the nearest detector during the hour of each crash."""
    return exposure.get_traffic_at_crash_hours(
        *Feeds(spark, data_dir).together("readings", "assigned_persons")
    )


def weekend_weekday_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend with weekday traffic for every avenue and hour."""
    return traffic.compare_weekend_to_weekday(
        *Feeds(spark, data_dir).together("readings", "detectors")
    )


def detector_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each detector's peak hour for every day of the week."""
    return traffic.find_peak_hours(Feeds(spark, data_dir).weekly_cycle)


def detector_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact median and 85th-percentile speed."""
    return traffic.compute_speed_quantiles(Feeds(spark, data_dir).readings)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours in which a segment's speed was below half its free-flow speed."""
    return traffic.find_congestion_episodes(Feeds(spark, data_dir).readings)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and 85th-percentile speeds per avenue and hour in one scan."""
    speeds = read_input(spark, data_dir, schemas.SPEED_READINGS)
    return sketches.estimate_speed_quantiles(clean_sensor_rows(speeds))


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lane-minutes, detector-days and detectors per sensor feed."""
    return sketches.estimate_coverage(
        clean_sensor_rows(Feeds(spark, data_dir).raw_sensors)
    )
