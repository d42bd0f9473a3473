"""Incremental updates to the stored assignment of crash sites to detectors.

A site's nearest detector can change in only two ways: its assigned detector was moved or removed,
or another detector is now within the radius. The second case is found by a reverse search from the
few changed detectors to the sites around them. Only affected and new sites are recomputed.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from roadlens.analytics.segments import ASSIGNMENT_RADIUS_M, detectors_to_segments
from roadlens.functions.geo import GLOBE, with_lat_lon
from roadlens.operators.grid import CELL_COLUMN, assign_grid_cells
from roadlens.operators.lookup import lookup_join
from roadlens.operators.nearest import nearest, nearest_in_cell
from roadlens.schemas import Table
from roadlens.sources.scratch import pin, scratch_scope
from roadlens.sources.store import TableStore

log = logging.getLogger(__name__)

_SITE_KEYS = ["x", "y"]
_POSITION_COLUMNS = dict.fromkeys(GLOBE.columns, "double")
ASSIGNMENTS = Table(
    "asignacion_siniestros",
    dict.fromkeys(_SITE_KEYS, "double")
    | {"injuries": "bigint"}
    | _POSITION_COLUMNS
    | {"cod_detector": "bigint", "distance": "double"},
)
# Snapshot of the detectors that every stored site has been compared against.
CANDIDATES = Table(
    "asignacion_detectores",
    {"cod_detector": "bigint"} | _POSITION_COLUMNS | {"radius_m": "double"},
)


def update_assignments(
    store: TableStore,
    sites: DataFrame,
    detectors: DataFrame,
    radius: float = ASSIGNMENT_RADIUS_M,
) -> int:
    """Update `ASSIGNMENTS` to match a full recompute and return the number of sites searched.

    `sites` must contain all current sites, one row per (`x`, `y`) with its `injuries`; `detectors`
    are rows of the detector dimension. After an interrupted run, any later call still produces the
    correct table for its own input.
    """
    store.finish_revision(ASSIGNMENTS)
    with scratch_scope():
        sites = sites.select(*_SITE_KEYS, "injuries")
        current_detectors = detectors_to_segments(detectors).withColumn(
            "radius_m", lit(float(radius))
        )
        current_detectors = pin(current_detectors.select(*CANDIDATES.columns))
        if store.has(ASSIGNMENTS) and store.has(CANDIDATES):
            searched_count = _merge_changes(store, sites, current_detectors, radius)
        else:
            store.invalidate(CANDIDATES)
            assignments = nearest(
                pin(with_lat_lon(sites)),
                current_detectors,
                "cod_detector",
                GLOBE,
                radius,
            )
            searched_count = store.write(ASSIGNMENTS, assignments)
        store.write(CANDIDATES, current_detectors)
    log.info("%s: %s sites searched", ASSIGNMENTS.name, f"{searched_count:,}")
    return searched_count


def diff_assignments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each site in `after` with its previous and current detector and the change `action`."""
    previous_df = before.select(*_SITE_KEYS, struct("cod_detector").alias("earlier"))
    previous_code = col("earlier.cod_detector")
    current_code = col("cod_detector")
    action = (
        when(isnull("earlier"), "inserted")
        .when(previous_code.eqNullSafe(current_code), "unchanged")
        .otherwise("reassigned")
    )
    return after.join(previous_df, _SITE_KEYS, "left").select(
        *_SITE_KEYS,
        "injuries",
        previous_code.alias("previous_code"),
        current_code.alias("cod_detector_asignado"),
        action.alias("action"),
    )


def _merge_changes(
    store: TableStore, sites: DataFrame, detectors: DataFrame, radius: float
) -> int:
    unchanged_detectors = pin(detectors.intersect(store.read(CANDIDATES)))
    # Until the merge completes, only the unchanged detectors are known to be valid for every site.
    store.write(CANDIDATES, unchanged_detectors)

    existing_df = store.read(ASSIGNMENTS).drop("injuries")
    unchanged_df = lookup_join(
        existing_df,
        unchanged_detectors.select("cod_detector"),
        ["cod_detector"],
        "left_semi",
    )
    valid_df = unchanged_df.unionByName(existing_df.where(isnull("cod_detector")))
    reusable_df = valid_df.join(
        _filter_within_radius(
            existing_df, detectors.subtract(unchanged_detectors), radius
        ),
        _SITE_KEYS,
        "left_anti",
    )
    joined_df = pin(sites.join(reusable_df, _SITE_KEYS, "left"))

    needs_search = isnull("latitud")
    sites_to_search = pin(
        with_lat_lon(joined_df.where(needs_search).select(*sites.columns))
    )
    new_assignments = nearest(sites_to_search, detectors, "cod_detector", GLOBE, radius)
    store.revise(
        ASSIGNMENTS,
        lambda _: joined_df.where(~needs_search).unionByName(new_assignments),
    )
    return sites_to_search.count()


def _filter_within_radius(
    sites: DataFrame, detectors: DataFrame, radius: float
) -> DataFrame:
    """Return the sites within `radius` of any detector, searching only the detectors' grid cells."""
    points = sites.select(*_SITE_KEYS, *GLOBE.columns)
    cell_points, cell_detectors = assign_grid_cells(
        points, pin(detectors), GLOBE, radius
    )
    nearby_points = lookup_join(
        cell_points,
        cell_detectors.select(CELL_COLUMN).distinct(),
        [CELL_COLUMN],
        "left_semi",
    )
    return (
        nearest_in_cell(nearby_points, cell_detectors, "cod_detector", GLOBE, radius)
        .dropna()
        .select(*_SITE_KEYS)
    )
