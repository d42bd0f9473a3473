"""Exact weighted DBSCAN on a plane, without enumerating the pairs in dense regions.

Grid cells are small enough that any two sites in a cell are within the radius (Gan and Tao,
"DBSCAN Revisited", 2015). So all sites in a dense cell are core without any distance check, a
sparse cell has only a few sites, and clusters are connected components of cells rather than sites.
"""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, hypot, inline, lit, struct

from roadlens.functions.geo import PLANE
from roadlens.operators.components import with_connected_components
from roadlens.operators.grid import (
    CELL_COLUMN,
    TOLERANCE_M,
    grid_cell_id,
    cell_offsets,
    join_within_radius,
)
from roadlens.operators.lookup import lookup_join
from roadlens.operators.nearest import nearest, nearest_in_cell
from roadlens.session import run_concurrently
from roadlens.sources.scratch import pin

# Just under 1 / sqrt(2): a cell's diagonal is within the radius, which extends up to two cells.
_CELL_SIZE_FACTOR = 0.7
_FORWARD_NEIGHBOUR_OFFSETS = [
    list(step) for step in product(range(-2, 3), repeat=2) if step > (0, 0)
]


def with_dbscan_clusters(
    sites: DataFrame, weight_col: str, radius: float, min_weight: int
) -> DataFrame:
    """Add `is_core` and `cluster` to distinct (`x`, `y`) sites with integer weights of at least 1.

    A site is core if the total weight within `radius`, including its own, is at least `min_weight`.
    Core sites within `radius` of each other share a cluster. Any other site gets the cluster of its
    nearest core site within `radius`, with ties broken by smallest x then y, or null if it has none.
    """
    cell_size = radius * _CELL_SIZE_FACTOR

    def home_cell_id(prefix: str = "") -> Column:
        return grid_cell_id(PLANE.position(prefix), cell_size).alias("_home")

    flagged = pin(
        _with_core_flag(
            pin(sites).select("*", home_cell_id()), weight_col, radius, min_weight
        )
    )
    core = flagged.where("is_core")
    core_positions = core.select("x", "y", struct("x", "y").alias("_anchor"))
    searches = (
        partial(
            nearest,
            flagged.where(~col("is_core")),
            core_positions,
            "_anchor",
            PLANE,
            radius,
        ),
        partial(_find_connected_cells, core, radius),
    )
    non_core, cell_edges = run_concurrently(sites.sparkSession, searches)
    all_sites = core.unionByName(
        non_core.select(*sites.columns, "is_core", home_cell_id("_anchor."))
    )
    return with_connected_components(all_sites, "_home", cell_edges, "cluster").drop(
        "_home"
    )


def _with_core_flag(
    sites: DataFrame, weight_col: str, radius: float, min_weight: int
) -> DataFrame:
    def find_groups_below_min_weight(df: DataFrame, *group_cols: str) -> DataFrame:
        sums = df.groupBy(*group_cols).agg(F.sum(weight_col).alias("_sum"))
        return sums.where(col("_sum") < min_weight).drop("_sum")

    sparse_cell_sites = lookup_join(
        sites, find_groups_below_min_weight(sites, "_home"), ["_home"], "left_semi"
    )
    neighbours = join_within_radius(
        sites, sparse_cell_sites.select("x", "y"), PLANE, radius
    )
    non_core = find_groups_below_min_weight(neighbours, "site.x", "site.y").withColumn(
        "is_core", lit(False)
    )
    return sites.join(non_core, ["x", "y"], "left").fillna({"is_core": True})


def _find_connected_cells(core: DataFrame, radius: float) -> DataFrame:
    """Return the pairs of cells that have core sites within `radius` of each other.

    Comparing the two facing extreme sites resolves nearly every pair of dense cells. Only the
    remaining pairs need a per-site search of the neighbouring cell.
    """
    pairs = pin(_find_extreme_sites(core))
    is_within_radius = (
        PLANE.distance(PLANE.position("near."), PLANE.position("far.")) <= radius
    )
    confirmed_edges = pairs.where(is_within_radius).select("_home", CELL_COLUMN)

    # Along the offset between the cells, the far cell's extreme site gives a distance lower bound.
    offset_length = hypot("dx", "dy")
    is_candidate = (
        _project_onto_offset("far.") - _project_onto_offset()
    ) / offset_length <= radius + TOLERANCE_M
    probes = (
        lookup_join(core, pairs.where(~is_within_radius), ["_home"], "inner")
        .where(is_candidate)
        .select("x", "y", "_home", CELL_COLUMN)
    )
    targets = core.select(
        "x", "y", col("_home").alias(CELL_COLUMN), col("_home").alias("_reached")
    )
    matches = nearest_in_cell(probes, targets, "_reached", PLANE, radius)
    return confirmed_edges.union(matches.select("_home", "_reached").dropna())


def _find_extreme_sites(core: DataFrame) -> DataFrame:
    """Pair each `_home` cell with its forward neighbours, adding their facing extreme sites."""
    steps = arrays_zip(
        lit(_FORWARD_NEIGHBOUR_OFFSETS), cell_offsets(_FORWARD_NEIGHBOUR_OFFSETS)
    )
    by_direction = (
        core.select("*", inline(steps).alias("step", "offset"))
        .withColumns({"dx": col("step")[0], "dy": col("step")[1]})
        .groupBy("_home", "dx", "dy", "offset")
    )
    projected_site = struct(_project_onto_offset(), "x", "y")
    extremes = by_direction.agg(
        F.max(projected_site).alias("front"), F.min(projected_site).alias("back")
    )
    near = extremes.select(
        "_home",
        "dx",
        "dy",
        (col("_home") + col("offset")).alias(CELL_COLUMN),
        col("front").alias("near"),
    )
    far = extremes.select(
        col("_home").alias(CELL_COLUMN), "dx", "dy", col("back").alias("far")
    )
    return near.join(far, [CELL_COLUMN, "dx", "dy"])


def _project_onto_offset(prefix: str = "") -> Column:
    x, y = PLANE.position(prefix)
    return x * col("dx") + y * col("dy")
