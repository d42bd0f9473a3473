"""Spatial distance joins, implemented as equi-joins on grid cells."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, struct

from roadlens.functions.geo import Point, CoordinateSpace
from roadlens.operators.lookup import fan_out_join

CELL_COLUMN = "_cell"

# Added to every search radius so that floating-point error cannot exclude a site on the boundary.
TOLERANCE_M = 1e-4
# With smaller cells, indices on the globe would overflow the 21 bits per axis in a cell id.
_MIN_CELL_SIZE_M = 8.0


def grid_cell_id(coords: Point, cell_size: float) -> Column:
    """Return the id of the cell containing a position, an integer linear in the cell's indices."""
    strides = _strides(len(coords))
    return reduce(
        add, (floor(c / cell_size) * s for c, s in zip(coords, strides, strict=True))
    )


def cell_offsets(steps: Iterable[Sequence[int]]) -> Column:
    """Return an array of cell id offsets, one for each step along the axes."""
    offsets = (
        sum(n * s for n, s in zip(step, _strides(len(step)), strict=True))
        for step in steps
    )
    return lit(list(offsets))


def _strides(dimensions: int) -> list[int]:
    return [2 ** (63 // dimensions * axis) for axis in range(dimensions)]


def assign_grid_cells(
    points: DataFrame, sites: DataFrame, space: CoordinateSpace, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Add `CELL_COLUMN` to both sides so a point joins each site within `radius` exactly once.

    Cells are twice the radius wide, so a site's neighbourhood overlaps two cells along each axis. A
    point stays in its own cell and a site is replicated to those four cells, or eight on the globe.
    """
    cell_size = max(2 * (space.chord(radius) + TOLERANCE_M), _MIN_CELL_SIZE_M)
    coords = space.axes(space.position())
    min_cell_id = grid_cell_id([coord - cell_size / 2 for coord in coords], cell_size)
    replicated_sites = (
        sites.withColumn(CELL_COLUMN, min_cell_id)
        .withColumn("_step", explode(cell_offsets(product((0, 1), repeat=len(coords)))))
        .withColumn(CELL_COLUMN, col(CELL_COLUMN) + col("_step"))
        .drop("_step")
    )
    return (
        points.withColumn(CELL_COLUMN, grid_cell_id(coords, cell_size)),
        replicated_sites,
    )


def join_within_radius(
    points: DataFrame, sites: DataFrame, space: CoordinateSpace, radius: float
) -> DataFrame:
    """Join each point to every site within `radius`, adding a `site` struct and a `distance`.

    The cost scales with the number of pairs. Use it when all pairs are needed or the sites are
    known to be sparse; `nearest` has no such restriction.
    """
    indexed_points, replicated_sites = assign_grid_cells(points, sites, space, radius)
    site_structs = replicated_sites.select(
        CELL_COLUMN, struct(*sites.columns).alias("site")
    )
    return (
        fan_out_join(indexed_points, site_structs, [CELL_COLUMN])
        .withColumn(
            "distance", space.distance(space.position(), space.position("site."))
        )
        .where(col("distance") <= radius)
        .drop(CELL_COLUMN)
    )
