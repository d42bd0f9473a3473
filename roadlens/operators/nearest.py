"""Exact nearest-neighbour join.

Points and sites are joined on grid cell. In a sparse cell, each point is compared with every site.
In a dense cell, sites are sorted in Z-order and packed into a bounding box hierarchy, which each
point descends level by level, visiting only boxes that could contain its nearest site. The work per
point is logarithmic in the cell's site count. A search without a radius uses a single global cell.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    shiftleft,
    struct,
    when,
)

from roadlens.functions.geo import Point, CoordinateSpace, euclidean
from roadlens.operators.grid import CELL_COLUMN, TOLERANCE_M, assign_grid_cells
from roadlens.operators.lookup import lookup_join
from roadlens.operators.ranking import with_row_numbers
from roadlens.sources.scratch import pin

DENSE_CELL_THRESHOLD = 128
_BOX_FANOUT = 16
# 21 bits at 8 m resolution cover the globe, and another 21 bits give micrometre resolution.
_Z_BITS, _Z_UNIT_M = 21, 8.0


def nearest(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    space: CoordinateSpace,
    radius: float | None = None,
) -> DataFrame:
    """Add the `key` of and `distance` to the nearest site for each of the distinct `points`.

    Ties go to the smallest key. Both columns are null if no site lies within `radius`, inclusive.
    `points` may be read more than once, so it should be cheap to compute.
    """
    deduplicated_sites = sites.groupBy(*space.columns).agg(F.min(key).alias(key))
    if radius is None:
        cell_points, cell_sites = (
            pin(side.withColumn(CELL_COLUMN, lit(0)))
            for side in (points, deduplicated_sites)
        )
    else:
        cell_points, cell_sites = assign_grid_cells(
            points, pin(deduplicated_sites), space, radius
        )
    return nearest_in_cell(cell_points, cell_sites, key, space, radius).drop(
        CELL_COLUMN
    )


def nearest_in_cell(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    space: CoordinateSpace,
    radius: float | None,
) -> DataFrame:
    """Like `nearest`, but only search sites with the same `CELL_COLUMN` value as the point."""
    site_structs = sites.select(CELL_COLUMN, struct(key, *space.columns).alias("_site"))
    dense_cell_counts = (
        site_structs.groupBy(CELL_COLUMN)
        .count()
        .where(col("count") > DENSE_CELL_THRESHOLD)
    )
    max_cell_size = dense_cell_counts.agg(F.max("count")).first()[0]
    if max_cell_size is None:
        candidates = lookup_join(points, site_structs, [CELL_COLUMN])
    else:
        dense_cells = pin(dense_cell_counts.select(CELL_COLUMN))
        sparse_sites = lookup_join(
            site_structs, dense_cells, [CELL_COLUMN], "left_anti"
        )
        dense_sites = lookup_join(site_structs, dense_cells, [CELL_COLUMN], "left_semi")
        candidates = lookup_join(points, sparse_sites, [CELL_COLUMN]).unionByName(
            _prune_by_bounding_boxes(points, dense_sites, max_cell_size, space, radius)
        )

    distance = col("distance")
    within_radius = distance.isNotNull() if radius is None else distance <= radius
    nearest_site = F.min(
        when(within_radius, struct(distance, col("_site")[key].alias(key)))
    )
    site_distance = space.distance(space.position(), space.position("_site."))
    return (
        candidates.withColumn("distance", site_distance)
        .groupBy(*points.columns)
        .agg(nearest_site.alias("_best"))
        .select(*points.columns, f"_best.{key}", "_best.distance")
    )


def _prune_by_bounding_boxes(
    points: DataFrame,
    sites: DataFrame,
    max_cell_size: int,
    space: CoordinateSpace,
    radius: float | None,
) -> DataFrame:
    """Pair each point with the sites in its cell that remain after bounding box pruning."""
    sites, site_axes = _with_axis_columns(
        sites, space.axes(space.position("_site.")), "_site_axis"
    )
    keyed_sites = sites.withColumn("_z", _z_order_key(site_axes))
    ranked_sites = with_row_numbers(
        keyed_sites, [CELL_COLUMN, "_z", "_site"], "_rank", start=0
    )
    box_sizes = [_BOX_FANOUT]
    while box_sizes[0] * DENSE_CELL_THRESHOLD < max_cell_size:
        box_sizes.insert(0, box_sizes[0] * _BOX_FANOUT)

    # Repartition by point once so the windows below need no shuffle after a broadcast join.
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    repartitioned = points.repartition(parallelism, *points.columns)
    points_with_axes, axes = _with_axis_columns(
        repartitioned, space.axes(space.position()), "_axis"
    )
    closest_in_box = [
        greatest(f"_low{n}", least(axis, f"_high{n}")) for n, axis in enumerate(axes)
    ]
    sample_site = [col(f"_member{n}") for n in range(len(axes))]
    # The distance to a box is a lower bound for all its sites, and the distance to any one site is
    # an upper bound for the nearest.
    upper_bound = F.min(euclidean(axes, sample_site)).over(
        Window.partitionBy(*points.columns)
    )
    if radius is not None:
        upper_bound = least(upper_bound, lit(space.chord(radius)))

    frontier = points_with_axes.withColumn("_box", col(CELL_COLUMN))
    parent_box = col(CELL_COLUMN)
    for box_size in box_sizes:
        box = expr(f"_rank DIV {box_size}")
        boxes = ranked_sites.groupBy(
            CELL_COLUMN, parent_box.alias("_box"), box.alias("_inner")
        ).agg(*_bounding_box_aggregates(site_axes))
        frontier = (
            lookup_join(frontier, boxes, [CELL_COLUMN, "_box"], "inner")
            .withColumn(
                "_open", euclidean(axes, closest_in_box) <= upper_bound + TOLERANCE_M
            )
            .where("_open")
            .select(*points_with_axes.columns, col("_inner").alias("_box"))
        )
        parent_box = box
    leaves = ranked_sites.select(CELL_COLUMN, parent_box.alias("_box"), "_site")
    return lookup_join(frontier, leaves, [CELL_COLUMN, "_box"], "inner").select(
        *points.columns, "_site"
    )


def _with_axis_columns(
    df: DataFrame, axes: Point, prefix: str
) -> tuple[DataFrame, Point]:
    axis_columns = {f"{prefix}{n}": axis for n, axis in enumerate(axes)}
    return df.withColumns(axis_columns), [col(name) for name in axis_columns]


def _bounding_box_aggregates(axes: Point) -> list[Column]:
    """Return aggregate expressions for a box's bounds and the position of one site inside it."""
    return [
        aggregate
        for n, axis in enumerate(axes)
        for aggregate in (
            F.min(axis).alias(f"_low{n}"),
            F.max(axis).alias(f"_high{n}"),
            min_by(axis, "_rank").alias(f"_member{n}"),
        )
    ]


def _z_order_key(axes: Point) -> Column:
    """Return a Z-order sort key, which interleaves coordinate bits to preserve spatial locality.

    Parsing binary digits as octal places them on every third bit, leaving room for three axes.
    """

    def interleave_bits(unit: float) -> Column:
        binary_strings = (
            F.bin(pmod(floor(axis / unit), lit(2**_Z_BITS))) for axis in axes
        )
        spread_bits = (conv(bits, 8, 10).cast("long") for bits in binary_strings)
        return reduce(add, (shiftleft(value, n) for n, value in enumerate(spread_bits)))

    return struct(interleave_bits(_Z_UNIT_M), interleave_bits(_Z_UNIT_M / 2**_Z_BITS))
