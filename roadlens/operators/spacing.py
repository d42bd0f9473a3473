"""Distributed greedy selection of sites with a minimum spacing, matching the sequential result.

Each pass partitions the map into tiles, and each tile processes its top undecided candidates. A
candidate is selected only when every higher-ranked neighbour is known to be rejected, so selections
are final. Candidates near a selected site are dropped, and the rest carry over to the next pass.
"""

from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from roadlens.functions.geo import CoordinateSpace
from roadlens.operators.grid import TOLERANCE_M, grid_cell_id, join_within_radius
from roadlens.sources.scratch import pin

# Small enough to split a city into dozens of tiles, and large enough that most selections do not
# depend on another tile.
_RADII_PER_TILE = 6
# Maximum candidates per tile per pass. Spark applies limits of up to 1,000 before the shuffle.
TILE_BATCH_SIZE = 1000


def select_spaced_sites(
    candidates: DataFrame, key: str, score: str, space: CoordinateSpace, radius: float
) -> DataFrame:
    """Add `served_by`, the `key` of the top-ranked selected site within `radius`.

    Candidates are ranked by `score` descending, then by their unique integer `key`. Each is
    selected unless a previously selected site lies within `radius`, inclusive. A selected candidate
    gets its own key.
    """
    candidates = pin(candidates)
    undecided = candidates.select(key, score, *space.columns)
    selected_dfs = [undecided.limit(0)]
    while not undecided.isEmpty():
        # Shift the grid by half a tile on alternate passes so a boundary does not keep two nearby
        # sites in different tiles.
        tiles = assign_tiles(
            undecided, key, score, space, radius, shift=len(selected_dfs) % 2 / 2
        )
        selected_dfs.append(
            pin(_select_local_winners(tiles, undecided.schema, space.chord(radius)))
        )
        # Selected sites are spaced apart, so each candidate matches only a few of them.
        covered = join_within_radius(undecided, selected_dfs[-1], space, radius)
        undecided = pin(undecided.join(covered.select(key), key, "left_anti"))

    site = col("site")
    best_site = F.min(struct(-site[score], site[key].alias(key)))[key]
    return (
        join_within_radius(
            candidates, reduce(DataFrame.union, selected_dfs), space, radius
        )
        .groupBy(*candidates.columns)
        .agg(best_site.alias("served_by"))
    )


def assign_tiles(
    candidates: DataFrame,
    key: str,
    score: str,
    space: CoordinateSpace,
    radius: float,
    shift: float = 0,
) -> DataFrame:
    """Return the top candidates in and around each `_tile`, with their rank in it as `_turn`."""
    margin = space.chord(radius) + TOLERANCE_M
    tile_size = _RADII_PER_TILE * max(margin, 1.0)
    axes = [axis + shift * tile_size for axis in space.axes(space.position())]
    axis_columns = [col("_axes")[n] for n in range(len(axes))]
    corners = product(*((axis - margin, axis + margin) for axis in axis_columns))
    tile_ids = array_distinct(
        array(*(grid_cell_id(corner, tile_size) for corner in corners))
    )
    rank = row_number().over(Window.partitionBy("_tile").orderBy(desc(score), key))
    return (
        candidates.withColumn("_axes", array(*axes))
        .withColumn("_tile", explode(tile_ids))
        .withColumns(
            {
                "_at_home": col("_tile") == grid_cell_id(axis_columns, tile_size),
                "_turn": rank,
            }
        )
        .where(col("_turn") <= TILE_BATCH_SIZE)
    )


def _select_local_winners(
    tiles: DataFrame, schema: StructType, chord: float
) -> DataFrame:
    """Return the candidates that their own tile can select independently of all other tiles."""
    inner_radius = chord - TOLERANCE_M
    outer_radius = chord + TOLERANCE_M

    # Nested so that it is pickled by value and the executors do not need to import this package.
    def select_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("_turn")
        positions = np.stack(tile["_axes"])
        selected, rejected = np.zeros((2, len(tile)), bool)
        for n, is_in_tile in enumerate(tile["_at_home"]):
            distances = np.linalg.norm(positions[:n] - positions[n], axis=1)
            rejected[n] = selected[:n][distances < inner_radius].any()
            selected[n] = is_in_tile and rejected[:n][distances <= outer_radius].all()
        return tile.loc[selected, schema.names]

    return tiles.groupBy("_tile").applyInPandas(select_in_tile, schema)
