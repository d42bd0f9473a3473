"""Test the spatial operators against brute-force pairwise reference implementations."""

import numpy as np
import pandas as pd
import pytest

from roadlens.functions.geo import EARTH_RADIUS_M, GLOBE, PLANE
from roadlens.operators.density import with_dbscan_clusters
from roadlens.operators.grid import join_within_radius
from roadlens.operators.nearest import DENSE_CELL_THRESHOLD, nearest
from roadlens.operators.spacing import (
    TILE_BATCH_SIZE,
    assign_tiles,
    select_spaced_sites,
)
from roadlens.sources.scratch import pin
from tests.support import as_tuples

TOWN_CENTRE = (-34.9, -56.2)


def sample_positions(seed, *blobs):
    """Sample positions from Gaussian blobs, each given as (centre, standard deviation, count)."""
    rng = np.random.default_rng(seed)
    return np.vstack(
        [rng.normal(centre, stddev, (n, 2)) for centre, stddev, n in blobs]
    )


def sample_global_positions(seed, num_dense):
    """Sample a town with a dense centre, the antimeridian, the pole, and latitudes beyond 90."""
    edge_cases = [
        ((0, 180), 0.004, 25),
        ((0, -180), 0.004, 25),
        ((90, 0), (0.004, 90), 25),
    ]
    return sample_positions(
        seed,
        (TOWN_CENTRE, 0.0003, num_dense),
        (TOWN_CENTRE, 0.03, 150),
        *edge_cases,
        ((0, 0), 40, 15)
    )


def make_positions_df(spark, positions, space, **columns):
    pdf = pd.DataFrame(positions, columns=space.columns).assign(**columns)
    return pin(spark.createDataFrame(pdf))


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a.T[:, :, None]), np.radians(
        b.T[:, None, :]
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("radius", [500, None])
def test_nearest_handles_dense_and_duplicate_sites(cluster, radius):
    points = sample_global_positions(1, 200)
    sites = sample_global_positions(2, 20 * DENSE_CELL_THRESHOLD)
    sites = np.vstack([sites, sites[::3]])
    result_df = nearest(
        make_positions_df(cluster, points, GLOBE, point=range(len(points))),
        make_positions_df(cluster, sites, GLOBE, site=range(len(sites))),
        "site",
        GLOBE,
        radius,
    )
    distances = haversine_metres(points, sites)
    expected = [
        (i, row.argmin() if radius is None or row.min() <= radius else None)
        for i, row in enumerate(distances)
    ]
    assert as_tuples(result_df.select("point", "site")) == expected


def test_nearest_uses_inclusive_radius_and_breaks_ties_by_lowest_key(spark):
    points_df = make_positions_df(
        spark, [(0.0, 0.0), (30.0, 90.001)], PLANE, point=[1, 2]
    )
    sites_df = make_positions_df(
        spark, [(30.0, 40.0), (-50.0, 0.0)], PLANE, site=[9, 4]
    )
    result_df = nearest(points_df, sites_df, "site", PLANE, 50).select(
        "point", "site", "distance"
    )
    assert as_tuples(result_df) == [(1, 4, 50.0), (2, None, None)]


@pytest.mark.parametrize("radius", [500, None])
def test_nearest_keeps_points_when_sites_are_empty(spark, radius):
    points_df = make_positions_df(spark, [TOWN_CENTRE], GLOBE, site=[1])
    result_df = nearest(
        points_df.drop("site"), points_df.limit(0), "site", GLOBE, radius
    )
    assert as_tuples(result_df) == [(*TOWN_CENTRE, None, None)]


@pytest.mark.parametrize("radius", [1, 500, 3e7])
def test_radius_join_returns_each_pair_exactly_once(spark, radius):
    positions = sample_global_positions(3, 40)
    df = make_positions_df(spark, positions, GLOBE, name=range(len(positions)))
    result_df = join_within_radius(df, df, GLOBE, radius).selectExpr(
        "name", "site.name AS other"
    )
    expected = np.argwhere(haversine_metres(positions, positions) <= radius)
    assert as_tuples(result_df) == list(map(tuple, expected))


def test_density_clusters_match_reference_dbscan(spark):
    blobs = sample_positions(4, ((0, 0), 6, 900), ((85, 0), 6, 900), ((0, 0), 500, 700))
    chain = [(3000 + 50.0 * i, -70.0) for i in range(60)]
    positions = np.array(sorted(map(tuple, [*blobs, *chain])))
    weights = np.where(positions[:, 0] >= 3000, 4, np.arange(len(positions)) % 3 + 1)

    distances = np.linalg.norm(positions[:, None] - positions, axis=2)
    is_core = (distances <= 50) @ weights >= 10
    reachable = (distances <= 50) & is_core
    labels = np.arange(len(positions))
    for _ in range(len(chain) + 40):
        labels = np.where(
            is_core, np.where(reachable, labels, len(labels)).min(axis=1), labels
        )
    nearest_core = np.where(reachable, distances, np.inf).argmin(axis=1)
    expected = np.where(reachable.any(axis=1), labels[nearest_core], -1)

    sites_df = make_positions_df(spark, positions, PLANE, weight=weights)
    actual = sorted(with_dbscan_clusters(sites_df, "weight", 50, 10).collect())
    assert [row.is_core for row in actual] == list(is_core)
    assert [row.cluster is None for row in actual] == list(expected == -1)
    label_pairs = set(zip((row.cluster for row in actual), expected, strict=True))
    assert (
        len(label_pairs) == len(set(expected)) == len({row.cluster for row in actual})
    )


def test_spaced_sites_match_sequential_greedy_selection(spark):
    # Cover a road with decreasing scores across several tiles, and a dense area that exceeds one batch.
    road = np.array([(-34.0, -56 + 0.007 * i) for i in range(300)])
    positions = np.vstack([road, sample_global_positions(5, TILE_BATCH_SIZE + 200)])
    scores = np.random.default_rng(6).integers(0, 50, len(positions)).astype(float)
    scores[: len(road)] = np.linspace(49, 1, len(road))

    within_radius = haversine_metres(positions, positions) <= 1000
    selected = []
    expected = {}
    for i in np.argsort(-scores, kind="stable"):
        expected[i] = next((site for site in selected if within_radius[i, site]), i)
        if expected[i] == i:
            selected.append(i)

    candidates_df = make_positions_df(
        spark, positions, GLOBE, code=range(len(positions)), score=scores
    )
    result_df = select_spaced_sites(candidates_df, "code", "score", GLOBE, 1000).select(
        "code", "served_by"
    )
    assert dict(result_df.collect()) == expected


def test_single_city_candidates_are_distributed_across_many_tiles(spark):
    positions = np.random.default_rng(7).uniform(
        (-34.93, -56.3), (-34.78, -56.05), (2000, 2)
    )
    candidates_df = make_positions_df(
        spark, positions, GLOBE, code=range(len(positions)), score=1.0
    )
    home_tile_df = assign_tiles(candidates_df, "code", "score", GLOBE, 1000).where(
        "_at_home"
    )
    tile_sizes = [size for _, size in home_tile_df.groupBy("_tile").count().collect()]
    assert (
        sum(tile_sizes) == len(positions)
        and len(tile_sizes) >= 20
        and max(tile_sizes) < len(positions) / 7
    )
