"""Map projection and distances."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    col,
    cos,
    cosh,
    degrees,
    hypot,
    lit,
    nanvl,
    radians,
    rint,
    sin,
    sinh,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0

# The WGS84 ellipsoid, and the grid of UTM zone 21 south (EPSG:32721).
_SEMI_MAJOR_AXIS_M = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_GRID_SCALE = 0.9996
_FALSE_EASTING_M = 500_000.0
_FALSE_NORTHING_M = 10_000_000.0
CENTRAL_MERIDIAN = -57.0

# Krüger's inverse series to fourth order in the third flattening, good to a few micrometres
# (Karney, "Transverse Mercator with an accuracy of a few nanometers", 2011).
_N = _FLATTENING / (2 - _FLATTENING)
_GRID_RADIUS_M = (
    _GRID_SCALE * _SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_UTM_TO_SPHERE_COEFFS = {
    2: _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    4: _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    6: 17 * _N**3 / 480 - 37 * _N**4 / 840,
    8: 4397 * _N**4 / 161280,
}
_SPHERE_TO_LATITUDE_COEFFS = {
    2: 2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    4: 7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    6: 56 * _N**3 / 15 - 136 * _N**4 / 35,
    8: 4279 * _N**4 / 630,
}

Point = Sequence[Column]


def is_valid_utm(x: Column, y: Column) -> Column:
    """Whether a position in metres can be converted to degrees."""
    return x.between(0, 2 * _FALSE_EASTING_M) & y.between(0, _FALSE_NORTHING_M)


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Whether degrees lie on the globe, and not at (0, 0), which a sensor without a fix sends."""
    on_globe = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(on_globe & ((latitude != 0) | (longitude != 0)), lit(False))


def with_lat_lon(
    rows: DataFrame, central_meridian: float = CENTRAL_MERIDIAN
) -> DataFrame:
    """Add `latitud` and `longitud` for the southern UTM position in `x` and `y`.

    Both are null off the grid. Each step is a projection of its own, because as one expression the
    series would repeat its arguments hundreds of times.
    """
    x, y, north, east, conformal = map(col, ("x", "y", "_north", "_east", "_conformal"))
    usable = is_valid_utm(x, y)
    scaled = {
        "_north": when(usable, (y - _FALSE_NORTHING_M) / _GRID_RADIUS_M),
        "_east": when(usable, (x - _FALSE_EASTING_M) / _GRID_RADIUS_M),
    }
    on_sphere = {
        "_north": north
        - _sum_series(_UTM_TO_SPHERE_COEFFS, lambda k: sin(k * north) * cosh(k * east)),
        "_east": east
        - _sum_series(_UTM_TO_SPHERE_COEFFS, lambda k: cos(k * north) * sinh(k * east)),
    }
    latitude = conformal + _sum_series(
        _SPHERE_TO_LATITUDE_COEFFS, lambda k: sin(k * conformal)
    )
    longitude = central_meridian + degrees(atan2(sinh(east), cos(north)))
    return (
        rows.withColumns(scaled)
        .withColumns(on_sphere)
        .withColumn("_conformal", atan2(sin(north), hypot(sinh(east), cos(north))))
        .withColumns(
            {
                "latitud": degrees(latitude),
                "longitud": longitude - 360 * rint(longitude / 360),
            }
        )
        .drop("_north", "_east", "_conformal")
    )


def _sum_series(
    coefficients: dict[int, float], term: Callable[[int], Column]
) -> Column:
    return reduce(
        add, (weight * term(multiple) for multiple, weight in coefficients.items())
    )


def haversine_m(a: Point, b: Point) -> Column:
    """Great-circle metres between two (latitude, longitude) pairs in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (*a, *b))
    across = sin((lat_b - lat_a) / 2)
    along = sin((lon_b - lon_a) / 2)
    half_chord = sqrt(
        F.abs(across * across + cos(lat_a) * cos(lat_b) * (along * along))
    )
    # Floating-point error can push antipodes just past 1, where the arc sine is NaN.
    return 2 * EARTH_RADIUS_M * nanvl(asin(half_chord), lit(math.pi / 2))


def euclidean(a: Point, b: Point) -> Column:
    steps = [q - p for p, q in zip(a, b, strict=True)]
    return sqrt(reduce(add, (step * step for step in steps)))


def _to_ecef(position: Point) -> Point:
    latitude, longitude = map(radians, position)
    ring = EARTH_RADIUS_M * cos(latitude)
    return ring * cos(longitude), ring * sin(longitude), EARTH_RADIUS_M * sin(latitude)


def _arc_to_chord(metres: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


@dataclass(frozen=True)
class CoordinateSpace:
    """Where the spatial operators find a position and how they measure from it.

    They index by `axes`, Cartesian metres in which a straight line of `chord(d)` stands for a true
    `distance` of d. On the globe that takes three axes and needs no special case for the poles or
    the antimeridian.
    """

    columns: tuple[str, str]
    distance: Callable[[Point, Point], Column]
    axes: Callable[[Point], Point]
    chord: Callable[[float], float]

    def position(self, prefix: str = "") -> Point:
        return [col(prefix + name) for name in self.columns]


GLOBE = CoordinateSpace(("latitud", "longitud"), haversine_m, _to_ecef, _arc_to_chord)
PLANE = CoordinateSpace(("x", "y"), euclidean, tuple, float)
