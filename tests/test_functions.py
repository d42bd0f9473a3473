import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct
from roadlens.functions import csv_cells, file_names, geo, numeric, temporal, text


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return apply


def test_parse_date_requires_valid_date_and_full_match(outcomes):
    march_5 = dict.fromkeys(
        ["2022-03-05", "2022-3-5", "05/03/2022", "5/3/2022"], date(2022, 3, 5)
    )
    invalid = [
        "31/02/2022",
        "2022/03/05",
        "20220305",
        " 2022-03-05",
        "2022-03-05\n",
        "0000-01-01",
    ]
    expected = march_5 | dict.fromkeys([*invalid, None])
    assert outcomes(temporal.parse_date, expected) == expected


def test_hour_and_minute_default_to_zero_only_without_colon(outcomes):
    expected = {
        "08:35:59": [8, 35],
        "7": [7, 0],
        "-1:+61": [-1, 61],
        "7:": [7, None],
        "ab:cd": [None, None],
        "8: 5": [8, None],
        "1234567890": [0, 0],
        "abc": [0, 0],
        None: [0, 0],
    }

    def parse_hour_and_minute(col):
        return array(temporal.parse_hour(col), temporal.parse_minute(col))

    assert outcomes(parse_hour_and_minute, expected) == expected


def test_local_timestamps_ignore_daylight_saving(outcomes):
    dst_start_date = date(2022, 9, 11)

    def build_timestamp_and_duration(day):
        start, end = (
            temporal.make_local_timestamp(d, lit(0), 30) for d in (day - 1, day + 1)
        )
        timestamp = temporal.make_local_timestamp(day, lit(0), 30)
        return struct(timestamp, temporal.minutes_between(start, end))

    actual = outcomes(build_timestamp_and_duration, [dst_start_date], "date")
    assert tuple(actual[dst_start_date]) == (datetime(2022, 9, 11, 0, 30), 2 * 24 * 60)


def test_file_period_uses_earliest_month_and_last_year(outcomes):
    expected = {
        "2022-conteo-OCTUBRE.csv": 202210,
        "setiembre_2021_2022.csv": 202209,
        "diciembre_a_enero_2022": 202201,
        "obras_mayores_20221": 202205,
        "marzo.csv": 3,
        "ajustes_2022.csv": None,
    }
    assert outcomes(file_names.period_of_file, expected) == expected


def test_null_tokens_match_exactly(outcomes):
    unchanged = {value: value for value in ("No", "NO ", "  SIN DATOS", " ")}
    expected = unchanged | dict.fromkeys(("NO", " NO", " SIN DATOS ", ""))
    assert outcomes(text.without_null_tokens, expected) == expected


def test_strip_trims_unicode_whitespace_in_linear_time(outcomes):
    long_text = "a" + " " * 200_000 + "b"
    expected = {
        "\t\xa0a b\N{EM SPACE}\n": "a b",
        "\x85": "",
        f" {long_text} ": long_text,
    }
    assert outcomes(text.strip, expected) == expected


def test_printable_trims_before_removing_control_characters(outcomes):
    expected = {" a\tb\n": "ab", "\x07 a": " a", " \x00 ": "", "a \t\x07\t ": "a "}
    assert outcomes(text.printable, expected) == expected


def test_non_finite_numbers_become_null(outcomes):
    actual = outcomes(
        numeric.finite, [math.nan, math.inf, -math.inf, -1.0, 1e308], "double"
    )
    assert [value for value in actual.values() if value is not None] == [-1.0, 1e308]


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "bigint",
            {" -7 ": -7, "+08": 8},
            ["1.0", "1e3", "\t1", "9223372036854775808", "N/A"],
        ),
        (
            "double",
            {" -.5": -0.5, "3.": 3.0},
            ["1,5", "NaN", "Infinity", "1d", "0x1", "9" * 400],
        ),
    ],
)
def test_numeric_parsing_accepts_only_plain_decimals(outcomes, kind, good, bad):
    expected = good | dict.fromkeys(bad)
    assert outcomes(lambda col: csv_cells.parse_cell(col, kind), expected) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\ñ', max_size=5), min_size=1, max_size=5), min_size=30
    )
)
def test_split_cells_round_trips_csv_quoting(outcomes, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    expected = dict(zip(buffer.getvalue().splitlines(), rows, strict=True))
    assert outcomes(lambda line: csv_cells.split_cells(line, 5), expected) == expected


def test_split_cells_handles_very_long_quoted_field(outcomes):
    line = '1,"' + 'a"",' * 50_000 + '",2'
    cells = outcomes(lambda col: csv_cells.split_cells(col, 9), [line])[line]
    assert cells == ["1", 'a",' * 50_000, "2"]


def test_header_normalization_strips_accents_from_only_six_letters(outcomes):
    expected = {"\N{BYTE ORDER MARK} Año  Güe ": "ano__güe", "VEHÍCULO": "vehiculo"}
    assert outcomes(csv_cells.column_name, expected) == expected


def _to_utm(latitude, longitude):
    """Project to UTM using Snyder's series (USGS Professional Paper 1395) as an independent check."""
    a, k0, e2 = 6378137, 0.9996, 0.00669437999014
    phi, ep2 = math.radians(latitude), e2 / (1 - e2)
    normal = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    d = math.radians(longitude + 57) * math.cos(phi)
    steps = 20_000
    curvature = (
        (1 - e2 * math.sin(phi * (n + 0.5) / steps) ** 2) ** -1.5 for n in range(steps)
    )
    meridian = a * (1 - e2) * phi / steps * math.fsum(curvature)
    east = (
        d
        + (1 - t + c) * d**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * d**5 / 120
    )
    north = (
        d**2 / 2
        + (5 - t + 9 * c + 4 * c * c) * d**4 / 24
        + (61 - 58 * t + t * t) * d**6 / 720
    )
    return 5e5 + k0 * normal * east, 1e7 + k0 * (
        meridian + normal * math.tan(phi) * north
    )


def test_inverse_projection_is_accurate_to_a_tenth_of_a_millimetre(spark):
    points = [
        (lat, lon) for lat in (-0.5, -34.9, -70.0) for lon in (-58.2, -57.0, -56.1)
    ]
    df = spark.createDataFrame(
        [_to_utm(*point) for point in points], "x double, y double"
    )
    for row, point in zip(geo.with_lat_lon(df).collect(), points, strict=True):
        assert (row.latitud, row.longitud) == pytest.approx(point, abs=1e-9)


def test_invalid_utm_coordinates_give_null_lat_lon(spark):
    points = [
        (575000.0, 6138000.0),
        (0.0, 0.0),
        (-1.0, 6e6),
        (5e5, None),
        (math.nan, 6e6),
    ]
    rows = geo.with_lat_lon(
        spark.createDataFrame(points, "x double, y double")
    ).collect()
    assert rows[0][2:] == pytest.approx((-34.8976471, -56.1791277), abs=1e-7)
    assert rows[1].latitud < -85
    assert [row[2:] for row in rows[2:]] == [(None, None)] * 3


def test_haversine_matches_known_distances(outcomes):
    def distance_from_origin(latitude):
        return F.round(geo.haversine_m([latitude, lit(0.0)], [lit(0.0), lit(0.0)]), 3)

    expected = {0.0: 0.0, 1.0: 111_194.927, 180.0: 20_015_086.796, None: None}
    assert outcomes(distance_from_origin, expected, "double") == expected
