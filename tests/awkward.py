"""Generate a small version of every input table, filled with edge-case values.

All names, addresses and corrupted strings here are synthetic test data.
"""

import csv
import io
import json
from math import inf, nan
from pathlib import Path
from random import Random

from roadlens import schemas
from roadlens.functions.text import NULL_TOKENS
from tests.support import write_input

LARGE_INT = 2**40

DATES = ["2022-01-31", "1/2/2022", "01/02/2022", "2022-9-11", "2022-10-05", "3/12/2022"]
EDGE_CASE_DATES = [
    *(None, "", "31/02/2022", "2022-13-01", "2022-01-31 ", "2022-01-31\n", "22-01-31"),
    *(
        "0000-01-01",
        "1500-03-01",
        "2024-02-29",
        "2022-06-30",
        "2022-01-31T10",
        "２０２２-01-31",
    ),
]
TIMES = [
    "23:00",
    "23:00:41",
    "0:00",
    "00:30:00.5",
    "1",
    "01:00",
    "3:01",
    "5:02",
    "+8:+5",
]
EDGE_CASE_TIMES = [
    *(None, "N/A", "s/d", "24:00", "7:", ":5", "8:60", "-1", " 8", "a:b"),
    *("1234567890", "999999999:1"),
]
EDGE_CASE_SPEEDS = [0.0, -1.0, nan, -inf, None]
AVENUES = [
    "Av. Ñandú",
    "av. ñandú ",
    "Camino",
    "\xa0Camino\t",
    'La "Vía", sur',
    "NO",
    None,
]
CROSS_STREETS = ["Ceibo", " ceibo", "Tala", "Molle", "Pitanga", " ", "", None]
POSITIONS = [
    *(
        (-34.8976, -56.1791),
        (-34.8976, -56.1791),
        (-34.9, -56.18),
        (-34.9035, -56.1791),
    ),
    *(
        (-34.91, -56.17),
        (-34.8341, -56.125),
        (0.0, 0.0),
        (-0.0, 0.0),
        (None, -56.2),
        (nan, inf),
    ),
    *((95.0, 10.0), (89.999, 179.9), (89.999, -179.9)),
]
PLACES = [
    *("Ceibo esq. Tala", "CEIBO ESQ, Molle esq. Tala / 12.5", "Ruta 5 / -3."),
    *("a|b||c", "Av. Ñandú"),
    *(
        "dos\nlíneas esq. \r\ntres",
        "\t",
        "x" * 3000,
        "😀 esq. ｚ",
        "ｚ",
        "fin\\",
        "SIN DATOS",
        None,
    ),
]
CRASH_POSITIONS = [
    *((575000.0 + 30 * n, 6138000.0 + 40 * n) for n in range(8)),
    *(
        (575020.5, 6137400.0),
        (580000.0, 6145000.0),
        (590000.0, 6150000.0),
        (0.0, 0.0),
        (1e6, 1e7),
    ),
    *((None, 6138000.0), (nan, nan), (-1.0, 6138000.0), (575000.0, inf)),
]
OUTCOMES = [
    *("HERIDO LEVE", " HERIDO GRAVE", "HERIDO GRAVE"),
    *("FALLECIDO EN EN LUGAR\xa0", "fallecido", None),
]
ANSWERS = ["SI", "No", "NO ", "\t", *NULL_TOKENS[:5]]
RESOURCE_NAMES = [
    *(
        "Conteo Enero 2022",
        "conteo enero 2022",
        "ene-2022 a mar-2022",
        "Tiene_2021",
        "2019 a 2021",
    ),
    *(
        "ene 2020 feb 2020 mar 2023",
        "dic-0000 2018",
        "0001-9999",
        "Año 😀 202212",
        "2020",
    ),
    *("léeme", None),
]


def write_edge_case_tables(folder: Path) -> None:
    rng = Random(7)
    speeds = _sensor_rows(
        rng, "v", "enero_2022", "SETIEMBRE 2022", "mayo2022", "marzo", "x"
    )
    counts = _sensor_rows(
        rng, "c", "2022_enero", "septiembre_2021_2022", "marzo", "x", "junio"
    )
    reissues = _sensor_rows(rng, "c", "marzo", "mayo_2022", "x")
    injuries = [_injury_row(rng) for _ in range(300)]
    write_input(folder, schemas.SPEED_READINGS, speeds)
    write_input(folder, schemas.VEHICLE_COUNTS, counts)
    write_input(folder, schemas.COUNT_REISSUES, reissues)
    write_input(folder, schemas.CRASH_INJURIES, injuries + injuries[:40])
    write_input(folder, schemas.FEED_LINES, _feed_lines(speeds, counts, injuries))
    _write_catalog(rng, folder)


def _sample_value(rng: Random, typical_values: list, edge_cases: list) -> object:
    return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)


def _sensor_rows(rng: Random, prefix: str, *file_stems: str) -> list[dict]:
    rows = []
    for _ in range(2500):
        index = rng.randrange(len(POSITIONS))
        latitude, longitude = _sample_value(rng, [POSITIONS[index]], [(None, None)])
        rows.append(
            {
                "cod_detector": _sample_value(rng, [LARGE_INT * (index - 2)], [None]),
                "id_carril": _sample_value(rng, [1], [2, None]),
                "fecha": _sample_value(rng, DATES, EDGE_CASE_DATES),
                "hora": _sample_value(rng, TIMES, EDGE_CASE_TIMES),
                "dsc_avenida": rng.choice(
                    [AVENUES[index // 2], AVENUES[(index + 1) // 2]]
                ),
                "dsc_int_anterior": CROSS_STREETS[index % len(CROSS_STREETS)],
                "dsc_int_siguiente": CROSS_STREETS[(index + 1) % len(CROSS_STREETS)],
                "latitud": latitude,
                "longitud": longitude,
                "velocidad": _sample_value(
                    rng, [5.0, 12.5, 60.0, 70.0 + index], EDGE_CASE_SPEEDS
                ),
                "volume": _sample_value(rng, [9_000 * index, 40_000], [0, -1, None]),
                "volumen_hora": rng.choice([0.0, 12.0, 36.5, nan, None]),
                "archivo": f"{prefix}_{rng.choice(file_stems)}.csv",
            }
        )
    return rows + [rows[0]] * 1200


def _injury_row(rng: Random) -> dict:
    x, y = rng.choice(CRASH_POSITIONS)
    return {
        "fecha": _sample_value(rng, DATES, EDGE_CASE_DATES),
        "hora": _sample_value(rng, TIMES, EDGE_CASE_TIMES),
        "edad": rng.choice([0, 9, 10, 119, 120, -1, 999, None]),
        "rol": rng.choice(["PEATON", " PEATON ", "Peatón", " ", None]),
        "calle": rng.choice(PLACES),
        "zona": rng.choice(["URBANA", "COSTA", None]),
        "tipo_resultado": rng.choice(OUTCOMES),
        "tipo_siniestro": rng.choice(["CAÍDA", "CHO\x07QUE", " ", None]),
        "usa_cinturon": rng.choice(ANSWERS),
        "usa_casco": rng.choice(ANSWERS),
        "sexo": rng.choice(["F", "F ", None]),
        "novedad": rng.choice([LARGE_INT, 1, 2, rng.randrange(200), None]),
        "tipo_vehiculo": rng.choice(["MOTO", "TREN", None]),
        "x": x,
        "y": y,
        "archivo": rng.choice(["anual.csv", "complemento.csv"]),
    }


def _csv_lines(
    rows: list[dict], columns: list[str], header: str | None = None
) -> list[str]:
    buffer = io.StringIO()
    single_line_rows = [row for row in rows if "\\n" not in repr(row)]
    csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator="\n"
    ).writerows(single_line_rows)
    return [header or ",".join(columns), *buffer.getvalue().split("\n")]


def _feed_lines(
    speeds: list[dict], counts: list[dict], injuries: list[dict]
) -> list[dict]:
    sensor_columns = list(speeds[0])
    header = "cod_detector,velocidad,fecha"
    lines_by_path = {
        "velocidad_promedio/enero 2022.csv": _csv_lines(speeds[:400], sensor_columns),
        "velocidad_promedio/_año: 100%+[1].csv": [
            *(header, header, "1,2,a\rb", "   ", "7", "7,", "+8, .5 ,x,extra"),
            *(
                "9223372036854775808,1e3",
                "1.0,Infinity",
                '"1","N/A",""',
                f"\t1,{'9' * 400}",
            ),
        ],
        "velocidad_promedio/.oculto.csv": ["", header, "1,2,3"],
        "velocidad_promedio/doble.csv": ["fecha, Fecha", "1,2"],
        "velocidad_promedio/solo.csv": [header],
        "velocidad_promedio/roto.csv.gz": ["not compressed at all"],
        "conteo_vehicular/ENERO_2022.csv": _csv_lines(
            counts[:400], sensor_columns[::-1]
        ),
        "conteo_vehicular/mayo_2022.csv": ["PK\x03\x04", "1,2"],
        "conteo_vehicular/copia.CSV": [header, "1,2,3"],
        "conteo_vehicular/alias.csv": ["Tipo de siniestro,volume", "x,3"],
        "lesionados_en_siniestros/anual.csv": _csv_lines(
            injuries,
            [
                "fecha",
                "tipo_resultado",
                "usa_cinturon",
                "calle",
                "y",
                "x",
                "edad",
                "hora",
            ],
            '\ufeff"Fecha",Tipo de Resultado,Usa cinturi\ufffdn,Calle,Y, X ,"Edad",Hora,"a,""b"""',
        ),
        "lesionados_en_siniestros/choque.csv": ["Día de la semana,dia_semana", "a,b"],
        "otra carpeta/multas.csv": [header, "1,2,3"],
    }
    return [
        {"file_path": path, "line_no": LARGE_INT * (index - 3), "line_text": line}
        for path, lines in lines_by_path.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def _write_catalog(rng: Random, folder: Path) -> None:
    date_bounds = [
        "2022-01",
        "2022",
        "2019-02",
        "2023-12",
        "2022-13",
        "22",
        "0000",
        None,
    ]
    url_suffixes = ("x.CSV?v=1.2", "x.tar.gz#a.b", "v1.0/x", "x", "")
    urls = [f"https://a.example/{suffix}" for suffix in url_suffixes]
    date_windows = [None] * 60 + [
        {"start": start, "end": end} for start in date_bounds for end in date_bounds
    ]
    formats = ["CSV", "csv zip", "..json.", " . ", "\u00a0", "", None]

    def make_response() -> str:
        resources = [
            {
                "name": name,
                "format": rng.choice(formats),
                "url": rng.choice([*urls, None]),
            }
            for name in rng.choices(RESOURCE_NAMES, k=rng.choice([1, 2, 12]))
        ]
        return json.dumps(
            {"result": {"resources": [*resources, {}, None, 7]}}, indent=1
        )

    malformed_responses = [
        None,
        "",
        "<html>",
        "[]",
        '{"result": {"resources": {}}}',
        make_response()[:-2],
    ]
    malformed_responses += [
        make_response() + " x",
        make_response().replace('"', "'"),
        f"[{make_response()}]",
    ]
    responses = [make_response() for _ in range(20)] + malformed_responses
    datasets = [
        {
            "dataset_key": LARGE_INT + n,
            "config_id": n % 3,
            "title": "conteo",
            "dataset_id": f"d{n % 30}",
            "date_window": rng.choice(date_windows),
        }
        for n in range(40)
    ]
    etags = ['"a"', '"A"', '"a"\n', "", None]
    remote_metadata = [(10, '"a"'), (0, '"b"'), (None, ""), (12, None)]
    remote_files = [
        {"url": url, "size_bytes": size, "etag": etag}
        for url, (size, etag) in zip(urls, remote_metadata, strict=False)
    ]
    local_files = [
        {
            "dataset_key": LARGE_INT + n,
            "file_name": name,
            "size_bytes": 10,
            "etag": rng.choice(etags),
        }
        for n in range(41)
        for name in (
            f"conteo_enero_2022{extension}"
            for extension in (".csv", ".zip", ".json", "")
        )
    ]
    response_rows = [
        {"dataset_id": f"d{n}", "response_json": body}
        for n, body in enumerate(responses)
    ]
    write_input(folder, schemas.CATALOG_DATASETS, datasets)
    write_input(folder, schemas.CATALOG_RESPONSES, response_rows)
    write_input(folder, schemas.REMOTE_FILES, remote_files)
    write_input(folder, schemas.LOCAL_FILES, local_files)
