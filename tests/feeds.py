"""Test feeds for incremental load tests."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq

from roadlens import schemas
from tests.support import write_input

MONTHS = {"marzo": 3, "mayo": 5, "agosto": 8}


def reading(detector_code, month, day=5, file="", **overrides):
    """Build a raw sensor row. Detector 30 is located at the synthetic crashes at x = 575,000."""
    return {
        "cod_detector": detector_code,
        "id_carril": 1,
        "fecha": f"2022-{MONTHS[month]}-{day}",
        "hora": "8:00",
        "dsc_avenida": f"Avenida {detector_code}",
        "latitud": -34.9 + (detector_code - 30) / 100,
        "longitud": -56.18,
        "archivo": f"{month}{file}_2022.csv",
    } | overrides


def make_crash_row(crash_date, street, x):
    return {
        "fecha": crash_date,
        "calle": street,
        "x": x,
        "y": 6_137_700.0,
        "archivo": "2022.csv",
    }


def write_small_feeds(folder):
    """Write small feeds whose second half-year adds a detector code, date and street that sort first."""
    keys = [(20, "marzo"), (30, "marzo"), (40, "marzo"), (30, "mayo"), (10, "agosto")]
    speeds = [reading(*key, velocidad=float(key[0])) for key in keys]
    speeds.append(reading(20, "agosto", velocidad=20.0, fecha="2022-1-1"))
    counts = [
        reading(20, "marzo", file="_b", volume=2),
        reading(30, "marzo", volume=3),
        reading(40, "marzo", volume=4),
        reading(10, "agosto", volume=1),
    ]
    reissues = [reading(30, "marzo", volume=300), reading(30, "mayo", volume=5000)]
    reissues.append(reading(5, "mayo", day=6, volume=9))
    crashes = [
        make_crash_row("2022-3-5", "Tala", 575_000.0),
        make_crash_row("2022-8-5", "Aromo", 575_010.0),
    ]
    write_input(folder, schemas.SPEED_READINGS, speeds)
    write_input(folder, schemas.VEHICLE_COUNTS, counts)
    write_input(folder, schemas.COUNT_REISSUES, reissues)
    write_input(folder, schemas.CRASH_INJURIES, crashes)


def write_current_feeds(sample_dir, folder):
    """Copy the sample feeds, replacing superseded count files with their reissues."""
    for source in Path(sample_dir).glob("*.parquet"):
        shutil.copyfile(source, folder / source.name)
    counts, reissues = (
        pq.read_table(folder / f"{table.name}.parquet").to_pylist()
        for table in (schemas.VEHICLE_COUNTS, schemas.COUNT_REISSUES)
    )
    # Superseded rows get a file name with no month, so they reach the dimensions but not the fact.
    overrides_by_file = {
        row["archivo"]: {"archivo": "replaced.csv"} for row in reissues
    }
    current_counts = [
        row | overrides_by_file.get(row["archivo"], {}) for row in counts
    ] + reissues
    write_input(folder, schemas.VEHICLE_COUNTS, current_counts)
