"""Tests for incremental refresh after feed files are added, changed or deleted."""

import logging
import os

import pytest

from roadlens import schemas
from roadlens.analytics.jobs import segment_analytics
from roadlens.ingest.folders import QUARANTINE
from roadlens.plans.build import build_from_csv, build_from_tables
from roadlens.plans.refresh import refresh, refresh_from_csv
from roadlens.plans.updates import apply_delivery
from roadlens.sources.inputs import ParquetFeeds
from roadlens.sources.manifest import FileChanges
from roadlens.sources.store import TableStore
from roadlens.warehouse import jobs
from tests.feeds import MONTHS, make_crash_row, reading
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_parquet_mtimes,
    write_files,
    write_input,
)


def make_sensor_files(month, detector_codes, base_value):
    def build_csv(measure):
        header = f"cod_detector,id_carril,fecha,hora,latitud,longitud,{measure}\n"
        day = f"5/{MONTHS[month]}/2022"
        return header + "".join(
            f"{n},1,{day},8,-34.{n + 60},-56.18,{base_value + n}\n"
            for n in detector_codes
        )

    return {
        f"velocidad_promedio/{month}_2022.csv": build_csv("velocidad"),
        f"conteo_vehicular/{month}_2022.csv": build_csv("volume"),
    }


def test_incremental_csv_refresh_matches_full_rebuild(spark, tmp_path):
    feeds_dir = tmp_path / "feeds"
    store_dir = tmp_path / "store"
    injuries_path = "lesionados_en_siniestros/2022.csv"
    injuries_csv = 'fecha,x,y,calle\n5/3/2022,575000,6137700,Tala\n6/8/2022,575010,6137700,"Aromo, 3"\n'
    initial_files = make_sensor_files("marzo", [20, 30, 40], 1) | make_sensor_files(
        "mayo", [30], 2
    )
    write_files(feeds_dir, initial_files | {injuries_path: injuries_csv[:-4]})
    store = build_from_csv(spark, str(feeds_dir), str(store_dir))
    assert store.read(QUARANTINE).count() == 1
    march_mtimes = get_parquet_mtimes(store_dir / "fact_medicion" / "periodo=202203")

    write_files(
        feeds_dir,
        initial_files
        | make_sensor_files("agosto", [30, 50], 3)
        | {injuries_path: injuries_csv},
    )
    (feeds_dir / "conteo_vehicular" / "mayo_2022.csv").unlink()
    change_counts = refresh_from_csv(spark, str(feeds_dir), str(store_dir))
    assert change_counts == {"touched": 3, "new": 2, "changed": 1, "deleted": 1}
    assert (
        get_parquet_mtimes(store_dir / "fact_medicion" / "periodo=202203")
        == march_mtimes
    )
    rebuilt_store = build_from_csv(spark, str(feeds_dir))
    for table in (*schemas.MODEL_TABLES, QUARANTINE):
        assert_same_rows(store.read(table), rebuilt_store.read(table))

    mtimes_before = get_parquet_mtimes(store_dir)
    assert refresh_from_csv(spark, str(feeds_dir), str(store_dir)) == {"unchanged": 6}
    assert get_parquet_mtimes(store_dir) == mtimes_before


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes a month's Parquet feed files and returns their paths."""
    write_input(
        tmp_path,
        schemas.CRASH_INJURIES,
        [make_crash_row("2022-3-5", "Tala", 575_000.0)],
    )

    def write_month(month, detector_codes, volume=1):
        rows = [
            reading(code, month, velocidad=50.0, volume=volume)
            for code in detector_codes
        ]
        tables = schemas.SPEED_READINGS, schemas.VEHICLE_COUNTS
        return [write_input(tmp_path, table, rows, part=month) for table in tables]

    return write_month


def test_fact_loaders_ingest_new_month_without_rereading_old_files(
    spark, tmp_path, deliver
):
    job_dirs = str(tmp_path), str(tmp_path / "store")
    old_files = deliver("marzo", [20, 30])
    assert jobs.build_fact_readings(spark, *job_dirs).count() == 2

    # Corrupt the row data but preserve size, mtime and footer, so rereading the rows would fail.
    for path in old_files:
        stat, content = path.stat(), path.read_bytes()
        path.write_bytes(content[:4] + b"\xff" * 400 + content[404:])
        os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    deliver("mayo", [10], 7)
    loaded_df = jobs.resume_monthly_load(spark, *job_dirs).select(
        "periodo", "volumen_total"
    )
    assert as_tuples(loaded_df) == [(202203, 2), (202205, 7)]

    deliver("agosto", [30], 9)
    fact_df = jobs.build_fact_readings(spark, *job_dirs).select(
        "fecha_id", "detector_id", "volume"
    )
    assert as_tuples(fact_df) == [(1, 2, 1), (1, 3, 1), (2, 1, 7), (3, 3, 9)]
    crash_rows = [make_crash_row("2022-8-5", "Aromo", x) for x in (1.0, 2.0)]
    write_input(tmp_path, schemas.CRASH_INJURIES, crash_rows)
    injuries_df = jobs.build_fact_injuries(spark, *job_dirs).select("fecha_id")
    assert as_tuples(injuries_df) == [(3,), (3,)]


def test_stale_dimension_logs_warning_and_is_later_refreshed(
    spark, tmp_path, deliver, caplog
):
    job_dirs = str(tmp_path), str(tmp_path / "store")
    deliver("marzo", [20])
    deliver("agosto", [20, 30], 4)
    with caplog.at_level(logging.WARNING, "roadlens"):
        fact_df = jobs.rebuild_fact_readings(spark, *job_dirs)
    assert as_tuples(fact_df.select("detector_id")) == [(None,), (1,), (1,)]
    assert "fact_medicion is made from dim_detector" in caplog.text
    segments_df = segment_analytics(spark, *job_dirs).select(
        "cod_detector", "volumen_total"
    )
    assert as_tuples(segments_df) == [(20, 5), (30, 4)]


def test_interrupted_refresh_recovers_without_loss_or_duplicates_and_keeps_later_deliveries(
    spark, tmp_path, deliver, monkeypatch
):
    def simulate_failure(changes):
        raise OSError("made-up power cut")

    def run_refresh():
        return refresh(
            store, ParquetFeeds(spark, str(tmp_path)), [schemas.FACT_MEDICION]
        )

    deliver("marzo", [20])
    deliver("mayo", [20], 2)
    store = build_from_tables(spark, str(tmp_path), None, [schemas.FACT_MEDICION])
    reissue_df = spark.createDataFrame(
        [reading(20, "marzo", volume=100)], schemas.COUNT_REISSUES.ddl
    )
    apply_delivery(store, reissues=reissue_df)

    deliver("mayo", [20], 3)
    files_to_delete = deliver("agosto", [10])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileChanges, "record_end", simulate_failure)
        run_refresh()
    for path in files_to_delete:
        path.unlink()
    assert run_refresh() == {"unchanged": 3, "changed": 2, "deleted": 2}
    fact_df = store.read(schemas.FACT_MEDICION).select(
        "periodo", "detector_id", "volume"
    )
    assert as_tuples(fact_df) == [(202203, 1, 100), (202205, 1, 3)]
