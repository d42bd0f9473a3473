"""Test incremental deliveries, upserts and monthly loads against an already populated store."""

import logging
import shutil

import pytest

from roadlens import schemas
from roadlens.analytics.jobs import camera_priorities
from roadlens.plans import monthly, updates
from roadlens.plans.build import build, build_from_tables
from roadlens.sources.inputs import read_input
from roadlens.sources.store import TableStore
from roadlens.warehouse import dimensions, jobs
from tests.feeds import write_current_feeds, write_small_feeds
from tests.support import SqlSpecRunner, as_tuples, assert_same_rows, get_parquet_mtimes


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("feeds")
    write_small_feeds(path)
    return str(path)


@pytest.fixture(scope="module")
def built_dir(spark, feeds_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("built")
    build_from_tables(spark, feeds_dir, str(path))
    return path


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


@pytest.fixture
def built(store, built_dir, tmp_path):
    shutil.copytree(built_dir, tmp_path, dirs_exist_ok=True)
    return store


def resolve_fact_keys(store):
    """Resolve both fact tables' foreign keys to (code, date, volume) and (street, date) rows."""

    def build_lookup(table, column):
        return {row.id: str(row[column]) for row in store.read(table).collect()}

    dates = build_lookup(schemas.DIM_FECHA, "fecha")
    codes = build_lookup(schemas.DIM_DETECTOR, "codigo")
    locations = build_lookup(schemas.DIM_UBICACION, "descripcion")
    readings, persons = (
        store.read(fact).collect() for fact in schemas.WAREHOUSE_TABLES[-2:]
    )
    return (
        sorted(
            (int(codes[row.detector_id]), dates[row.fecha_id], row.volume)
            for row in readings
        ),
        sorted((locations[row.ubicacion_id], dates[row.fecha_id]) for row in persons),
    )


EXPECTED_AFTER_REISSUE = (
    [
        (10, "2022-08-05", 1),
        (20, "2022-01-01", None),
        (20, "2022-03-05", 2),
        (30, "2022-03-05", 300),
        (30, "2022-05-05", 5000),
        (40, "2022-03-05", None),
    ],
    [("Aromo", "2022-08-05"), ("Tala", "2022-03-05")],
)


def test_upserts_reissue_and_monthly_load_on_same_store(
    spark, feeds_dir, built, tmp_path
):
    august_mtimes = get_parquet_mtimes(tmp_path / "fact_medicion" / "periodo=202208")
    for upsert in (jobs.upsert_dim_detector, jobs.upsert_dim_location):
        merged_df = upsert(spark, feeds_dir, str(tmp_path))
        assert as_tuples(merged_df.select("action").distinct()) == [("unchanged",)]
    assert not any(map(built.has, (schemas.DIM_CALLE, *schemas.ANALYTICS_TABLES)))

    # Corrupt a partition that is not reissued to verify that it is never read.
    backups = {
        path: path.read_bytes()
        for path in tmp_path.glob("stg_filas/*202208/**/*.parquet")
    }
    for path in backups:
        path.write_bytes(b"made-up damage")
    jobs.reload_reissued_counts(spark, feeds_dir, str(tmp_path))
    for path, content in backups.items():
        path.write_bytes(content)
    loaded_df = jobs.resume_monthly_load(spark, feeds_dir, str(tmp_path))

    assert as_tuples(loaded_df.select("periodo", "volumen_total")) == [
        (202203, 302),
        (202205, 5000),
        (202208, 1),
    ]
    assert resolve_fact_keys(built) == EXPECTED_AFTER_REISSUE
    assert (
        get_parquet_mtimes(tmp_path / "fact_medicion" / "periodo=202208")
        == august_mtimes
    )
    segment = built.read(schemas.TRAMOS_ANALITICA).where("cod_detector = 30").first()
    assert (segment.volumen_total, segment.cantidad_siniestros) == (5300, 2)


def test_deliveries_preserve_ids_and_recover_on_retry(
    spark, feeds_dir, store, monkeypatch
):
    original_reload_periods = updates.reload_periods

    def fail_during_reissue(store, periods):
        original_reload_periods(store, periods)
        if 202205 in periods:
            raise OSError("made-up power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(updates, "reload_periods", fail_during_reissue)
        jobs.apply_later_deliveries(spark, feeds_dir, str(store.root))
    result_df = jobs.apply_later_deliveries(spark, feeds_dir, str(store.root))

    columns = "id", "cod_detector", "volumen_total", "cantidad_siniestros"
    assert as_tuples(
        result_df.selectExpr(*columns, "split(first_priority, ' ')[1]")
    ) == [
        (1, 20, 2, 0, "Baja"),
        (2, 30, 5300, 2, "Alta"),
        (3, 40, 0, 0, "Media"),
        (4, 10, 1, 0, None),
        (5, 5, 0, 0, None),
    ]
    assert resolve_fact_keys(store) == EXPECTED_AFTER_REISSUE
    date_rows = as_tuples(store.read(schemas.DIM_FECHA).select("id", "mes", "dia"))
    assert date_rows == [(1, 3, 5), (2, 5, 5), (3, 1, 1), (4, 8, 5), (5, 5, 6)]
    assert all(map(store.has, schemas.MODEL_TABLES))


def test_incremental_deliveries_match_full_build_of_current_rows(
    spark, sample_dir, tmp_path
):
    write_current_feeds(sample_dir, tmp_path)
    result_df = jobs.apply_later_deliveries(spark, sample_dir).drop(
        "id", "first_priority"
    )
    assert_same_rows(
        result_df, SqlSpecRunner(tmp_path)["camera_priorities"].drop_columns("id")
    )


def test_resumed_load_reprocesses_only_incomplete_months(
    spark, awkward_dir, store, tmp_path
):
    build_from_tables(spark, awkward_dir, str(tmp_path), monthly.FACT_DEPENDENCIES)
    assert monthly.load_missing_periods(store, run_no=1, stop_after=1) == [3]
    completed_mtimes = get_parquet_mtimes(tmp_path / "fact_medicion")
    expected = SqlSpecRunner(awkward_dir)["build_fact_readings"]
    partial_df = spark.createDataFrame(expected).where("periodo = 202201").limit(5)
    store.replace_partitions(schemas.FACT_MEDICION, partial_df)

    assert monthly.load_missing_periods(store, run_no=2) == [202201, 202209]
    assert monthly.load_missing_periods(store, run_no=3) == []
    assert (
        completed_mtimes.items()
        <= get_parquet_mtimes(tmp_path / "fact_medicion").items()
    )
    assert_same_rows(store.read(schemas.FACT_MEDICION), expected)


def test_reissues_are_idempotent_and_rewrite_only_affected_months(
    spark, awkward_dir, store, tmp_path
):
    build_from_tables(spark, awkward_dir, str(tmp_path), [schemas.FACT_MEDICION])
    reissues_df = read_input(spark, awkward_dir, schemas.COUNT_REISSUES)
    january_mtimes = get_parquet_mtimes(tmp_path / "fact_medicion" / "periodo=202201")

    snapshots = []
    for _ in range(2):
        assert updates.apply_delivery(store, reissues=reissues_df).periods == (
            3,
            202205,
        )
        snapshots.append(store.read(schemas.FACT_MEDICION).toArrow())
    assert_same_rows(*snapshots)
    assert (
        get_parquet_mtimes(tmp_path / "fact_medicion" / "periodo=202201")
        == january_mtimes
    )


def test_detector_ids_are_stable_across_merges_and_rebuilds(spark, store):
    def read_detectors():
        return as_tuples(
            store.read(schemas.DIM_DETECTOR).select("id", "codigo", "avenida")
        )

    def merge(*detectors):
        rows = [
            (code, avenue, *[None] * 4, schemas.NO_FILE_ORIGIN)
            for code, avenue in detectors
        ]
        updates.merge_detectors(
            store, spark.createDataFrame(rows, schemas.STG_DETECTORES.ddl)
        )
        return read_detectors()

    store.create_if_missing(schemas.DIM_DETECTOR)
    assert merge((50, "A"), (70, "B")) == [(1, 50, "A"), (2, 70, "B")]
    batch = [(70, None), (60, "D"), (10, "C"), (None, "E")]
    expected = [(1, 50, "A"), (2, 70, None), (3, 10, "C"), (4, 60, "D")]
    assert merge(*batch) == merge(*batch) == expected
    build(store, [schemas.DIM_DETECTOR])
    assert read_detectors() == expected


def test_merge_locations_deduplicates_descriptions(spark, store):
    def merge(*locations):
        rows = [
            (text, latitude, None, dimensions.CRASH_PLACE_COLUMN)
            for text, latitude in locations
        ]
        updates.merge_locations(
            store, spark.createDataFrame(rows, schemas.STG_LUGARES.ddl)
        )
        return as_tuples(store.read(schemas.DIM_UBICACION).select("id", "descripcion"))

    store.create_if_missing(schemas.STG_LUGARES)
    store.create_if_missing(schemas.DIM_UBICACION)
    merge(("b / d", None))
    batch = [("b / d", None), ("c", None), ("a", 1.0)]
    assert merge(*batch) == merge(*batch) == [(1, "b / d / c"), (2, "a")]
