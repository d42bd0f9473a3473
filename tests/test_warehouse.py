"""Test warehouse builds, failures and recovery. Table contents are covered in test_specs."""

import pytest
from pyspark.sql.functions import raise_error

from roadlens import schemas
from roadlens.errors import BuildError, MissingInputError
from roadlens.plans.build import TABLE_SPECS, TableSpec, build, build_from_tables
from roadlens.sources.store import TableStore
from roadlens.warehouse import dimensions, jobs
from tests.support import SqlSpecRunner, as_tuples, assert_same_rows, write_input


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


def test_lane_minute_keeps_minimum_values_and_joins_only_matching_count(
    spark, tmp_path
):
    base_row = {
        "cod_detector": 101,
        "id_carril": 1,
        "fecha": "2022-03-05",
        "archivo": "marzo_2022.csv",
    }
    speeds = [
        base_row | {"hora": "08:35:10", "velocidad": 50.0},
        base_row | {"hora": "08:35:50", "velocidad": 40.0},
        base_row | {"hora": "9", "velocidad": 30.0},
        base_row | {"hora": "9", "velocidad": 20.0, "id_carril": None},
        base_row | {"hora": "9", "velocidad": 10.0, "archivo": "mayo_2022.csv"},
    ]
    counts = [
        base_row | {"hora": "08:40:00", "volume": 9},
        base_row | {"hora": "9:00", "volume": 5, "volumen_hora": 1.0},
        base_row | {"hora": "9:00", "volume": 4, "volumen_hora": None},
        base_row
        | {"hora": "9:00", "volume": 4, "volumen_hora": 48.0, "fecha": "5/3/2022"},
        base_row | {"hora": "9:00", "volume": 7, "id_carril": None},
    ]
    write_input(tmp_path, schemas.SPEED_READINGS, speeds)
    write_input(tmp_path, schemas.VEHICLE_COUNTS, counts)
    write_input(tmp_path, schemas.CRASH_INJURIES, [])
    assert as_tuples(jobs.build_fact_readings(spark, str(tmp_path))) == [
        (1, 1, "08:35:00", 1, 40.0, None, None, 202203),
        (1, 1, "09:00:00", None, 20.0, None, None, 202203),
        (1, 1, "09:00:00", 1, 30.0, 4, 48.0, 202203),
    ]


def test_empty_feeds_produce_six_empty_tables(spark, tmp_path):
    for feed in (
        schemas.SPEED_READINGS,
        schemas.VEHICLE_COUNTS,
        schemas.CRASH_INJURIES,
    ):
        write_input(tmp_path, feed, [])
    table_sizes = as_tuples(jobs.build_warehouse(spark, str(tmp_path)))
    assert table_sizes == sorted(
        (table.name, 0, 0) for table in schemas.WAREHOUSE_TABLES
    )


def test_street_names_split_on_first_corner_delimiter_only(spark):
    descriptions = [
        (1, "Rivera esq. Soca / 12.5 / rivera"),
        (2, "a esq. b esq. c"),
        (3, ""),
    ]
    streets_df = dimensions.street_dimension(
        spark.createDataFrame(descriptions, ["id", "descripcion"])
    )
    assert as_tuples(streets_df) == [
        (1, 1, "RIVERA"),
        (2, 1, "SOCA"),
        (3, 2, "A"),
        (4, 2, "B ESQ. C"),
    ]


def test_missing_inputs_are_reported_before_any_write(spark, store, tmp_path):
    with pytest.raises(MissingInputError, match="speed_readings"):
        build_from_tables(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(MissingInputError, match="dim_ubicacion"):
        build(store, [schemas.DIM_CALLE])
    assert not list(tmp_path.iterdir())


def test_failed_build_aborts_and_rerun_completes_it(
    cluster, awkward_dir, store, monkeypatch
):
    def failing_transform(places_df):
        return places_df.withColumn("id", raise_error("executor lost"))

    with monkeypatch.context() as patch, pytest.raises(
        BuildError, match="dim_ubicacion"
    ):
        patch.setitem(
            TABLE_SPECS,
            schemas.DIM_UBICACION,
            TableSpec(failing_transform, (schemas.STG_LUGARES,)),
        )
        jobs.build_warehouse(cluster, awkward_dir, str(store.root))
    affected_tables = (
        schemas.DIM_UBICACION,
        schemas.DIM_CALLE,
        schemas.FACT_SINIESTROS,
    )
    assert not any(map(store.has, affected_tables))

    specs = SqlSpecRunner(awkward_dir)
    table_sizes_df = jobs.build_warehouse(cluster, awkward_dir, str(store.root))
    assert_same_rows(table_sizes_df, specs["build_warehouse"])
    assert_same_rows(store.read(schemas.FACT_MEDICION), specs["build_fact_readings"])
    assert_same_rows(store.read(schemas.FACT_SINIESTROS), specs["build_fact_injuries"])


def test_rebuilding_dimension_invalidates_dependent_tables(spark, store):
    place_rows = [("Ceibo esq. Tala", 1.0, 2.0, dimensions.CRASH_PLACE_COLUMN)]
    store.write(
        schemas.STG_LUGARES, spark.createDataFrame(place_rows, schemas.STG_LUGARES.ddl)
    )
    build(store, [schemas.DIM_CALLE, schemas.DIM_UBICACION])
    assert store.has(schemas.DIM_CALLE)
    build(store, [schemas.DIM_UBICACION])
    assert not store.has(schemas.DIM_CALLE)
