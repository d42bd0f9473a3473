import csv
import io
import re
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from roadlens import schemas
from roadlens.errors import MissingInputError
from roadlens.functions.text import NULL_TOKENS
from roadlens.ingest.folders import FEED_FOLDERS, QUARANTINE, CsvDelivery
from roadlens.ingest.jobs import csv_folders_to_analytics, ingest_mirror_feeds
from roadlens.plans.build import build_from_csv
from roadlens.sources import csv_records
from roadlens.sources.store import TableStore
from tests.support import (
    SqlSpecRunner,
    as_tuples,
    assert_same_rows,
    write_files,
    write_input,
)


def test_file_split_across_partitions_uses_single_header(spark, tmp_path):
    folder = tmp_path / "my feeds" / "velocidad_promedio"
    folder.mkdir(parents=True)
    lines = ["Velocidad,Cod Detector", *(f"{n}.5,{n}" for n in range(3000))]
    (folder / "enero.csv").write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    sensors_df = CsvDelivery.from_folder(session, str(folder.parent)).sensor_rows()
    speeds_df = sensors_df.select("cod_detector", "velocidad")
    assert as_tuples(speeds_df) == [(n, n + 0.5) for n in range(3000)]


def test_multiline_fields_are_parsed_across_partition_boundaries(spark, tmp_path):
    rng, buffer = Random(1), io.StringIO()
    rows = [
        (n, "".join(rng.choices('añ,"\n\r', k=rng.randint(1, 90)))) for n in range(400)
    ]
    csv.writer(buffer).writerows([("edad", "calle"), *rows])
    # Synthetic files: one is truncated mid-field and the other contains stray quotes.
    truncated_csv = buffer.getvalue() + '400,"no\nend'
    stray_quote_csv = 'calle,edad\n5" sur,401\n6",402\n"a,1\n7" b,2\nx,403\n"c""'
    write_files(
        tmp_path / "lesionados_en_siniestros",
        {"cut.csv": truncated_csv, "stray.csv": stray_quote_csv},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "61")
    delivery = CsvDelivery.from_folder(session, str(tmp_path))
    valid_rows = [*rows, (401, '5" sur'), (402, '6"'), (403, "x")]
    assert as_tuples(delivery.injury_rows().select("edad", "calle")) == valid_rows
    malformed_rows = as_tuples(delivery.records().select("fault", "record").dropna())
    unclosed_rows = [("unclosed", '"c""'), ("unclosed", '400,"no\nend')]
    assert malformed_rows == [("stray_quote", '"a,1\n7" b,2'), *unclosed_rows]


def test_long_lines_and_repeated_headers_are_read_as_rows_without_python_udfs(
    spark, tmp_path
):
    long_value = "x" * (17 * 2**20)
    files = {
        "plain.csv": f'\ufeffcalle,edad\n{long_value},1\ncalle,edad\n \nCalle 5" sur,2\n"{long_value}",3',
        "a:b.csv": f'calle,edad\r\n"{long_value}\r\n",4\r\n\r\ncalle,edad\n \r\n"y",5\r',
    }
    write_files(tmp_path / "lesionados_en_siniestros", files)
    injuries_df = CsvDelivery.from_folder(spark, str(tmp_path)).injury_rows()
    assert as_tuples(injuries_df.selectExpr("edad", "length(calle)")) == [
        *[(None, 1), (None, 1), (None, 5), (None, 5)],
        *[
            (1, len(long_value)),
            (2, 12),
            (3, len(long_value)),
            (4, len(long_value) + 2),
            (5, 1),
        ],
    ]
    plan = injuries_df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan text" in plan and "FileScan csv" in plan
    assert not re.search("Python|Arrow|Exchange (hash|Round|range)", plan)


def test_inventory_includes_hidden_empty_and_bom_files(spark, tmp_path):
    expected = {
        ".enero.csv": ("velocidad\n1\n\n2", "read", 2),
        "_febrero.csv": ("velocidad\r\n1\r\n", "read", 1),
        "empty.csv": ("", "bad_header", 0),
        "empty.txt": ("", "not_csv", 0),
        "mark only.csv": ("\ufeff\n1\n", "read", 1),
        "mark+%41.csv": ("\ufeffPK_id,velocidad\n1,2\n", "read", 1),
        "zipped.csv": ("PK\x03\x04\n1\n", "zip", 0),
    }
    write_files(
        tmp_path / "_in", {name: content for name, (content, *_) in expected.items()}
    )
    actual = as_tuples(CsvDelivery.from_folder(spark, str(tmp_path)).inventory())
    assert actual == [
        (f"_in/{name}", *summary) for name, (_, *summary) in expected.items()
    ]


@pytest.mark.parametrize("large", [(), ("big one%41.csv", "big[1].csv", "_big.csv")])
def test_many_small_files_bypass_file_scan_and_yield_same_records(
    spark, tmp_path, monkeypatch, large
):
    # Synthetic files, some deliberately malformed.
    plain_files = {
        "plain.csv": "\ufeffcalle,edad\r\nsur,1\r\n\r\ncalle,edad\n \nañ\ro,2\n\n",
        "_plain:hidden.csv": "edad,calle\n3,norte",
        "plain mark.csv": "\ufeff\n1\n",
    }
    malformed_files = {
        "cut.csv": 'calle,edad\n"a\r\nb",4\n"no\nend',
        "stray.csv": 'calle\n"a\n7" b\n',
    }
    folder = tmp_path / "lesionados_en_siniestros"
    write_files(
        folder,
        plain_files
        | malformed_files
        | dict.fromkeys(large, "calle\n" + '"x\ny"\n' * 40),
    )
    (folder / "plain latin.csv").write_bytes(b"calle\na\xf1\no\n")

    def read_records():
        return CsvDelivery.from_folder(spark, str(tmp_path)).records(
            schemas.CRASH_INJURIES
        )

    scanned_df = read_records()
    monkeypatch.setattr(csv_records, "_MANY_FILES", 3)
    monkeypatch.setattr(csv_records, "_SMALL_BYTES", 100)
    small_files_df = read_records()
    assert_same_rows(small_files_df, scanned_df)
    assert any("plain" in Path(file).name for file in scanned_df.inputFiles())
    assert not any("plain" in Path(file).name for file in small_files_df.inputFiles())


def test_mirror_feed_records_match_python_csv_module(spark, sample_dir, tmp_path):
    expected_counts, unclosed_count = Counter(), 0
    for file in pq.read_table(f"{sample_dir}/catalog_folders.parquet").to_pylist():
        folder, _, name = file["file_path"].removeprefix("data/").rpartition("/")
        text = file["content"]
        if (
            folder in FEED_FOLDERS.values()
            and name.endswith(".csv")
            and text[:2] not in ("PK", "")
        ):
            header, *records = csv.reader(
                io.StringIO(text.lstrip("\ufeff"), newline="")
            )
            header = [cell.strip().lower().replace(" ", "_") for cell in header]
            if not header or len(set(header)) < len(header):
                continue
            if text.count('"') % 2 and records:
                records, unclosed_count = records[:-1], unclosed_count + 1
            for row in (
                dict(zip(header, cells, strict=False)) for cells in records if cells
            ):
                street = row.get("calle", row.get("dsc_avenida"))
                expected_counts[
                    file["config_id"], name, None if street in NULL_TOKENS else street
                ] += 1

    result_df = ingest_mirror_feeds(spark, sample_dir, str(tmp_path))
    streets_df = result_df.selectExpr(
        "config_id", "archivo", "coalesce(calle, dsc_avenida)"
    )
    assert Counter(as_tuples(streets_df)) == expected_counts
    assert any("\n" in (street or "") for *_, street in expected_counts)
    assert TableStore(spark, tmp_path).read(QUARANTINE).count() == unclosed_count


def test_build_from_csv_matches_results_from_typed_inputs(spark, sample_dir, tmp_path):
    specs = SqlSpecRunner(sample_dir)
    sensor_rows = specs["ingest_sensor_csv"].to_pylist()
    feed_tables = {"speed": schemas.SPEED_READINGS, "counts": schemas.VEHICLE_COUNTS}
    for feed, table in feed_tables.items():
        write_input(
            tmp_path, table, (row for row in sensor_rows if row["feed"] == feed)
        )
    write_input(tmp_path, schemas.COUNT_REISSUES, [])
    pq.write_table(specs["ingest_injuries_csv"], tmp_path / "crash_injuries.parquet")

    result_df = csv_folders_to_analytics(spark, sample_dir, str(tmp_path / "store"))
    assert_same_rows(result_df, SqlSpecRunner(tmp_path)["camera_priorities"])
    assert all(map(TableStore(spark, tmp_path / "store").has, schemas.MODEL_TABLES))


def test_missing_feed_folder_raises_error_with_folder_name(spark, tmp_path):
    (tmp_path / "velocidad_promedio").mkdir()
    with pytest.raises(MissingInputError, match="conteo_vehicular"):
        build_from_csv(spark, str(tmp_path))
