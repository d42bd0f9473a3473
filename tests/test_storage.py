from datetime import date
from itertools import cycle, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from roadlens.errors import MissingColumnError, MissingInputError, RoadlensError
from roadlens.schemas import Table
from roadlens.session import run_concurrently
from roadlens.sources.csv_store import CsvStore
from roadlens.sources.inputs import read_input
from roadlens.sources.scratch import (
    dropping_shuffles,
    pin,
    release,
    scratch_scope,
    get_scratch_root,
)
from roadlens.sources.store import TableStore
from tests.support import as_tuples

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
PARTITIONED_TABLE = Table("split", {"id": "bigint", "part": "bigint"}, ("part",))
MIXED_TYPES_TABLE = Table(
    "mixed", {"id": "bigint", "text": "string", "number": "double", "day": "date"}
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "a store")


def with_injected_failure(df):
    return df.withColumn("id", raise_error("executor lost").cast("long"))


def test_partially_written_table_is_missing_until_rewritten(spark, store):
    store.write(NUMBERS_TABLE, spark.range(5))
    with pytest.raises(PySparkException):
        store.write(NUMBERS_TABLE, with_injected_failure(spark.range(3)))
    with pytest.raises(MissingInputError, match="numbers"):
        store.read(NUMBERS_TABLE)
    store.write(NUMBERS_TABLE, spark.range(2))
    assert as_tuples(store.read(NUMBERS_TABLE)) == [(0,), (1,)]


@pytest.mark.parametrize("failing_write", [1, 2])
def test_revise_loses_no_data_when_either_write_fails(
    spark, store, monkeypatch, failing_write
):
    def add_seven(existing_df):
        return existing_df.union(spark.range(7, 8)).distinct()

    store.write(NUMBERS_TABLE, spark.range(2))
    original_write = TableStore.write
    call_numbers = iter(range(1, 3))

    def flaky_write(self, table, df, buckets=None):
        original_write(
            self,
            table,
            with_injected_failure(df) if next(call_numbers) == failing_write else df,
            buckets,
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(TableStore, "write", flaky_write)
        store.revise(NUMBERS_TABLE, add_seven)
    store.create_if_missing(NUMBERS_TABLE)
    store.revise(NUMBERS_TABLE, add_seven)
    assert as_tuples(store.read(NUMBERS_TABLE)) == [(0,), (1,), (7,)]


def test_served_table_stays_readable_during_and_after_failed_write(spark, store):
    store.write(NUMBERS_TABLE, spark.range(1))
    store.serve_copy(NUMBERS_TABLE)
    snapshot_df = store.read(NUMBERS_TABLE)
    with pytest.raises(PySparkException):
        store.write(NUMBERS_TABLE, with_injected_failure(spark.range(3)))
    store.create_if_missing(NUMBERS_TABLE)
    store.serve_copy(NUMBERS_TABLE)
    assert as_tuples(store.read(NUMBERS_TABLE)) == [(0,)]
    assert store.write(NUMBERS_TABLE, spark.range(5, 7)) == 2
    assert as_tuples(snapshot_df) == [(0,)] and as_tuples(
        store.read(NUMBERS_TABLE)
    ) == [(5,), (6,)]


def test_replaces_clears_and_reads_individual_partitions(spark, store):
    store.write(PARTITIONED_TABLE, spark.range(6).withColumn("part", col("id") % 3))
    store.replace_partitions(
        PARTITIONED_TABLE, spark.range(9, 10).withColumn("part", lit(1))
    )
    store.clear_partition(PARTITIONED_TABLE, 2)
    assert as_tuples(store.read(PARTITIONED_TABLE)) == [(0, 0), (3, 0), (9, 1)]
    assert as_tuples(store.read_partitions(PARTITIONED_TABLE, [1, 8])) == [(9, 1)]
    assert store.read_partitions(PARTITIONED_TABLE, []).isEmpty()


def test_pinned_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_data_dir(pin(spark.range(1)))
    with scratch_scope():
        (scoped_dir,) = map(
            get_data_dir, run_concurrently(spark, [lambda: pin(spark.range(1))])
        )
        assert scoped_dir.exists()
    assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RoadlensError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_warehouse_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/stored"}, sparkContext=context
    )
    assert get_scratch_root(session) == "/stored"


def test_pin_is_idempotent(spark):
    pinned_df = pin(spark.range(3))
    assert pin(pinned_df) is pinned_df


def test_csv_round_trips_special_characters(spark, tmp_path):
    alphabet = ',"\\\r\n\t #é😀\x00'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    numbers = cycle([0.1 + 0.2, -1e-300, 1e21, None])
    days = cycle([date.min, date(1582, 10, 10), date(2022, 9, 11), date.max, None])
    rows = [
        (n, text, next(numbers), next(days))
        for n, text in enumerate([*texts, "NO", None])
    ]

    csv_store = CsvStore(spark, tmp_path)
    csv_store.write(
        MIXED_TYPES_TABLE, spark.createDataFrame(rows, MIXED_TYPES_TABLE.ddl)
    )
    assert as_tuples(csv_store.read(MIXED_TYPES_TABLE)) == [
        (n, text or None, *rest) for n, text, *rest in rows
    ]


def test_read_cleaned_sets_unparseable_values_to_null(spark, tmp_path):
    # Synthetic, intentionally malformed values.
    (tmp_path / "mixed").mkdir()
    lines = [
        "id,text,number,day",
        '\xa01\x072 ," N\x07O,\n",x,2022-02-30',
        "2, ,\t1.5,2022-02-03 ",
    ]
    (tmp_path / "mixed" / "edited.csv").write_text("\n".join(lines), encoding="utf-8")
    cleaned_df = CsvStore(spark, tmp_path).read_cleaned(MIXED_TYPES_TABLE)
    assert as_tuples(cleaned_df) == [
        (2, None, 1.5, date(2022, 2, 3)),
        (12, "NO,", None, None),
    ]


def test_read_input_reports_column_renamed_in_one_file(spark, tmp_path):
    def add_file(name, **columns):
        (tmp_path / "numbers.parquet").mkdir(exist_ok=True)
        pq.write_table(
            pa.table(columns), tmp_path / "numbers.parquet" / f"{name}.parquet"
        )

    add_file("a", id=[1])
    add_file("b", id=[2], note=["further columns are allowed"])
    assert as_tuples(read_input(spark, str(tmp_path), NUMBERS_TABLE)) == [(1,), (2,)]
    add_file("c 1", numero=[3])
    with pytest.raises(
        MissingColumnError, match="numbers has no column id: .*c 1.* has numero"
    ):
        read_input(spark, str(tmp_path), NUMBERS_TABLE)


def test_table_is_stale_until_table_or_partitions_are_rewritten(spark, store):
    store.write(PARTITIONED_TABLE, spark.range(3).withColumn("part", col("id")))
    store.mark_behind(PARTITIONED_TABLE, 1)
    with pytest.raises(OSError), store.catching_up(PARTITIONED_TABLE, [2]):
        raise OSError("made-up power cut")
    with store.catching_up(PARTITIONED_TABLE, [1]):
        assert store.is_behind(PARTITIONED_TABLE) and not store.is_behind(
            PARTITIONED_TABLE, wholly=True
        )
    assert (
        store.partitions_behind(PARTITIONED_TABLE) == [2]
        and store.read(PARTITIONED_TABLE).count() == 3
    )
    store.mark_behind(PARTITIONED_TABLE)
    store.write(PARTITIONED_TABLE, store.no_rows(PARTITIONED_TABLE))
    assert not store.is_behind(PARTITIONED_TABLE)


def test_scratch_data_can_be_released_early_and_session_conf_is_restored(spark):
    original_conf = spark.conf.getAll
    with dropping_shuffles(spark), dropping_shuffles(spark):
        pinned_df = pin(spark.range(9).repartition(2))
    path = Path(urlparse(pinned_df.inputFiles()[0]).path)
    release(pinned_df)
    assert not path.exists()
    assert [
        value for _, value in spark.conf.getAll.items() - original_conf.items()
    ] in ([], ["false"])
