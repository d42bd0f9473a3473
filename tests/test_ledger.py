"""Tests for delivery numbering, duplicate detection and rejection of conflicting numbers."""

import pytest

from roadlens import schemas
from roadlens.errors import DeliveryConflictError
from roadlens.plans import updates
from roadlens.plans.ledger import (
    APPLIED,
    REFUSED,
    REPEAT,
    DeliveryLedger,
    compute_content_digest,
)
from roadlens.sources.store import TableStore
from roadlens.warehouse.jobs import reload_reissued_counts
from tests.feeds import reading, write_small_feeds
from tests.support import as_tuples, get_parquet_mtimes, write_input

PAIRS_TABLE = schemas.Table("pairs", {"a": "bigint", "b": "bigint"})


def test_digest_depends_on_values_duplicates_and_nulls_but_not_row_order(spark):
    def compute_digest(*rows):
        return compute_content_digest(
            {PAIRS_TABLE: spark.createDataFrame(rows, PAIRS_TABLE.ddl).coalesce(2)}
        )

    assert compute_digest((1, 2), (3, None), (1, 2)) == compute_digest(
        (3, None), (1, 2), (1, 2)
    )
    datasets = [[], [(1, 2)], [(1, 2)] * 3, [(3, None)], [(None, 3)]]
    datasets += [[(1, 2), (3, 4)], [(1, 4), (3, 2)]]
    assert len({compute_digest(*rows) for rows in datasets}) == len(datasets)


def test_ledger_decides_outcome_from_stored_entries(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.create_if_missing(schemas.STG_FILAS)
    assert DeliveryLedger(store).decide("a").number == 2
    DeliveryLedger(store).record_end(2, "a", [202203])
    DeliveryLedger(store).record_start(5, "stopped")

    expected = {
        ("a", None): (REPEAT, 2),
        ("a", 2): (REPEAT, 2),
        ("a", 9): (REPEAT, 2),
        ("a", 5): (REFUSED, 5),
        ("b", None): (APPLIED, 6),
        ("b", 3): (APPLIED, 3),
        ("b", 2): (REFUSED, 2),
        ("b", 1): (REFUSED, 1),
        ("b", 0): (REFUSED, 0),
        ("stopped", None): (APPLIED, 5),
        ("stopped", 8): (APPLIED, 5),
    }
    ledger = DeliveryLedger(store)
    receipts = {submission: ledger.decide(*submission) for submission in expected}
    assert {
        key: (receipt.outcome, receipt.number) for key, receipt in receipts.items()
    } == expected


def test_reissues_for_same_month_persist_after_failure_replay_and_conflict(
    spark, tmp_path, monkeypatch
):
    write_small_feeds(tmp_path)
    store_dir = tmp_path / "store"
    first = reading(30, "marzo", volume=300)
    second = reading(20, "marzo", file="_b", volume=200)

    def apply_reissue(row, number=None):
        write_input(tmp_path, schemas.COUNT_REISSUES, [row])
        result_df = reload_reissued_counts(spark, str(tmp_path), str(store_dir), number)
        return as_tuples(
            result_df.where("reloaded").select("cod_detector", "volume_after")
        )

    def simulate_failure(store, periods):
        raise OSError("made-up power cut")

    assert apply_reissue(first) == [(20, 2), (30, 300), (40, 0)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(updates, "reload_periods", simulate_failure)
        apply_reissue(second)
    assert apply_reissue(second) == [(20, 200), (30, 300), (40, 0)]

    mtimes_before = get_parquet_mtimes(store_dir)
    assert apply_reissue(first) == [(20, 200), (30, 300), (40, 0)]
    with pytest.raises(
        DeliveryConflictError, match="number 2 is taken by other content"
    ):
        apply_reissue(first | {"volume": 1}, number=2)
    assert get_parquet_mtimes(store_dir) == mtimes_before
    entries_df = (
        TableStore(spark, store_dir).read(schemas.LEDGER).select("entrega", "complete")
    )
    assert as_tuples(entries_df) == [(2, False), (2, True), (3, False), (3, True)]
