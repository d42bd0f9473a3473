"""The delivery ledger, which maps a store's delivery numbers to content digests.

Rows are staged under their delivery number, and the highest number wins for a reissued file.
Reusing a number for different rows would silently overwrite an earlier delivery, and replaying an
old delivery under a new number would revert a later one. The ledger prevents both.

It is append-only: one entry is written before a delivery modifies the store, and one on completion.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from roadlens.schemas import INITIAL_DELIVERY_NO, LEDGER, STG_FILAS, Table
from roadlens.sources.store import TableStore

APPLIED = "applied"
REPEAT = "repeat"
REFUSED = "refused"


@dataclass(frozen=True)
class SubmissionResult:
    """The outcome of a submission, its delivery `number` and the `periods` its files cover."""

    outcome: str
    number: int
    periods: tuple[int, ...] = ()
    reason: str | None = None


def compute_content_digest(table_dfs: Mapping[Table, DataFrame]) -> str:
    """Return a digest independent of row order and partitioning. Duplicate rows each contribute.

    It is based on the sum of 128-bit row hashes, so each task emits only three numbers.
    """

    def hash_rows(table: Table) -> DataFrame:
        # xxhash64 skips nulls, so include null flags to capture their positions.
        values = [col(name).cast(dtype) for name, dtype in table.columns.items()]
        hash_inputs = [lit(table.name), *map(isnull, values), *values]
        hash_cols = (
            xxhash64(lit(salt), *hash_inputs).cast("decimal(38, 0)")
            for salt in range(2)
        )
        return table_dfs[table].select(*hash_cols).toDF("high", "low")

    hashes_df = reduce(DataFrame.union, map(hash_rows, table_dfs))
    totals = hashes_df.agg(count("*"), F.sum("high"), F.sum("low")).first()
    return sha256(" ".join(map(str, totals)).encode()).hexdigest()


class DeliveryLedger:
    """A snapshot of the ledger taken at construction. Each completed delivery has two entries."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        entries = store.read(LEDGER).collect() if store.has(LEDGER) else []
        self._numbers = {entry.digest: entry.entrega for entry in entries}
        self._complete = {
            row.entrega: tuple(row.periodos) for row in entries if row.complete
        }
        staged_paths = store.require(STG_FILAS).glob("*/*/entrega=*")
        self._used = {INITIAL_DELIVERY_NO, *self._numbers.values()}
        self._used.update(int(path.name.partition("=")[2]) for path in staged_paths)

    def decide(self, digest: str, requested_no: int | None = None) -> SubmissionResult:
        """Decide a submission's outcome. An interrupted delivery resumes under its own number."""
        existing_no = self._numbers.get(digest)
        if requested_no not in (None, existing_no) and (
            requested_no in self._used or requested_no < INITIAL_DELIVERY_NO
        ):
            owner = (
                "other content"
                if requested_no > INITIAL_DELIVERY_NO
                else "the first build"
            )
            return SubmissionResult(
                REFUSED,
                requested_no,
                reason=f"number {requested_no} is taken by {owner}",
            )
        if existing_no in self._complete:
            return SubmissionResult(
                REPEAT,
                existing_no,
                self._complete[existing_no],
                f"delivery {existing_no} had the same content",
            )
        return SubmissionResult(
            APPLIED, existing_no or requested_no or max(self._used) + 1
        )

    def record_start(self, number: int, digest: str) -> None:
        if digest not in self._numbers:
            self._add(number, digest, False, [])

    def record_end(self, number: int, digest: str, periods: Sequence[int]) -> None:
        self._add(number, digest, True, list(periods))

    def _add(self, *values: object) -> None:
        entry_df = self._store.spark.range(1, numPartitions=1).select(*map(lit, values))
        write = self._store.append if self._store.has(LEDGER) else self._store.write
        write(LEDGER, entry_df.toDF(*LEDGER.columns))
