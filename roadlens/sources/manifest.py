"""Track the input files loaded into a store's `stg_` tables and detect changes to them.

Every staged row identifies its source file in `origen`. A valid manifest entry guarantees that the
rows staged for a file match that file exactly. Rows without a valid entry can therefore be dropped
and reloaded, and losing the manifest only costs one full load.
"""

from collections import Counter
from collections.abc import Collection
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from roadlens.schemas import MANIFEST, ORIGIN_COLUMN, Table
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore

# A file is `TOUCHED` if it was rewritten with identical content.
UNCHANGED = "unchanged"
TOUCHED = "touched"
NEW = "new"
CHANGED = "changed"
DELETED = "deleted"


class FeedFiles(Protocol):
    """File-level access to the raw feeds. `origins` selects files by ID; None selects all."""

    def listing(self) -> DataFrame:
        """List `origen`, `file_path`, `size_bytes` and `modified` per file without reading rows."""

    def digests(self, origins: Collection[int] | None = None) -> DataFrame:
        """Return `origen` and a content `digest` for each file whose format supports one."""

    def rows(self, origins: Collection[int] | None = None) -> dict[Table, DataFrame]:
        """Return the raw tables with an `origen` column, opening only the selected files."""


def record_all(store: TableStore, feeds: FeedFiles) -> None:
    """Write a manifest that marks every file as staged."""
    store.write(MANIFEST, feeds.listing().join(feeds.digests(), ORIGIN_COLUMN, "left"))


class FileChanges:
    """Diff of the current files against the manifest. `counts` holds the file count per state."""

    def __init__(self, store: TableStore, feeds: FeedFiles) -> None:
        self._store = store
        self._had_record = store.has(MANIFEST)
        manifest_df = (
            store.read(MANIFEST) if self._had_record else store.no_rows(MANIFEST)
        )
        known_df = manifest_df.select(ORIGIN_COLUMN, struct("*").alias("known"))

        def matches_manifest(name: str) -> Column:
            return col(name) == col("known")[name]

        state = (
            when(isnull("file_path"), DELETED)
            .when(isnull("known"), NEW)
            .when(
                matches_manifest("size_bytes") & matches_manifest("modified"), UNCHANGED
            )
            .otherwise(CHANGED)
        )
        self._files = pin(
            feeds.listing()
            .join(known_df, ORIGIN_COLUMN, "full")
            .withColumn("state", state)
        )
        self._states = self._collect_states()

        # Compute digests only for files that are new or whose size or modification time changed.
        if candidate_ids := self.origins(NEW, CHANGED):
            with_digests_df = self._files.join(
                feeds.digests(candidate_ids), ORIGIN_COLUMN, "left"
            )
            state = when(
                matches_manifest("size_bytes") & matches_manifest("digest"), TOUCHED
            ).otherwise(col("state"))
            self._files = pin(with_digests_df.withColumn("state", state))
            self._states = self._collect_states()
        else:
            self._files = self._files.withColumn("digest", col("known.digest"))
        self.counts = Counter(self._states.values())

    def __bool__(self) -> bool:
        """Return whether the staged rows may be out of sync with the files."""
        return not self._had_record or bool(self.origins(NEW, CHANGED, DELETED))

    def origins(self, *states: str) -> list[int]:
        return [origin for origin, state in self._states.items() if state in states]

    def record_start(self) -> None:
        """Invalidate the entries of new, changed and deleted files so a restart retries them."""
        size = when(col("state").isin(UNCHANGED, TOUCHED), col("size_bytes"))
        self._write(self._files.withColumn("size_bytes", size))

    def record_end(self) -> None:
        self._write(self._files.where(col("state") != DELETED))

    def _write(self, files_df: DataFrame) -> None:
        digest = coalesce(
            when(col("state") == UNCHANGED, col("known.digest")), "digest"
        )
        path = coalesce("file_path", "known.file_path")
        self._store.write(
            MANIFEST, files_df.withColumns({"digest": digest, "file_path": path})
        )

    def _collect_states(self) -> dict[int, str]:
        # Safe to collect: a few bytes per file, far less than Spark's file index on the driver.
        return dict(self._files.select(ORIGIN_COLUMN, "state").collect())
