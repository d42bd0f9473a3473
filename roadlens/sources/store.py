"""A directory of Parquet tables that lets jobs be safely interrupted and restarted."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from roadlens.errors import MissingInputError
from roadlens.schemas import Table
from roadlens.sources.buckets import (
    get_bucket_count,
    bucketed_scan,
    repartition_by_bucket,
    save_bucketed,
)
from roadlens.sources.columns import require_columns
from roadlens.sources.paths import StoragePath
from roadlens.sources.scratch import new_scratch_path

# The value of a table's first partition column, or a tuple of values for its leading ones.
Partition = int | tuple[int, ...]

# Scans skip Parquet pages using min/max statistics, so clustered tables use small pages.
_CLUSTERED_PAGE_ROWS = 2048


class TableFolder:
    """Base class for tables stored at `<root>/<name>`. Assumes one writer at a time.

    A marker file exists next to a table while it is being overwritten. If the job fails, the marker
    remains and the table is treated as missing, so a partial write is never read. A separate
    "behind" marker flags a table or partition as stale: complete and readable, but older than its
    inputs.
    """

    def __init__(
        self, spark: SparkSession, root: str | PathLike[str] | None = None
    ) -> None:
        """If `root` is omitted, use a scratch directory that is deleted at application exit."""
        self.spark = spark
        self._checked: set[Table] = set()
        self.root = (
            StoragePath(spark, root) if root else new_scratch_path(spark, "tables")
        )
        if not root:
            self.root.make_folder()
            self.root.remove_at_exit()

    def path(self, table: Table) -> StoragePath:
        return self.root / table.name

    def has(self, table: Table) -> bool:
        return self.path(table).exists() and not self._marker(table).exists()

    def require(self, table: Table) -> StoragePath:
        if not self.has(table):
            raise MissingInputError(
                f"table {table.name} is missing or out of date in {self.root}; build it first"
            )
        return self.path(table)

    def invalidate(self, table: Table) -> None:
        """Treat a stored table as missing until it is rewritten."""
        if self.has(table):
            self._marker(table).touch()

    def mark_behind(self, table: Table, partition: int | None = None) -> None:
        """Mark a stored table, or one of its partitions, as stale and in need of a rewrite."""
        if self.has(table):
            self._behind_marker(table, partition).touch()

    def is_behind(self, table: Table, wholly: bool = False) -> bool:
        marker = self._behind_marker(table)
        return marker.exists() if wholly else bool(self.root.glob(f"{marker.name}*"))

    def partitions_behind(self, table: Table) -> list[int]:
        markers = self.root.glob(f"{self._behind_marker(table).name}.*")
        return sorted(int(marker.name.rpartition(".")[2]) for marker in markers)

    @contextmanager
    def catching_up(self, table: Table, partitions: Collection[int]) -> Iterator[None]:
        """Mark the partitions as stale until the block that writes them succeeds."""
        with _marker_files(
            *(self._behind_marker(table, partition) for partition in partitions)
        ):
            yield

    @contextmanager
    def _rewriting(self, table: Table) -> Iterator[str]:
        stale_markers = self.root.glob(f"{self._behind_marker(table).name}*")
        with _marker_files(self._marker(table), *stale_markers):
            yield str(self.path(table))
        self._checked.add(table)

    def _behind_marker(self, table: Table, partition: int | None = None) -> StoragePath:
        suffix = "" if partition is None else f".{partition}"
        return self.root / f"_{table.name}.behind{suffix}"

    def _marker(self, table: Table) -> StoragePath:
        return self.root / f"_{table.name}.incomplete"


class TableStore(TableFolder):
    """Store tables as plain Parquet that any other Spark job can read."""

    def read(self, table: Table) -> DataFrame:
        store = self._stand_ins() if self._diversion(table).exists() else self
        return store._scan(table, [store.require(table)])

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table was never written."""
        return self.read(table) if self.path(table).exists() else self.no_rows(table)

    def read_all(self, tables: Collection[Table]) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def buckets(self, table: Table) -> int | None:
        """Return the stored table's bucket count, or None if it is not bucketed."""
        return get_bucket_count(self.path(table)) if table.bucket_by else None

    @contextmanager
    def reading(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> Iterator[DataFrame]:
        """Like `read` or `read_partitions`, but bucket-aware. Use the result inside the block."""
        unbucketed_df = (
            self.read(table)
            if partitions is None
            else self.read_partitions(table, partitions)
        )
        if not (num_buckets := self.buckets(table)):
            yield unbucketed_df
            return
        leaf_dirs = None
        if partitions is not None:
            first_col, *nested_cols = table.partition_by
            patterns = (
                f"{first_col}={value}" + "/*=*" * len(nested_cols)
                for value in partitions
            )
            leaf_dirs = [
                path for pattern in patterns for path in self.path(table).glob(pattern)
            ]
        with bucketed_scan(table, self.path(table), num_buckets, leaf_dirs) as df:
            yield df

    def write(self, table: Table, df: DataFrame, num_buckets: int | None = None) -> int:
        """Overwrite the table and return the row count observed during the write.

        `df` must not read from the table; use `revise` for that. If `num_buckets` is set, the table
        is bucketed by its `bucket_by`, and rows may then be added only with `replace_partitions`.
        """
        observation = Observation()
        observed_df = _dealt(table, df, num_buckets).observe(
            observation, count("*").alias("rows")
        )
        writer = _build_writer(table, observed_df, "static")
        redirect_marker = self._diversion(table)
        with _marker_files(
            *filter(StoragePath.exists, [redirect_marker])
        ), self._rewriting(table):
            self._save(table, writer, num_buckets)
        return observation.get["rows"]

    def serve_copy(self, table: Table) -> None:
        """Redirect `read` to a snapshot of the table until the table is rewritten.

        Call this well before that `write`, so in-flight readers have time to finish.
        """
        if not self._diversion(table).exists():
            self._stand_ins().write(table, self.read(table))
            self._diversion(table).touch()

    def create_if_missing(self, table: Table, df: DataFrame | None = None) -> None:
        """Create the table from `df`, or as an empty table, unless it already exists."""
        self.finish_revision(table)
        if not self.has(table) and not self._diversion(table).exists():
            self.write(table, self.no_rows(table) if df is None else df)

    def revise(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        num_buckets: int | None = None,
    ) -> int:
        """Overwrite the table with `transform(table)`, via a draft so a full copy always exists."""
        self.finish_revision(table)
        draft_store = self._drafts()
        draft_store.write(table, transform(self.read(table)))
        row_count = self.write(table, draft_store.read(table), num_buckets)
        with draft_store._rewriting(table):
            draft_store.path(table).remove()
        return row_count

    def finish_revision(self, table: Table) -> None:
        """Complete a `revise` that was interrupted while copying its draft over the table."""
        if self._marker(table).exists() and self._drafts().has(table):
            self.write(table, self._drafts().read(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Atomically append a small number of rows as a single file."""
        _build_writer(table, df.coalesce(1), "static").parquet(
            str(self.require(table)), mode="append"
        )

    def add_missing(self, table: Table, df: DataFrame) -> None:
        """Append the distinct rows not yet in the table. Idempotent, so it is safe to retry."""
        missing_df = df.select(*table.columns).subtract(self.read(table))
        _build_writer(table, missing_df, "static").parquet(
            str(self.path(table)), mode="append"
        )

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        num_buckets = self.buckets(table)
        self._save(
            table,
            _build_writer(table, _dealt(table, df, num_buckets), "dynamic"),
            num_buckets,
        )
        self.path(table).make_folder()

    def derive_partitions(
        self, table: Table, source: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Incrementally refresh `table` to `transform(source)`, reading only changed partitions.

        Both tables have one partition column, and `transform` must treat each partition
        independently. A completed partition gets a marker with a digest of its source file names,
        which Spark never reuses. The result is therefore correct regardless of who changed the
        source or where an earlier call was interrupted. Returns the rebuilt partitions.
        """
        version_markers = {
            partition: self._partition_path(table, partition) / f"_from.{version}"
            for partition, version in self._versions(source).items()
        }
        up_to_date = {
            partition
            for partition, marker in version_markers.items()
            if marker.exists()
        }
        existing = {
            int(folder.name.partition("=")[2])
            for folder in self.path(table).glob("*=*")
        }
        # Partitions that still have these files after the write got no rows and must be cleared.
        old_files = {
            partition: self._file_names(table, partition)
            for partition in existing - up_to_date
        }
        stale = sorted(version_markers.keys() - up_to_date)
        with self._rewriting(table):
            self.path(table).make_folder()
            if stale:
                self.replace_partitions(
                    table, transform(self.read_partitions(source, stale))
                )
            for partition, files in old_files.items():
                if files == self._file_names(table, partition):
                    self.clear_partition(table, partition)
            for partition in stale:
                version_markers[partition].touch()
        return stale

    def clear_partition(self, table: Table, partition: Partition) -> None:
        """Truncate one partition, which `replace_partitions` cannot do."""
        target = self._partition_path(table, partition)
        if target.exists():
            # An empty partitioned write creates no files. An empty file would belong to no bucket.
            _build_writer(table, self.no_rows(table), "static").parquet(str(target))

    def has_partition(self, table: Table, partition: Partition) -> bool:
        """Return whether the partition was ever written, even if it has since been cleared."""
        return self._partition_path(table, partition).exists()

    def partitions(self, table: Table) -> list[int]:
        """Return the values of the table's single partition column, using only a file listing."""
        return sorted(self._versions(table))

    def read_partitions(
        self, table: Table, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read the given partitions without listing any other directory."""
        self.require(table)
        paths = [self._partition_path(table, partition) for partition in partitions]
        existing_paths = [path for path in paths if path.exists()]
        return (
            self._scan(table, existing_paths) if existing_paths else self.no_rows(table)
        )

    def _partition_path(self, table: Table, partition: Partition) -> StoragePath:
        values = partition if isinstance(partition, tuple) else (partition,)
        return self.path(table) / "/".join(
            map("{}={}".format, table.partition_by, values)
        )

    def _save(
        self, table: Table, writer: DataFrameWriter, num_buckets: int | None
    ) -> None:
        if num_buckets:
            save_bucketed(writer, table, self.path(table), num_buckets)
        else:
            writer.parquet(str(self.path(table)))

    def _file_names(self, table: Table, partition: int) -> set[str]:
        return {
            file.name for file in self._partition_path(table, partition).glob("part-*")
        }

    def _versions(self, table: Table) -> dict[int, str]:
        """Map each partition to a digest of its file names."""
        digests = defaultdict(hashlib.sha256)
        for file in sorted(self.read(table).inputFiles()):
            partition, name = re.search(r"=(-?\d+)/([^/]+)$", file).groups()
            digests[int(partition)].update(name.encode())
        return {partition: digest.hexdigest() for partition, digest in digests.items()}

    def _scan(self, table: Table, paths: list[StoragePath]) -> DataFrame:
        if table not in self._checked:
            require_columns(
                self.spark, table, list(map(str, paths)), str(self.path(table))
            )
            self._checked.add(table)
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", str(self.path(table))
        )
        return reader.parquet(*map(str, paths))

    def no_rows(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs)

    def _drafts(self) -> TableStore:
        return TableStore(self.spark, str(self.root / "drafts"))

    def _stand_ins(self) -> TableStore:
        return TableStore(self.spark, str(self.root / "stand_ins"))

    def _diversion(self, table: Table) -> StoragePath:
        return self.root / f"_{table.name}.diverted"


@contextmanager
def _marker_files(*flags: StoragePath) -> Iterator[None]:
    """Create marker files on entry and remove them only if the block succeeds."""
    for flag in flags:
        flag.touch()
    yield
    for flag in flags:
        flag.remove()


def _dealt(table: Table, df: DataFrame, num_buckets: int | None) -> DataFrame:
    return repartition_by_bucket(df, table, num_buckets) if num_buckets else df


def _build_writer(table: Table, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    typed_df = df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        )
    )
    options = {"partitionOverwriteMode": overwrite_mode}
    if table.cluster_by:
        typed_df = typed_df.sortWithinPartitions(*table.partition_by, table.cluster_by)
        options |= {
            "parquet.page.row.count.limit": _CLUSTERED_PAGE_ROWS,
            f"parquet.bloom.filter.enabled#{table.cluster_by}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
    writer = typed_df.write.mode("overwrite").options(**options)
    return writer.partitionBy(*table.partition_by) if table.partition_by else writer
