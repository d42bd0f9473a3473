"""Read raw text records from many CSV files using Spark's built-in file sources.

Spark's CSV reader would apply one header to all files, so fields are parsed later, using the header
of each record's own file. A lightweight first scan profiles every file. Files with one record per
line are then read with the text source, which can split them across tasks. Only files with line
breaks inside quotes need the multiline CSV source, which reads each file in a single task.

Each scan keeps a file index entry on the driver for every file under its directory. When there are
many small files, executors compact their lines into one table, and only the remaining files are
passed to the scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    split,
    struct,
    to_csv,
    when,
    xxhash64,
)

from roadlens.functions.csv_cells import (
    QUOTE_OPTIONS,
    has_unclosed_quote,
    has_stray_quote,
)
from roadlens.functions.file_names import relative_path
from roadlens.functions.numeric import isin_integers
from roadlens.operators.lookup import lookup_join
from roadlens.operators.projection import with_expensive_columns
from roadlens.sources.files import Folder
from roadlens.sources.paths import StoragePath
from roadlens.sources.scratch import pin

_CSV_READ_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
# Identifies a file within a scan. Filtering on it prunes the other files without opening them.
_SCAN_ID_EXPR = "xxhash64(_metadata.file_path)"
# Pad the schema so records count as malformed and the corrupt record column holds their raw text.
_SPARE_COLUMNS = 200
# Compact small files when there are more than _MANY_FILES of them. This never changes a record.
_MANY_FILES = 1000
_SMALL_BYTES = 2**20
# The copy of a compacted file is named after its `scan_id`.
_COPY_ID_EXPR = "bigint(substring_index(_metadata.file_name, '.', 1))"
# In a scan path, these characters would be interpreted as a URI scheme or glob pattern.
_UNSAFE_PATH_PATTERN = r"[:*?\[\]{}\\]"


@dataclass(frozen=True)
class CsvRecords:
    """Reader for the raw records of a set of CSV files.

    `files` holds the files passed to `of`, each with a `digest` that changes if any line changes.
    `width` is the number of fields in the longest header.
    """

    files: DataFrame
    width: int
    _lines: DataFrame
    _roots: list[str]
    _folder: Folder
    _gathered: DataFrame | None

    @classmethod
    def of(cls, folder: Folder, files: DataFrame, quoting: bool) -> CsvRecords:
        """Profile `files`, which must have `source` (path), `size_bytes`, `header` and `width`.

        If `quoting` is true, a line break inside a quoted field is part of that field.
        """
        spark = files.sparkSession
        roots = [str(folder.path)]
        compacted_df = None
        is_small = col("size_bytes") <= _SMALL_BYTES
        source = col("source")
        small_count, width = (
            files.coalesce(1).agg(count_if(is_small), F.max("width")).first()
        )
        if should_compact := small_count > _MANY_FILES:
            large_df = files.where(
                ~is_small & ~source.rlike(_UNSAFE_PATH_PATTERN)
            ).select(source)
            roots = [f"{folder.path}/{name}" for (name,) in large_df.collect()]
            compacted_df = pin(_read_small_file_lines(folder, files.where(is_small)))

        scan_id = when(col("is_gathered"), xxhash64(source)).otherwise(col("scan_id"))
        files = files.join(
            _list_readable_files(spark, folder.path, roots), "source", "left"
        )
        files = files.withColumn("is_gathered", is_small & should_compact)
        files = pin(files.withColumn("scan_id", scan_id))
        if None in (ids := _collect_scan_ids(files)):
            unlisted_df = files.where(isnull("scan_id")).drop("scan_id")
            unlisted_df = unlisted_df.withColumn(
                "copy", concat(sha2("source", 256), lit(".csv"))
            )
            copy_dir = folder.copied(
                unlisted_df.select(source.alias("file_path"), "copy")
            )
            copy_ids_df = _list_readable_files(spark, copy_dir, [str(copy_dir)]).toDF(
                "copy", "scan_id"
            )
            copied_df = unlisted_df.join(copy_ids_df, "copy")
            files = pin(
                files.dropna(subset="scan_id").unionByName(copied_df.drop("copy"))
            )
            ids = _collect_scan_ids(files)
            roots = [*roots, str(copy_dir)]

        lines_df = spark.read.text(roots, lineSep="\n", **_CSV_READ_OPTIONS)
        text = col("text")
        headers_df = files.select("scan_id", _header_line())
        stats_df = (
            lookup_join(
                _decode_lines(lines_df, ids, compacted_df), headers_df, ["scan_id"]
            )
            .groupBy("scan_id")
            .agg(
                count_if(text == col("first_line")).alias("like_header"),
                bool_or(has_unclosed_quote(text) & quoting).alias("has_breaks"),
                F.sum(xxhash64("value").cast("decimal(38, 0)"))
                .cast("string")
                .alias("digest"),
            )
        )
        # The hash sum ignores line order, which matters for multiline records, so null it there.
        stats_df = stats_df.withColumn(
            "digest", when(~col("has_breaks"), col("digest"))
        )
        profiled_df = files.join(stats_df, "scan_id", "left").fillna(
            False, "has_breaks"
        )
        return cls(pin(profiled_df), width or 1, lines_df, roots, folder, compacted_df)

    def where(self, condition: Column) -> CsvRecords:
        return replace(self, files=self.files.where(condition))

    def read(self, *file_cols: Column | str) -> DataFrame:
        """Return `file_cols`, `text` and `fault` for each non-empty record after the header.

        `fault` is null for a valid record, `unclosed` if the file ends inside a quoted field, or
        `stray_quote` if an unintended opening quote has merged several lines.
        """
        scanned_df = self.files.where(~col("is_gathered"))
        scanned_files = scanned_df.select("scan_id", "has_breaks").collect()
        files = self.files.withColumn("file", struct(*file_cols))
        single_line_df = files.where(~col("has_breaks"))
        single_line_ids = (
            file.scan_id for file in scanned_files if not file.has_breaks
        )
        lines_df = _decode_lines(self._lines, single_line_ids, self._gathered)
        text = col("text")
        null_fault = lit(None).cast("string").alias("fault")

        # Scans have no line numbers, so drop all lines equal to the header and re-add all but one.
        joined_df = lookup_join(
            lines_df,
            single_line_df.select("scan_id", "file", _header_line()),
            ["scan_id"],
            "inner",
        )
        repeated_headers = array_repeat(
            _header_line(), col("like_header").cast("int") - 1
        )
        records_df = joined_df.where(text != col("first_line")).select(
            "file", text, null_fault
        )
        records_df = records_df.union(
            single_line_df.select("file", explode(repeated_headers), null_fault)
        )

        for multiline_df in self._whole_records(
            [file.scan_id for file in scanned_files if file.has_breaks]
        ):
            fault = when(has_unclosed_quote(text), "unclosed")
            fault = fault.when(
                text.contains("\n") & has_stray_quote(text), "stray_quote"
            )
            joined_df = lookup_join(
                multiline_df, files.select("scan_id", "file"), ["scan_id"], "inner"
            )
            records_df = records_df.union(joined_df.select("file", text, fault))
        return records_df.where(text != "").select("file.*", text, "fault")

    def _whole_records(self, ids: list[int]) -> Iterator[DataFrame]:
        """Yield the records of the scanned files in `ids` and of any compacted multiline files."""
        if ids:
            yield self._csv_scan(
                self._roots, _SCAN_ID_EXPR, isin_integers(_SCAN_ID_EXPR, ids)
            )
        multiline_df = self.files.where(col("is_gathered") & col("has_breaks"))
        if self._gathered is not None and not multiline_df.isEmpty():
            copy_names_df = multiline_df.selectExpr(
                "source AS file_path", "concat(scan_id, '.csv') AS copy"
            )
            yield self._csv_scan(
                [str(self._folder.copied(copy_names_df))], _COPY_ID_EXPR, lit(True)
            )

    def _csv_scan(
        self, roots: list[str], scan_id_expr: str, file_filter: Column
    ) -> DataFrame:
        cell_cols = [f"cell_{n}" for n in range(self.width + _SPARE_COLUMNS)]
        csv_df = self.files.sparkSession.read.csv(
            roots,
            ", ".join(f"{name} string" for name in [*cell_cols, "record"]),
            header=True,
            multiLine=True,
            lineSep="\n",
            columnNameOfCorruptRecord="record",
            **QUOTE_OPTIONS,
            **_CSV_READ_OPTIONS,
        )
        serialized = to_csv(struct(*cell_cols[: self.width]), QUOTE_OPTIONS)
        text = coalesce("record", serialized).alias("text")
        return csv_df.where(file_filter).select(
            expr(scan_id_expr).alias("scan_id"), text
        )


def _list_readable_files(
    spark: SparkSession, root: StoragePath, paths: list[str]
) -> DataFrame:
    """Return `source` (relative to `root`) and `scan_id` for the readable CSV files at `paths`.

    Spark skips names starting with "_" or ".", and Hadoop parses a colon as a URI scheme separator.
    """
    listing_df = spark.read.load(paths, "binaryFile", **_CSV_READ_OPTIONS)
    source = relative_path(col("_metadata.file_path"), root.depth).alias("source")
    files_df = listing_df.select(source, expr(_SCAN_ID_EXPR).alias("scan_id"))
    return files_df.where(~col("source").contains(":"))


def _collect_scan_ids(files: DataFrame) -> list[int | None]:
    # Safe to collect: a few bytes per file, far less than Spark's file index keeps on the driver.
    return [
        row.scan_id
        for row in files.where(~col("is_gathered")).select("scan_id").collect()
    ]


def _read_small_file_lines(folder: Folder, files: DataFrame) -> DataFrame:
    """Read small files into one `scan_id`, `value` row per line, matching the text source."""
    contents_df = folder.contents(files.select(col("source").alias("file_path")))
    file_text = make_valid_utf8(col("content").cast("string"))
    lines = split(regexp_replace(file_text, "\\A\N{BYTE ORDER MARK}|\\n\\z", ""), "\n")
    return contents_df.select(xxhash64("file_path"), explode(lines)).toDF(
        "scan_id", "value"
    )


def _decode_lines(
    lines_df: DataFrame, ids: Iterable[int], compacted_df: DataFrame | None
) -> DataFrame:
    """Decode the lines of the scanned files in `ids` and of all compacted files.

    The added `text` column has no line terminator, and invalid UTF-8 is replaced with U+FFFD.
    """
    line = make_valid_utf8("value")
    text = when(col("value").endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    selected_df = lines_df.where(isin_integers(_SCAN_ID_EXPR, ids)).selectExpr(
        f"{_SCAN_ID_EXPR} AS scan_id", "value"
    )
    if compacted_df is not None:
        selected_df = selected_df.union(compacted_df)
    return with_expensive_columns(selected_df, {"text": text})


def _header_line() -> Column:
    """Return the header without its byte order mark, matching the text source."""
    return regexp_replace("header", "\\A\N{BYTE ORDER MARK}", "").alias("first_line")
