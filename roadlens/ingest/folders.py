"""Read folders of CSV files whose headers may differ from file to file.

Each file's header is read separately to determine its column positions. Data records come from
Spark scans and look up those positions by file. The query plan is therefore the same regardless of
the number of header variants, and no record is parsed in Python.

A delivery is either a single file or a folder of the same name in Spark's CSV output layout:
`part-*.csv` files that each start with the header.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    bit_xor,
    coalesce,
    col,
    count,
    create_map,
    every,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from roadlens.errors import MissingInputError
from roadlens.functions.csv_cells import (
    parse_cell,
    column_name,
    has_unclosed_quote,
    split_cells,
)
from roadlens.functions.numeric import isin_integers
from roadlens.functions.text import without_null_tokens
from roadlens.schemas import (
    COUNTS_FEED,
    CRASH_INJURIES,
    INJURIES_FEED,
    ORIGIN_COLUMN,
    RAW_SENSORS,
    SPEED_FEED,
    SPEED_READINGS,
    VEHICLE_COUNTS,
    Table,
)
from roadlens.sources.archives import original_name
from roadlens.sources.csv_records import CsvRecords
from roadlens.sources.files import Folder
from roadlens.sources.paths import StoragePath
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore

log = logging.getLogger(__name__)

# Input folder for each feed.
FEED_FOLDERS = {
    SPEED_FEED: "velocidad_promedio",
    COUNTS_FEED: "conteo_vehicular",
    INJURIES_FEED: "lesionados_en_siniestros",
}
# Column aliases in the injury files, including two names corrupted by an incorrect encoding.
INJURY_ALIASES = {
    "tipo_de_resultado": "tipo_resultado",
    "tipo_de_siniestro": "tipo_siniestro",
    "tipo_de_vehiculo": "tipo_vehiculo",
    "dia_de_la_semana": "dia_semana",
    "dida_de_la_semana": "dia_semana",
    "usa_cinturin": "usa_cinturon",
}
# Malformed records and the reason each was rejected.
QUARANTINE = Table(
    "csv_quarantine",
    {
        "file_path": "string",
        "fault": "string",
        "record": "string",
        ORIGIN_COLUMN: "bigint",
    },
)

_ZIP_SIGNATURE = "PK"
_FEED_TABLES = {
    SPEED_FEED: SPEED_READINGS,
    COUNTS_FEED: VEHICLE_COUNTS,
    INJURIES_FEED: CRASH_INJURIES,
}
_FEEDS_BY_TABLE = {
    RAW_SENSORS: (SPEED_FEED, COUNTS_FEED),
    CRASH_INJURIES: (INJURIES_FEED,),
}


def require_feed_folders(spark: SparkSession, csv_dir: str) -> None:
    for feed, name in FEED_FOLDERS.items():
        folder = StoragePath(spark, csv_dir) / name
        if not folder.exists():
            raise MissingInputError(
                f"the {feed} feed is missing: there is no folder {folder}"
            )


class CsvDelivery:
    """Reader for all CSV files in a folder, or those in `listed` (with `file_path` and `size_bytes`).

    With `quoting`, quoted cells may contain line breaks; otherwise each line is a record. In both
    modes, a quote in the middle of a cell is treated as literal text. `parent` is a regex matching
    the path prefix before the feed folder.

    A delivery created from a folder can also be used as a store's `FeedFiles`.
    """

    def __init__(
        self, folder: Folder, listed: DataFrame, quoting: bool = True, parent: str = ""
    ) -> None:
        self._folder, self._quoting = folder, quoting
        self._files = pin(self._vetted(listed, parent))
        self._stock: tuple[Collection[int] | None, CsvRecords] | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, csv_dir: str, quoting: bool = True, parent: str = ""
    ) -> CsvDelivery:
        folder = Folder(spark, csv_dir)
        return cls(folder, folder.files(), quoting, parent)

    def sensor_rows(self) -> DataFrame:
        """Return the rows of the speed and count files with the `RAW_SENSORS` schema."""
        return extract_table_rows(self.records(RAW_SENSORS), RAW_SENSORS)

    def injury_rows(self) -> DataFrame:
        """Return the rows of the injury files with the `CRASH_INJURIES` schema."""
        return extract_table_rows(self.records(CRASH_INJURIES), CRASH_INJURIES)

    def records(
        self, *tables: Table, origins: Collection[int] | None = None
    ) -> DataFrame:
        """Return typed records for `tables` (default: all), optionally limited to files in `origins`.

        The result also has the `QUARANTINE` columns. A non-null `fault` marks a malformed record:
        its last quote is `unclosed`, or a `stray_quote` caused lines to be merged.
        """
        tables = tables or tuple(_FEEDS_BY_TABLE)
        types = {
            name: table.columns[name]
            for table in tables
            for name in _file_columns(table)
        }
        typed_columns = {
            name: parse_cell(col(name), data_type) for name, data_type in types.items()
        }
        return self._cells(*tables, origins=origins).withColumns(typed_columns)

    def listing(self) -> DataFrame:
        """List the files ingested into a feed, summing the part sizes of multi-part files."""
        parts = self._files.where((col("status") == "read") & isnotnull("feed"))
        return parts.groupBy(ORIGIN_COLUMN, "file_path").agg(
            F.sum("size_bytes").alias("size_bytes"), F.max("modified").alias("modified")
        )

    def digests(self, origins: Collection[int] | None = None) -> DataFrame:
        """Hash each file's header and lines, ignoring line order. Null if it has multiline cells."""
        combined_hash = bit_xor(xxhash64("source", "header", "digest")).cast("string")
        digest = when(every(isnotnull("digest")), combined_hash).alias("digest")
        return self._readable(origins).files.groupBy(ORIGIN_COLUMN).agg(digest)

    def rows(self, origins: Collection[int] | None = None) -> dict[Table, DataFrame]:
        """Return both raw tables and `QUARANTINE`, parsing and materializing the records once."""
        records = pin(self.records(origins=origins))
        raw_dfs = {
            table: extract_table_rows(records, table, ORIGIN_COLUMN)
            for table in _FEEDS_BY_TABLE
        }
        return raw_dfs | {
            QUARANTINE: records.dropna(subset="fault").select(*QUARANTINE.columns)
        }

    def inventory(self) -> DataFrame:
        """List every file in the folder with its status (`read` or a skip reason) and row count."""
        valid_records = self._readable().read("file_path").where(isnull("fault"))
        row_counts = valid_records.groupBy("file_path").agg(
            count("*").alias("data_rows")
        )
        files = self._files.groupBy("file_path").agg(F.min("status").alias("status"))
        return files.join(row_counts, "file_path", "left").fillna(0)

    def headers(self) -> DataFrame:
        """List each header cell's normalized name and whether the feed's schema declares it."""
        has_header = col("status").isin("read", "bad_header") & (col("header") != "")
        cells = self._files.where(has_header).select(
            "file_path", "declared", posexplode("names").alias("index", "column_name")
        )
        return cells.select(
            "file_path",
            (col("index") + 1).cast("long").alias("column_no"),
            "column_name",
            array_contains("declared", col("column_name"))
            .eqNullSafe(True)
            .alias("declared"),
        ).distinct()

    def cell_audit(self) -> DataFrame:
        """Count valid, absent, null-token and malformed cells per file and declared column."""
        return reduce(DataFrame.union, map(self._audit, _FEEDS_BY_TABLE))

    def _vetted(self, listed: DataFrame, parent: str) -> DataFrame:
        """Add each file's normalized header `names`, its feed and its validation `status`."""
        folder_to_feed = _literal_map(
            {folder: feed for feed, folder in FEED_FOLDERS.items()}
        )
        header = col("header")
        feed = col("feed")
        names = col("names")
        is_csv = col("file_path").endswith(".csv")

        def resolve_alias(name: Column) -> Column:
            return coalesce(
                when(feed == INJURIES_FEED, _literal_map(INJURY_ALIASES)[name]), name
            )

        header_missing = (header == "") | isnull(names)
        status = (
            when(~is_csv, "not_csv")
            .when(header.startswith(_ZIP_SIGNATURE), "zip")
            .when(header_missing | (array_distinct(names) != names), "bad_header")
            .when(has_unclosed_quote(header) & self._quoting, "bad_header")
            .otherwise("read")
        )
        logical_path = regexp_replace(
            "source", rf"(?s)\A({parent}.+/[^/]+)/part-[^/]*\.csv\z", "$1"
        )
        header_record = self._folder.header(when(is_csv, col("source")), self._quoting)
        header_cells = col("first.cells")
        return (
            listed.withColumnRenamed("file_path", "source")
            .withColumn("file_path", original_name(logical_path))
            .withColumn("first", header_record)
            .withColumns(
                {"header": col("first.text"), ORIGIN_COLUMN: xxhash64("file_path")}
            )
            .withColumn(
                "feed",
                folder_to_feed[regexp_extract("file_path", rf"(?s)\A{parent}(.*)/", 1)],
            )
            .withColumn(
                "names", transform(transform(header_cells, column_name), resolve_alias)
            )
            .withColumn("archivo", substring_index("file_path", "/", -1))
            .withColumns({"declared": _declared_columns(), "status": status})
            .drop("first")
        )

    def _readable(self, origins: Collection[int] | None = None) -> CsvRecords:
        """Return records of the valid files in `origins` (default: all), reusing the cache if possible."""

        def covers_origins(cached: Collection[int] | None) -> bool:
            return (
                cached is None
                or origins is not None
                and set(cached).issuperset(origins)
            )

        origin_filter = (
            lit(True) if origins is None else isin_integers(ORIGIN_COLUMN, origins)
        )
        if self._stock is None or not covers_origins(self._stock[0]):
            files = self._files.where(origin_filter & (col("status") == "read"))
            files_with_width = files.withColumn("width", size("names"))
            self._stock = origins, CsvRecords.of(
                self._folder, files_with_width, self._quoting
            )
        return self._stock[1].where(origin_filter)

    def _cells(
        self, *tables: Table, origins: Collection[int] | None = None
    ) -> DataFrame:
        """Return the raw string for each table column, or null if the file or record lacks it."""
        columns = list(
            dict.fromkeys(name for table in tables for name in _file_columns(table))
        )
        feeds = [feed for table in tables for feed in _FEEDS_BY_TABLE[table]]

        def find_position(name: Column) -> Column:
            index = (array_position("names", name) - 1).cast("int")
            return when(array_contains("declared", name), index)

        metadata_columns = ["file_path", "feed", "archivo", ORIGIN_COLUMN]
        positions = transform(lit(columns), find_position).alias("positions")
        csv_records = self._readable(origins).where(col("feed").isin(feeds))
        records = csv_records.read(*metadata_columns, positions)
        cell_exprs = (
            f"get(cells, positions[{i}]) AS `{name}`" for i, name in enumerate(columns)
        )
        return records.withColumn(
            "cells", split_cells(col("text"), csv_records.width)
        ).selectExpr(
            *metadata_columns,
            *cell_exprs,
            "fault",
            "IF(fault IS NULL, NULL, text) AS record",
        )

    def _audit(self, table: Table) -> DataFrame:
        def count_outcomes(name: str) -> Column:
            cell = col(name)
            present_count = count(cell)
            non_null_count = count(without_null_tokens(cell))
            valid_count = count(parse_cell(cell, table.columns[name]))
            return struct(
                lit(name).alias("column_name"),
                (count("*") - present_count).alias("absent"),
                (present_count - non_null_count).alias("null_tokens"),
                (non_null_count - valid_count).alias("bad_numbers"),
                valid_count.alias("kept"),
            )

        by_file = self._cells(table).where(isnull("fault")).groupBy("file_path", "feed")
        return (
            by_file.agg(
                array(*map(count_outcomes, _file_columns(table))).alias("fates")
            )
            .select("file_path", "feed", inline("fates"))
            .where(array_contains(_declared_columns(), col("column_name")))
            .drop("feed")
        )


def extract_table_rows(
    records: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Select the well-formed `CsvDelivery.records` for `RAW_SENSORS` or `CRASH_INJURIES`."""
    feed_filter = col("feed").isin(*_FEEDS_BY_TABLE[table])
    return records.where(feed_filter & isnull("fault")).select(
        *table.columns, *extra_columns
    )


def quarantine_malformed_records(store: TableStore, records: DataFrame) -> None:
    """Write malformed `CsvDelivery.records` to `QUARANTINE` and log a warning if there are any."""
    warn_malformed_records(
        store, store.write(QUARANTINE, records.dropna(subset="fault"))
    )


def warn_malformed_records(store: TableStore, malformed_count: int) -> None:
    if malformed_count:
        log.warning(
            "%d CSV records could not be read; see %s",
            malformed_count,
            store.path(QUARANTINE),
        )


def _file_columns(table: Table) -> list[str]:
    """Return the columns read from a file's contents, excluding those derived from its path."""
    return [name for name in table.columns if name not in ("feed", "archivo")]


def _declared_columns() -> Column:
    """Return an array column with the `_file_columns` for each row's `feed`."""
    columns_by_feed = {
        feed: _file_columns(table) for feed, table in _FEED_TABLES.items()
    }
    return _literal_map(columns_by_feed)[col("feed")]


def _literal_map(entries: Mapping[str, object]) -> Column:
    return create_map(*(lit(part) for entry in entries.items() for part in entry))
