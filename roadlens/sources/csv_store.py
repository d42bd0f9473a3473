"""Export tables as CSV for external tools and read them back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from roadlens.functions.csv_cells import QUOTE_OPTIONS
from roadlens.functions.text import null_if_empty, printable
from roadlens.schemas import Table
from roadlens.sources.store import TableFolder

# Without an explicit line separator, Spark rewrites line breaks inside fields.
_CSV_OPTIONS = {"header": True, "lineSep": "\n", **QUOTE_OPTIONS}
# Multiline CSV is not splittable (one task reads a whole file), so limit the file size.
_MAX_ROWS_PER_FILE = 2_000_000


class CsvStore(TableFolder):
    """Store each table as a directory of CSV files with headers."""

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table."""
        writer = df.select(*table.columns).write.option(
            "maxRecordsPerFile", _MAX_ROWS_PER_FILE
        )
        with self._rewriting(table) as path:
            writer.csv(path, mode="overwrite", **_CSV_OPTIONS)

    def read(self, table: Table) -> DataFrame:
        """Read the table exactly as written, except that empty strings become null."""
        return self._scan(table, table.ddl)

    def read_cleaned(self, table: Table) -> DataFrame:
        """Read and clean the table for reporting, tolerating externally edited files.

        Values are trimmed and stripped of control characters. Those that are then empty, or cannot
        be cast to their column's type, become null.
        """

        def clean_column(name: str) -> Column:
            column = col(name)
            data_type = table.columns[name]
            if data_type == "string":
                return null_if_empty(printable(column))
            # Try a direct cast first, since most numbers need no cleaning.
            return coalesce(
                column.try_cast(data_type), printable(column).try_cast(data_type)
            )

        raw_df = self._scan(
            table, ", ".join(f"`{name}` string" for name in table.columns)
        )
        return raw_df.withColumns({name: clean_column(name) for name in table.columns})

    def _scan(self, table: Table, ddl: str) -> DataFrame:
        return self.spark.read.csv(
            str(self.require(table)), ddl, multiLine=True, **_CSV_OPTIONS
        )
