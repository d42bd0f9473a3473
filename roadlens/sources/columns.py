"""Validate that Parquet files contain the columns declared in their table's schema.

When reading with an explicit schema, Spark fills missing columns with nulls. A renamed column would
therefore pass through every job undetected and turn the metrics derived from it into zeros.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roadlens.errors import MissingColumnError
from roadlens.schemas import Table


def require_columns(
    spark: SparkSession,
    table: Table,
    paths: Sequence[str],
    base_path: str | None = None,
) -> None:
    """Raise `MissingColumnError`, naming the column and a file, if a column is missing or renamed.

    Only Parquet footers are read, on the executors. Extra columns are allowed. A column missing
    from only some files may go undetected if no other column replaces it. `base_path` is the table
    root when `paths` are partition directories.
    """
    try:
        reader = spark.read.option("basePath", base_path) if base_path else spark.read
        merged_df = reader.parquet(*paths, mergeSchema=True)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    expected_columns = {name.lower() for name in table.columns}
    actual_columns = _lowercase_column_names(merged_df)
    if actual_columns == expected_columns:
        return

    def validate_file_columns(file: str) -> set[str]:
        file_columns = _lowercase_column_names(spark.read.parquet(file))
        partition_columns = {
            name for name in expected_columns if f"/{name}=" in file.lower()
        }
        if missing := sorted(expected_columns - file_columns - partition_columns):
            raise MissingColumnError(
                f"{table.name} has no column {', '.join(missing)}: "
                f"{file} has {', '.join(sorted(file_columns))}"
            )
        return file_columns

    # For each unexpected column not yet seen, binary search for a file that has it and validate it.
    files = sorted(map(unquote, merged_df.inputFiles()))
    seen_columns = validate_file_columns(files[0])
    while actual_columns - seen_columns - expected_columns:
        candidates = files
        while len(candidates) > 1:
            left = candidates[: len(candidates) // 2]
            right = candidates[len(candidates) // 2 :]
            left_columns = _lowercase_column_names(
                spark.read.parquet(*left, mergeSchema=True)
            )
            candidates = left if left_columns - seen_columns else right
        if not (new_columns := validate_file_columns(candidates[0]) - seen_columns):
            return
        seen_columns |= new_columns


def _lowercase_column_names(df: DataFrame) -> set[str]:
    return {name.lower() for name in df.columns}
