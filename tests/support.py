"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from roadlens.schemas import Table
from roadlens.sql_specs import spec_steps

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_WINDOW_TYPE = pa.struct({"start": pa.string(), "end": pa.string()})


def write_input(
    data_dir: Path, table: Table, rows: Iterable[Mapping], part: str = ""
) -> Path:
    """Write a raw input table, or one `part` file of it. Columns missing from a row are null."""
    schema = {
        name: _ARROW_TYPES.get(dtype, _WINDOW_TYPE)
        for name, dtype in table.columns.items()
    }
    arrow_table = pa.Table.from_pylist(list(rows), pa.schema(schema))
    path = data_dir / f"{table.name}.parquet" / (part and f"{part}.parquet")
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table, path)
    return path


def write_files(base_dir: Path, contents: Mapping[str, str]) -> None:
    for name, text in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted so small floating-point differences do not affect order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            () if row[n] is None else (round(row[n], 5) if is_float[n] else row[n],)
            for n in column_order
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = as_tuples(actual)
    expected_rows = as_tuples(expected)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        rows_match = got == want or all(
            map(_values_match, actual.schema.names, got, want)
        )
        assert rows_match, f"{got} is not {want}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(column: str, a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        # The SQL specs project coordinates by a different method, which agrees to micrometres.
        tolerance = 1e-5 if column.endswith("_m") else 1e-9
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=tolerance)
    return a == b


def assert_clusters_converged(points: pd.DataFrame, labels: pd.Series) -> float:
    """Assert that each point is assigned to its nearest centroid and return the k-means cost."""
    squared_distances = ((points - points.groupby(labels).transform("mean")) ** 2).sum(
        axis=1
    )
    for _, centroid in points.groupby(labels).mean().iterrows():
        assert (
            squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-12
        ).all()
    return squared_distances.sum()


class SqlSpecRunner:
    """Run the SQL specifications in DuckDB against the input tables in a directory."""

    def __init__(self, data_dir: str | Path) -> None:
        self._db = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self._db.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def __getitem__(self, name: str) -> pa.Table:
        for step, statement in spec_steps(name).items():
            self._db.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {statement}")
        return pa.table(self._db.sql(f"FROM {name}"))


def get_parquet_mtimes(base_dir: Path) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time, to detect rewrites."""
    return {
        str(p.relative_to(base_dir)): p.stat().st_mtime_ns
        for p in base_dir.rglob("*.parquet")
    }
