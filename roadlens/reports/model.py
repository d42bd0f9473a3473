"""Relationships between the ten model tables, and filter propagation across them."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from roadlens.functions.numeric import isin_integers
from roadlens.operators.lookup import lookup_join
from roadlens.schemas import (
    DIM_CALLE,
    DIM_DETECTOR,
    DIM_FECHA,
    DIM_UBICACION,
    FACT_MEDICION,
    FACT_SINIESTROS,
    MODEL_TABLES,
    PERFIL_TEMPORAL,
    PUNTOS_CRITICOS,
    RECOMENDACION_RADARES,
    TRAMOS_ANALITICA,
    Table,
)
from roadlens.session import run_concurrently
from roadlens.sources.csv_store import CsvStore

Model = Mapping[Table, DataFrame]

# Maximum number of keys to push down into a clustered table's scan. Larger sets use a semi join.
_MAX_PUSHDOWN_KEYS = 1000


@dataclass(frozen=True)
class Relationship:
    """A foreign key. Filters propagate from parent to child, and back only if it is one-to-one."""

    child: Table
    child_column: str
    parent: Table
    parent_column: str = "id"
    one_to_one: bool = False


RELATIONSHIPS = (
    Relationship(DIM_CALLE, "ubicacion", DIM_UBICACION),
    Relationship(FACT_SINIESTROS, "ubicacion_id", DIM_UBICACION),
    Relationship(FACT_SINIESTROS, "fecha_id", DIM_FECHA),
    Relationship(FACT_MEDICION, "fecha_id", DIM_FECHA),
    Relationship(FACT_MEDICION, "detector_id", DIM_DETECTOR),
    Relationship(PERFIL_TEMPORAL, "cod_detector", DIM_DETECTOR, "codigo"),
    Relationship(
        TRAMOS_ANALITICA, "cod_detector", DIM_DETECTOR, "codigo", one_to_one=True
    ),
    Relationship(
        PUNTOS_CRITICOS, "cod_detector", DIM_DETECTOR, "codigo", one_to_one=True
    ),
    Relationship(
        RECOMENDACION_RADARES, "cod_detector", DIM_DETECTOR, "codigo", one_to_one=True
    ),
)


def cross_filter(
    model: Model, filters: Mapping[Table, Column]
) -> dict[Table, DataFrame]:
    """Apply each filter to its table and propagate it to related tables. Null keys never match.

    `model` may be any subset of the ten tables. Rows are never duplicated, and tables unaffected
    by the filters are returned unchanged. A selective detector filter is pushed down, so only the
    matching Parquet pages of `fact_medicion` are read.
    """
    relationships = [
        rel for rel in RELATIONSHIPS if rel.child in model and rel.parent in model
    ]
    filtered = {
        table: model[table].where(condition) for table, condition in filters.items()
    }

    def propagate_filter(
        target: Table, target_key: str, source: Table, source_key: str
    ) -> None:
        keys_df = filtered[source].select(col(source_key).alias(target_key))
        df = filtered.get(target, model[target])
        key_rows = (
            keys_df.dropna().take(_MAX_PUSHDOWN_KEYS + 1)
            if target_key == target.cluster_by
            else None
        )
        if key_rows is not None and len(key_rows) <= _MAX_PUSHDOWN_KEYS:
            filtered[target] = df.where(
                isin_integers(target_key, (key for (key,) in key_rows))
            )
        else:
            filtered[target] = lookup_join(
                df, keys_df, [target_key], "left_semi"
            ).select(*df.columns)

    # The hierarchy is one level deep, so one upward pass and one downward pass are enough.
    for rel in relationships:
        if rel.one_to_one and rel.child in filters:
            propagate_filter(rel.parent, rel.parent_column, rel.child, rel.child_column)
    for rel in relationships:
        if rel.parent in filtered:
            propagate_filter(rel.child, rel.child_column, rel.parent, rel.parent_column)
    return {**model, **filtered}


def export_model(model: Model, target: CsvStore) -> None:
    """Write the tables as CSV, overwriting any previous export."""
    writes = [partial(target.write, table, df) for table, df in model.items()]
    run_concurrently(target.spark, writes)


def import_model(source: CsvStore) -> dict[Table, DataFrame]:
    """Read, clean and cast a CSV export, and register each table as a temp view under its name."""
    model = {table: source.read_cleaned(table) for table in MODEL_TABLES}
    for table, df in model.items():
        df.createOrReplaceTempView(table.name)
    return model
