"""Publish the analytics tables and all charts from a warehouse without modifying it."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadlens.analytics import danger
from roadlens.errors import RoadlensError
from roadlens.functions.temporal import WEEKDAYS
from roadlens.plans.build import TABLE_SPECS, model_needs, warn_if_stale
from roadlens.reports.dashboard import CHARTS, chart, build_slicer_filters
from roadlens.schemas import (
    ANALYTICS_TABLES,
    FACT_MEDICION,
    PUNTOS_CRITICOS,
    AGGREGATE_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from roadlens.session import run_concurrently
from roadlens.sources.scratch import scratch_scope
from roadlens.sources.store import TableStore
from roadlens.sources.task_size import small_tasks

# The union of all chart columns: dimensions first, then measures.
_CHART_COLUMNS = (
    *"cod_detector avenida latitud longitud categoria_peligrosidad prioridad_radar".split(),
    *"bin_no mes dia_semana hora".split(),
    *"crashes risk efficiency bin_start detectors share score volume position".split(),
    *WEEKDAYS,
)


def publish(warehouse: TableStore, target: TableStore) -> dict[str, DataFrame]:
    """Overwrite the four analytics tables and ten `report_` tables in `target`; return the reports.

    The raw feeds are not required. A missing table or column is reported before anything is
    written. Danger classification is initialized deterministically, so the same warehouse always
    produces the same charts.
    """
    if str(target.root) == str(warehouse.root):
        raise RoadlensError(
            f"publish to a folder other than the warehouse, {warehouse.root}"
        )
    required_tables = [
        table
        for table in WAREHOUSE_TABLES
        if any(table in model_needs(t) for t in ANALYTICS_TABLES)
    ]
    model = warehouse.read_all(required_tables)
    warn_if_stale(warehouse, required_tables, "the report")

    def build_table(table: Table) -> DataFrame:
        transform = (
            danger.classify_repeatably
            if table is PUNTOS_CRITICOS
            else TABLE_SPECS[table].make
        )
        return transform(
            *(
                build_table(dep) if dep in AGGREGATE_TABLES else model[dep]
                for dep in TABLE_SPECS[table].needs
            )
        )

    def publish_table(table: Table) -> None:
        target.write(table, build_table(table))
        model[table] = target.read(table)

    def publish_chart(name: str) -> tuple[str, DataFrame]:
        chart_df = chart(model, name, build_slicer_filters(name))
        table = Table(f"report_{name}", dict(chart_df.dtypes))
        target.write(table, chart_df)
        return table.name, target.read(table)

    with scratch_scope(), small_tasks(warehouse.spark, model[FACT_MEDICION].count()):
        while pending := [table for table in ANALYTICS_TABLES if table not in model]:
            ready = [table for table in pending if model.keys() >= model_needs(table)]
            run_concurrently(
                target.spark, [partial(publish_table, table) for table in ready]
            )
        return dict(
            run_concurrently(
                target.spark, [partial(publish_chart, name) for name in CHARTS]
            )
        )


def union_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the published charts, adding a `chart` name column. Missing columns are null."""
    labeled_dfs = (df.withColumn("chart", lit(name)) for name, df in charts.items())
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select("chart", *_CHART_COLUMNS)
