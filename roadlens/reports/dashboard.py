"""Compute dashboard charts from the stored tables, applying the user's slicer filters."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame

from roadlens.analytics.segments import MIN_RELIABLE_VOLUME
from roadlens.reports import charts
from roadlens.reports.model import Model, cross_filter
from roadlens.reports.slicers import category_in, volume_between
from roadlens.schemas import (
    DIM_DETECTOR,
    PERFIL_TEMPORAL,
    PUNTOS_CRITICOS,
    RECOMENDACION_RADARES,
    TRAMOS_ANALITICA,
    Table,
)

# Chart name -> (source table, function that builds the chart data).
CHARTS = {
    "crash_map": (TRAMOS_ANALITICA, charts.crash_map),
    "avenue_indices": (TRAMOS_ANALITICA, charts.avenue_indices),
    "volume_histogram": (TRAMOS_ANALITICA, charts.volume_histogram),
    "speed_heatmap": (PERFIL_TEMPORAL, charts.speed_heatmap),
    "hourly_volume": (PERFIL_TEMPORAL, charts.hourly_volume),
    "monthly_volume": (PERFIL_TEMPORAL, charts.monthly_volume),
    "danger_share": (PUNTOS_CRITICOS, charts.danger_share),
    "danger_map": (PUNTOS_CRITICOS, charts.danger_map),
    "priority_funnel": (RECOMENDACION_RADARES, charts.priority_funnel),
    "camera_map": (RECOMENDACION_RADARES, charts.camera_map),
}


def chart(model: Model, name: str, filters: Mapping[Table, Column]) -> DataFrame:
    """Return the data for the named chart in `CHARTS`, cross-filtered by `filters`."""
    source_table, build_chart = CHARTS[name]
    binned_model = {
        **model,
        TRAMOS_ANALITICA: charts.with_volume_bins(model[TRAMOS_ANALITICA]),
    }
    submodel = {
        table: binned_model[table] for table in (source_table, DIM_DETECTOR, *filters)
    }
    return build_chart(cross_filter(submodel, filters)[source_table])


def build_slicer_filters(
    name: str,
    min_volume: int | None = None,
    max_volume: int | None = None,
    danger_classes: Collection[str] = (),
    priorities: Collection[str] = (),
) -> dict[Table, Column]:
    """Build the per-table filter conditions for a chart's slicers.

    Unless `min_volume` is set, segment charts exclude detectors that undercount, while temporal
    charts include all detectors.
    """
    if min_volume is None and CHARTS[name][0] is not PERFIL_TEMPORAL:
        min_volume = MIN_RELIABLE_VOLUME
    filters = {}
    if min_volume is not None or max_volume is not None:
        filters[TRAMOS_ANALITICA] = volume_between(min_volume, max_volume)
    if danger_classes:
        filters[PUNTOS_CRITICOS] = category_in("categoria_peligrosidad", danger_classes)
    if priorities:
        filters[RECOMENDACION_RADARES] = category_in("prioridad_radar", priorities)
    return filters
