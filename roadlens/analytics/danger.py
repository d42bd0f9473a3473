"""Assign danger classes to segments using k-means clustering on risk and efficiency."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit

from roadlens.errors import TooFewPointsError
from roadlens.operators.kmeans import SEED, KMeansResult, fit_kmeans, refine_kmeans
from roadlens.operators.ranking import with_row_numbers
from roadlens.session import run_concurrently
from roadlens.sources.scratch import pin

# Both features already range from 0 to 100, so no scaling is needed.
FEATURES = ("indice_riesgo", "indice_eficiencia")
# Class labels and their colours, as displayed in reports, ordered from safest to most dangerous.
CLASS_COLOURS = {
    "Seguro / Fluido": "Verde",
    "Precaución": "Amarillo",
    "Punto Crítico": "Rojo",
}


def classify(segments: DataFrame, seed: int = SEED) -> DataFrame:
    """Build `PUNTOS_CRITICOS`: segments with a danger class and colour. No class is left empty."""
    model = fit_kmeans(segments, FEATURES, len(CLASS_COLOURS), seed)
    if len(model.centres) < len(CLASS_COLOURS):
        raise TooFewPointsError(
            f"{len(CLASS_COLOURS)} danger classes need as many distinct pairs of risk and "
            f"efficiency, but the segments have {len(model.centres)}"
        )
    return _with_danger_class(segments, _danger_rank(model))


def classify_repeatably(segments: DataFrame) -> DataFrame:
    """Like `classify`, but initialize centroids at the safest, median and most dangerous segments.

    Initialization is deterministic, so the result does not depend on partitioning. A class may be
    empty.
    """
    danger_score = col("indice_riesgo") - col("indice_eficiencia")
    ranked = with_row_numbers(
        segments, [danger_score, "cod_detector"], "_place", start=0
    )
    last_index = ranked.count() - 1
    seed_indices = [0, last_index // 2, last_index]
    seed_rows = ranked.where(col("_place").isin(seed_indices)).select(
        "_place", array(*FEATURES)
    )
    points_by_index = dict(seed_rows.collect())
    initial_centroids = [
        tuple(points_by_index.get(index, (0.0, 0.0))) for index in seed_indices
    ]
    model = refine_kmeans(ranked, FEATURES, initial_centroids)
    rank = model.rank_by([risk - efficiency for risk, efficiency in model.centres])
    return _with_danger_class(ranked.drop("_place"), rank)


def sweep_cluster_counts(
    segments: DataFrame, k_values: Sequence[int] = range(2, 7)
) -> DataFrame:
    """Return k-means assignments and cost per k, omitting any k with too few distinct points."""
    points = pin(segments.select("cod_detector", *FEATURES))

    def run_kmeans(k: int) -> DataFrame:
        model = fit_kmeans(points, FEATURES, k)
        return points.where(lit(len(model.centres) == k)).select(
            lit(k).cast("long").alias("k"),
            *points.columns,
            (_danger_rank(model) + 1).alias("cluster_no"),
            lit(model.cost).alias("total_cost"),
        )

    results = run_concurrently(
        points.sparkSession, [partial(run_kmeans, k) for k in k_values]
    )
    return reduce(DataFrame.union, results)


def _danger_rank(model: KMeansResult) -> Column:
    """Return the zero-based rank of a row's cluster, by risk minus efficiency and then by risk."""
    return model.rank_by(
        [(risk - efficiency, risk) for risk, efficiency in model.centres]
    )


def _with_danger_class(segments: DataFrame, rank: Column) -> DataFrame:
    return segments.withColumns(
        {
            "categoria_peligrosidad": get(lit(list(CLASS_COLOURS)), rank),
            "color_sugerido_powerbi": get(lit(list(CLASS_COLOURS.values())), rank),
        }
    )
