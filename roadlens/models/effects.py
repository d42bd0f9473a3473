"""An additive model with one effect per group, fitted and applied using only joins.

A network has millions of detectors and each needs its own parameters, so the parameters are stored
in DataFrames rather than in a vector on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from roadlens.operators.lookup import lookup_join
from roadlens.sources.scratch import pin

# Shrink each group's effect towards zero, as if it had this many extra rows with zero residual.
_PRIOR_ROWS = 1


@dataclass(frozen=True)
class GroupEffects:
    """Holds the key columns of each grouping and a table with one `effect` per key."""

    tables: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, groupings: Sequence[Sequence[str]]
    ) -> GroupEffects:
        """Fit the first grouping to the mean of `target` and each later one to the residuals."""
        group_cols = dict.fromkeys(name for grouping in groupings for name in grouping)
        agg_exprs = F.sum(target).alias("sum"), count(target).alias("n")
        group_stats = pin(df.groupBy(*group_cols).agg(*agg_exprs))
        residual_sum = F.sum(col("sum") - col("n") * col("estimate"))
        model = cls()
        for grouping in groupings:
            effect = residual_sum / (F.sum("n") + (_PRIOR_ROWS if model.tables else 0))
            table = pin(
                model.estimate(group_stats)
                .groupBy(*grouping)
                .agg(effect.alias("effect"))
            )
            model = cls((*model.tables, (grouping, table)))
        return model

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add `estimate`, dropping rows whose first group is unseen. Later unseen groups add 0."""
        estimated = df.withColumn("estimate", lit(0.0))
        for position, (grouping, table) in enumerate(self.tables):
            how = "left" if position else "inner"
            estimated = (
                lookup_join(estimated, table, grouping, how, skewed_like=df)
                .withColumn("estimate", col("estimate") + coalesce("effect", lit(0.0)))
                .drop("effect")
            )
        return estimated
