"""Projections that evaluate expensive expressions only once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but prevent re-evaluation of expensive expressions such as parsing.

    Catalyst pushes a filter below a projection by inlining the expression at every reference to its
    column; a range check on a parsed time would parse it five more times. It never pushes a filter
    below the generator that produces the column, so a single-row generator acts as a barrier.
    """
    projected = df.withColumns(dict(columns))
    aliases = {name: f"_copy_of_{name}" for name in columns}
    generator = inline(array(struct(*columns))).alias(*aliases.values())
    return projected.select("*", generator).selectExpr(
        *(f"`{aliases.get(name, name)}` AS `{name}`" for name in projected.columns)
    )
