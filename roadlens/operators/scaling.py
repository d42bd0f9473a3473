"""Scaling and binning based on table-level aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, when

from roadlens.functions.numeric import divide_or_numerator
from roadlens.operators.lookup import lookup_join


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row `summary` to every row, using a scalar subquery."""
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def scale_by_max(
    df: DataFrame, columns: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each of `columns` divided by its maximum, globally or within non-null `by` groups.

    A maximum of 0 is treated as 1. `df` is read twice, so it should be materialized.
    """
    max_cols = {name: f"_max_{name}" for name in columns}
    maxima = df.groupBy(*by).agg(
        *(F.max(columns[name]).alias(max_col) for name, max_col in max_cols.items())
    )
    with_maxima = lookup_join(df, maxima, by) if by else with_summary(df, maxima)
    scaled = {
        name: divide_or_numerator(columns[name], col(max_col))
        for name, max_col in max_cols.items()
    }
    return with_maxima.withColumns(scaled).drop(*max_cols.values())


def with_equal_width_bins(df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Add a zero-based `bin_no` and `bin_start`. The maximum goes in the last bin; nulls get none."""
    value_range = F.max(value_col) - F.min(value_col)
    bin_params = df.agg(
        F.min(value_col).alias("_low"),
        when(value_range > 0, value_range / num_bins).otherwise(1.0).alias("_width"),
    )
    low, width = col("_low"), col("_width")
    bin_index = floor((col(value_col) - low) / width)
    return (
        with_summary(df, bin_params)
        .withColumn(
            "bin_no", when(bin_index >= num_bins, num_bins - 1).otherwise(bin_index)
        )
        .withColumn("bin_start", low + col("bin_no") * width)
        .drop("_low", "_width")
    )
