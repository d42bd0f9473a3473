"""Row numbers, running totals and exact quantiles without a single-partition sort.

A window over a whole table, or over one huge group, runs in one task. These operators instead
range-partition and sort the data, materialize it so the sampled range boundaries cannot change, and
offset each partition by the total of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from roadlens.sources.scratch import pin

# `monotonically_increasing_id` stores the partition ID in its upper bits and the row index in the
# lower 33.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "id",
    start: Column | int = 1,
) -> DataFrame:
    """Add consecutive row numbers sorted by `order_by`, which should have no ties."""
    sorted_df = pin(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    row_number = start + col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    if len(sorted_df.inputFiles()) > 1:
        row_number += _partition_offset(
            partition_id, dict(sorted_df.groupBy(partition_id).count().collect())
        )
    return sorted_df.withColumn(name, row_number).drop("_slot")


def with_running_total(
    df: DataFrame, weight_col: str, order_by: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the sum of `weight_col` over the group's preceding rows, and the group `total`.

    Weights must be integers, and `order_by` must have no ties within a group.
    """
    sorted_df = pin(df.orderBy(*by, order_by).withColumn("_part", spark_partition_id()))
    partition_totals = sorted_df.groupBy(*by, "_part").agg(
        F.sum(weight_col).alias("_weight")
    )
    keyed_df = sorted_df.withColumn("_range", struct(*by, "_part"))
    if by:
        with_offsets = keyed_df.join(
            _compute_group_offsets(partition_totals, by), "_range"
        )
    else:
        weights = dict(partition_totals.collect())
        offset = _partition_offset(col("_part"), weights)
        total = sum(weights.values())
        with_offsets = keyed_df.withColumns(
            {"_offset": offset, "total": lit(total).cast("long")}
        )
    local_sum = F.sum(weight_col).over(
        Window.partitionBy("_range").orderBy(order_by)
    ) - col(weight_col)
    return with_offsets.select(
        *df.columns, (col("_offset") + local_sum).alias("before"), "total"
    )


def _partition_offset(partition_id: Column, sizes: Mapping[int, int]) -> Column:
    """Return the sum of `sizes`, one per shuffle partition, over those before `partition_id`."""
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    return get(
        lit(np.fromiter(accumulate(ordered_sizes, initial=0), np.int64)), partition_id
    )


def _compute_group_offsets(partition_totals: DataFrame, by: Sequence[str]) -> DataFrame:
    # A group has at most one row per partition, so the window stays small for any group size.
    group_window = Window.partitionBy(*by)
    return partition_totals.select(
        struct(*by, "_part").alias("_range"),
        (F.sum("_weight").over(group_window.orderBy("_part")) - col("_weight")).alias(
            "_offset"
        ),
        F.sum("_weight").over(group_window).alias("total"),
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null count `n` and one column per named quantile for each group.

    Quantile q is the value at zero-based position (n - 1) * q, rounded half up, so it always occurs
    in the data. Spark's `percentile` is avoided because it gathers each group in one task.
    """
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*by, value_col)
        .agg(count("*").alias("_ties"))
    )

    def quantile(q: float) -> Column:
        position = floor((col("total") - 1) * Decimal(str(q)) + Decimal("0.5"))
        return F.max(when(col("before") <= position, col(value_col)))

    return (
        with_running_total(value_counts, "_ties", value_col, by)
        .groupBy(*by)
        .agg(
            F.max("total").alias("n"),
            *(quantile(q).alias(name) for name, q in quantiles.items())
        )
    )
