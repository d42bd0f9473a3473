"""An interval overlap join, implemented as an equi-join.

Two closed intervals overlap exactly when the later start lies inside the other interval. Each
interval is bucketed into a few calendar blocks sized to its length, and each start date probes the
one block of every size that contains it. So a span of centuries costs no more than one of months,
and distant intervals are never compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    lit,
    month,
    sequence,
    struct,
    year,
)

from roadlens.operators.lookup import fan_out_join

# Block sizes in months. Twelve blocks of the largest size cover every four-digit year.
_BLOCK_SIZES = [1, 12, 144, 1728, 20736]
_BLOCKS_PER_INTERVAL = 12


def find_overlapping_pairs(
    intervals: DataFrame, start_col: str, end_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each pair of distinct rows in a group whose date intervals overlap, exactly once.

    The result has the `group_cols` columns, and the two rows as structs `earlier` and `later`.
    """
    other_cols = [name for name in intervals.columns if name != start_col]
    row_struct = struct(start_col, *other_cols)
    start_month = _month_number(start_col)
    end_month = _month_number(end_col)
    block_size = col("_size")
    eligible_sizes = F.filter(
        lit(_BLOCK_SIZES), lambda n: end_month - start_month < n * _BLOCKS_PER_INTERVAL
    )
    bucketed = intervals.withColumn("_size", get(eligible_sizes, 0)).select(
        *group_cols,
        "_size",
        explode(
            sequence(floor(start_month / block_size), floor(end_month / block_size))
        ).alias("_block"),
        row_struct.alias("earlier"),
    )
    probes = intervals.withColumn("_size", explode(lit(_BLOCK_SIZES))).select(
        *group_cols,
        "_size",
        floor(start_month / block_size).alias("_block"),
        row_struct.alias("later"),
    )
    earlier, later = col("earlier"), col("later")
    return (
        fan_out_join(probes, bucketed, [*group_cols, "_size", "_block"])
        .where((earlier < later) & (later[start_col] <= earlier[end_col]))
        .select(*group_cols, "earlier", "later")
    )


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)
