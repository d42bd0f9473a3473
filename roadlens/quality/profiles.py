"""Profiling statistics for stored tables, each computed in a single pass."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from roadlens.functions.numeric import sum_or_zero
from roadlens.reports.model import RELATIONSHIPS, Model, Relationship
from roadlens.schemas import Table


def count_table_rows(model: Model, output_col: str) -> DataFrame:
    """Return the row count for each `table_name` in a column named `output_col`."""
    return _aggregate_per_table(model, lambda _: [count("*").alias(output_col)])


def count_rows_and_nulls(model: Model) -> DataFrame:
    """Return the row count and null cell count for each `table_name`."""

    def build_aggregates(table: Table) -> list[Column]:
        null_count = count("*") * len(table.columns) - sum(map(count, table.columns))
        return [count("*").alias("row_count"), null_count.alias("null_cells")]

    return _aggregate_per_table(model, build_aggregates)


def profile_columns(model: Model) -> DataFrame:
    """Return each table column's row count, null count and, for strings, total length."""

    def build_column_stats(name: str, dtype: str) -> Column:
        total_length = sum_or_zero(length(name)) if dtype == "string" else lit(None)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            total_length.cast("long").alias("text_chars"),
        )

    def build_aggregates(table: Table) -> list[Column]:
        return [
            array(
                *(build_column_stats(*column) for column in table.columns.items())
            ).alias("columns")
        ]

    return _aggregate_per_table(model, build_aggregates).select(
        "table_name", inline("columns")
    )


def check_referential_integrity(model: Model) -> DataFrame:
    """Report null keys, orphans, unreferenced parents and maximum fan-out per relationship."""
    return reduce(
        DataFrame.union,
        (_check_relationship(relationship, model) for relationship in RELATIONSHIPS),
    )


def _check_relationship(relationship: Relationship, model: Model) -> DataFrame:
    child_counts = (
        model[relationship.child]
        .groupBy(col(relationship.child_column).alias("key"))
        .count()
    )
    parents = model[relationship.parent].select(
        col(relationship.parent_column).alias("parent")
    )
    foreign_key = col("key")
    parent_key = col("parent")
    num_children = col("count")
    return child_counts.join(parents, foreign_key == parent_key, "full").agg(
        lit(relationship.child.name).alias("child_table"),
        lit(relationship.child_column).alias("child_column"),
        lit(relationship.parent.name).alias("parent_table"),
        sum_or_zero(num_children).alias("child_rows"),
        sum_or_zero(when(foreign_key.isNull(), num_children)).alias("null_keys"),
        sum_or_zero(
            when(foreign_key.isNotNull() & parent_key.isNull(), num_children)
        ).alias("orphans"),
        count_if(num_children.isNull()).alias("unused_parents"),
        coalesce(F.max(when(parent_key.isNotNull(), num_children)), lit(0)).alias(
            "max_children"
        ),
    )


def _aggregate_per_table(
    model: Model, build_aggregates: Callable[[Table], Iterable[Column]]
) -> DataFrame:
    summaries = (
        df.agg(lit(table.name).alias("table_name"), *build_aggregates(table))
        for table, df in model.items()
    )
    return reduce(DataFrame.union, summaries)
