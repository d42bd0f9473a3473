"""Arithmetic and aggregate expressions that handle invalid or empty input safely."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when(F.abs(number) < float("inf"), number)


def isin_integers(expression: str, values: Iterable[int]) -> Column:
    """Build an IN predicate for a large set of integers, avoiding the Py4J call per value of `isin`."""
    literals = ", ".join(f"{value}L" for value in values)
    return expr(f"{expression} IN ({literals})") if literals else lit(False)


def divide_or_numerator(number: Column, divisor: Column) -> Column:
    """Divide `number` by `divisor`, returning `number` if the divisor is 0 or null."""
    return coalesce(try_divide(number, divisor), number)


def divide_if_positive(number: Column, divisor: Column) -> Column:
    """Divide `number` by `divisor`, returning null unless the divisor is positive."""
    return when(divisor > 0, number / divisor)


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def mean_or_zero(value: Column | str) -> Column:
    return coalesce(avg(value), lit(0.0))


def min_row(*names: str) -> Column:
    """Aggregate a group to a struct of its smallest row by the given columns, with nulls last.

    Unlike `first` or `dropDuplicates`, the result does not depend on row order, so task retries are
    deterministic. Unlike a window function, it is partially aggregated before the shuffle.
    """
    fields = [
        field
        for name in names
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    has_value = reduce(or_, map(isnotnull, names))
    return F.min(when(has_value, struct(*fields)))
