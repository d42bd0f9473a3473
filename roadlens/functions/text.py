"""Column expressions for cleaning strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    expr,
    lit,
    nullif,
    regexp_replace,
    when,
)

# The publishers' placeholders for missing values. Matching is exact, so "No" and "NO " are kept.
NULL_TOKENS = (
    "",
    "N/A",
    " N/A",
    "NO",
    " NO",
    "SIN DATOS",
    " SIN DATOS",
    "SIN DATOS ",
    " SIN DATOS ",
)

# The lookbehind allows a trailing match only at the start of a whitespace run, which keeps matching
# linear on strings with long internal runs.
_EDGE_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def without_null_tokens(text: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null, leaving other text unchanged."""
    # `isin` would generate code for every token and column, exceeding the JVM's compilation limit.
    return when(~array_contains(expr(f"array{NULL_TOKENS!r}"), text), text)


def strip(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends, including tabs and no-break spaces, unlike `trim`."""
    return regexp_replace(text, _EDGE_WHITESPACE_PATTERN, "")


def strip_columns(*names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that applies `strip` to each named column."""
    return {name: strip(name) for name in names}


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def printable(text: Column) -> Column:
    """Strip leading and trailing whitespace, then remove control characters."""
    return regexp_replace(text, rf"{_EDGE_WHITESPACE_PATTERN}|\p{{Cc}}", "")
