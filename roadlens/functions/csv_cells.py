"""Column expressions for splitting CSV records and parsing their cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    from_csv,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

from roadlens.functions.text import strip, without_null_tokens

# RFC 4180 quoting. By default Spark escapes with a backslash, trims cells on write and drops
# a NUL character next to a quote.
QUOTE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A Unicode noncharacter, which should not occur in input text.
_END_SENTINEL = "\ufffe"

_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*|\.\d+) *\z"

# Header normalization: accented letters to replace and encoding artifacts to remove.
_ACCENTED, _PLAIN = "áéíóúñ", "aeioun"
_ENCODING_ARTIFACTS = "\N{BYTE ORDER MARK}\N{REPLACEMENT CHARACTER}"


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted cell. Only a cell's leading quote opens one."""
    complete_cells_pattern = f'(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+'
    return text.contains('"') & text.rlike(
        rf"\A{complete_cells_pattern}{_OPEN_QUOTE_PATTERN}\z"
    )


def has_stray_quote(text: Column) -> Column:
    """Check for a quote that neither encloses a whole cell nor is escaped inside a quoted cell."""
    quoted_cell_pattern = rf',{_OPEN_QUOTE_PATTERN}"(?=,|\z)'
    return regexp_replace(concat(lit(","), text), quoted_cell_pattern, "").contains('"')


def split_cells(record: Column, width: int) -> Column:
    """Split a record into at least its first `width` cells, or all if fewer. Empty cells are ''."""
    # `from_csv` returns null for both empty and missing cells, so a sentinel marks the record's end.
    names = [f"cell_{i}" for i in range(width)]
    schema = ", ".join(f"{name} string" for name in names)
    parsed = from_csv(concat(record, lit(f",{_END_SENTINEL}")), schema, QUOTE_OPTIONS)

    def to_array(cells: Column) -> Column:
        return array(
            *(coalesce(cells[name], lit("")) for name in names), lit(_END_SENTINEL)
        )

    def truncate_at_sentinel(cells: Column) -> Column:
        data_cells = F.slice(
            cells, 1, array_position(cells, _END_SENTINEL).cast("int") - 1
        )
        # An unclosed quote makes the sentinel part of the last cell, so remove it there too.
        return transform(
            data_cells, lambda cell: replace(cell, lit(f",{_END_SENTINEL}"))
        )

    parsed_cells = transform(transform(array(parsed), to_array), truncate_at_sentinel)[
        0
    ]
    return when(record.contains('"'), parsed_cells).otherwise(split(record, ","))


def column_name(header_cell: Column) -> Column:
    """Normalize a header cell: lowercase it, replace spaces with underscores and remove accents."""
    lowered = lower(strip(translate(header_cell, _ENCODING_ARTIFACTS, "")))
    return translate(lowered, f" {_ACCENTED}", f"_{_PLAIN}")


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse a cell as `string`, `bigint` or `double`. Null tokens and malformed numbers become null."""
    if data_type == "bigint":
        return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))
    if data_type == "double":
        number = when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast(data_type))
        return nullif(nullif(number, lit(math.inf)), lit(-math.inf))
    return without_null_tokens(cell)
