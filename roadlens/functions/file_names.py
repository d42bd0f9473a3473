"""Parsing of file paths and of Spanish dates in file and resource names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    least,
    lit,
    lower,
    make_date,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    try_element_at,
    url_decode,
    when,
)

# Spanish month names in calendar order. September has two accepted spellings.
MONTH_NUMBERS = {
    "enero": 1,
    "febrero": 2,
    "marzo": 3,
    "abril": 4,
    "mayo": 5,
    "junio": 6,
    "julio": 7,
    "agosto": 8,
    "septiembre": 9,
    "setiembre": 9,
    "octubre": 10,
    "noviembre": 11,
    "diciembre": 12,
}
# Three-letter Spanish month abbreviations in calendar order.
MONTH_ABBREVIATIONS = (
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
)


def relative_path(uri: Column, depth: int) -> Column:
    """Return the percent-decoded path of a Spark file URI without its first `depth` folders."""
    encoded_path = regexp_replace(uri, rf"\A[^:/]+:(//[^/]*)?(/[^/]+){{{depth}}}/", "")
    # Escape plus signs, which `url_decode` would otherwise turn into spaces.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def extract_month(name: Column) -> Column:
    """Return the lowest month number whose full name appears in `name`, or null if none does."""
    lowered = lower(name)
    return least(
        *(
            when(lowered.contains(month), number)
            for month, number in MONTH_NUMBERS.items()
        )
    )


def extract_years(name: Column) -> Column:
    """Extract all non-overlapping four-digit groups, from left to right."""
    return regexp_extract_all(name, lit(r"\d{4}"), 0).cast("array<int>")


def extract_year(name: Column) -> Column:
    """Return the last four-digit group, or null if there is none."""
    return try_element_at(extract_years(name), lit(-1))


def period_of_file(name: Column) -> Column:
    """Return a delivery's period as YYYYMM, or null without a month. A missing year defaults to 0."""
    return (coalesce(extract_year(name), lit(0)) * 100 + extract_month(name)).cast(
        "long"
    )


def extract_abbreviated_month_dates(name: Column) -> Column:
    """Return the first day of each month formatted like `ene-2022`, `ene_2022` or `ene 2022`."""
    pattern = rf"(?:{'|'.join(MONTH_ABBREVIATIONS)})[-_ ](?!0000)\d{{4}}"

    def to_month_start(token: Column) -> Column:
        month = array_position(lit(list(MONTH_ABBREVIATIONS)), substring(token, 1, 3))
        return make_date(substring(token, -4, 4).cast("int"), month.cast("int"), lit(1))

    return transform(regexp_extract_all(lower(name), lit(pattern), 0), to_month_start)
