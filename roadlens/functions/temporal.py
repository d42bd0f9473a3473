"""Date and time expressions for the feeds' formats, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lpad,
    substring,
    substring_index,
    timestamp_add,
    to_date,
    unix_date,
    weekday,
    when,
)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_YMD_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_DMY_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_TIME_PART_PATTERN = r"[+-]?\d{1,9}(?::|\z)"


def parse_date(text: Column) -> Column:
    """Parse a year-month-day or day/month/year date, returning null if it is invalid."""
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    from_dmy = when(text.rlike(_DMY_PATTERN), concat_ws("-", year, month, day))
    from_ymd = when(text.rlike(_YMD_PATTERN), text)
    return when(text.contains("/"), from_dmy).otherwise(from_ymd).try_cast("date")


def has_explicit_hour(text: Column) -> Column:
    """Check whether a time string starts with a numeric hour rather than defaulting to midnight."""
    return coalesce(text.rlike(rf"\A{_TIME_PART_PATTERN}"), lit(False))


def parse_hour(text: Column) -> Column:
    """Parse the hour from `H:M[:S]` or a bare number. The range is not validated."""
    hour = substring_index(text, ":", 1)
    return when(has_explicit_hour(text), hour.cast("long")).otherwise(
        _time_part_fallback(text)
    )


def parse_minute(text: Column) -> Column:
    """Parse the minute from `H:M[:S]`. The range is not validated."""
    minute = substring_index(substring_index(text, ":", 2), ":", -1)
    has_minute = text.rlike(rf"\A[^:]*:{_TIME_PART_PATTERN}")
    return when(has_minute, minute.cast("long")).otherwise(_time_part_fallback(text))


def _time_part_fallback(text: Column) -> Column:
    """Return null for a malformed `H:M` value, or 0 for an omitted time component."""
    return when(text.contains(":"), None).otherwise(0)


def is_valid_time(hour: Column, minute: Column) -> Column:
    return hour.between(0, 23) & minute.between(0, 59)


def make_local_timestamp(
    date: Column, hour: Column, minute: Column | int = 0
) -> Column:
    """Build a wall-clock `timestamp_ntz` from a date and a valid time of day."""
    return timestamp_add("MINUTE", hour * 60 + minute, date.cast("timestamp_ntz"))


def epoch_minutes(date: Column, hour: Column, minute: Column | int = 0) -> Column:
    """Return the wall-clock minutes since 1970-01-01 00:00."""
    return (unix_date(date).cast("long") * 24 + hour) * 60 + minute


def minutes_between(start: Column, end: Column) -> Column:
    """Return elapsed wall-clock minutes. Avoids `timestampdiff`, which uses the session time zone."""
    return (end - start).cast("interval minute").cast("long")


def format_time(hour: Column, minute: Column) -> Column:
    """Format a time as `HH:mm:00`, or return null if either component is null."""
    hh, mm = (lpad(part.cast("string"), 2, "0") for part in (hour, minute))
    return concat(hh, lit(":"), mm, lit(":00"))


def extract_hour(text: Column) -> Column:
    return substring(text, 1, 2).cast("long")


def weekday_name(date: Column | str) -> Column:
    return get(lit(list(WEEKDAYS)), weekday(date))


def is_weekend(date: Column | str) -> Column:
    return weekday(date) >= WEEKDAYS.index("saturday")


def date_to_period(date: Column | str) -> Column:
    """Convert a date to a YYYYMM integer, comparable with `period_of_file`."""
    return (F.year(date) * 100 + F.month(date)).cast("long")


def format_year_month(date: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return substring(to_date(date).cast("string"), 1, 7)
