"""Day numbers, epoch seconds and text dates.

A day number counts days from 1960-01-01, as SAS does. Nothing here depends on the session time zone, and
anything outside the years 1 to 9999 becomes null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    substring,
    timestamp_add,
    weekday,
    weekofyear,
    when,
)

SECONDS_PER_DAY = 86_400

_UNIX_EPOCH = date(1970, 1, 1)
_UNIX_EPOCH_DAY_NUMBER = (_UNIX_EPOCH - date(1960, 1, 1)).days
_FIRST_UNIX_DAY = (date.min - _UNIX_EPOCH).days
_LAST_UNIX_DAY = (date.max - _UNIX_EPOCH).days


def day_number_to_epoch(day_number: Column) -> Column:
    """Seconds from 1970 to midnight UTC of the day. Fractions are floored; NaN and overflow give null."""
    fits = (day_number > -(2**31) - 1) & (day_number < 2**31)
    return when(fits, (floor(day_number) - _UNIX_EPOCH_DAY_NUMBER) * SECONDS_PER_DAY)


def day_number_to_date(day_number: Column) -> Column:
    """The date of a whole day number."""
    unix_day = day_number.cast("bigint") - _UNIX_EPOCH_DAY_NUMBER
    return when(
        unix_day.between(_FIRST_UNIX_DAY, _LAST_UNIX_DAY),
        date_from_unix_date(unix_day.cast("int")),
    )


def _is_in_date_range(seconds: Column) -> Column:
    return seconds.between(
        _FIRST_UNIX_DAY * SECONDS_PER_DAY, (_LAST_UNIX_DAY + 1) * SECONDS_PER_DAY - 1
    )


def epoch_to_date(seconds: Column) -> Column:
    """The UTC date of a count of seconds since 1970."""
    return when(
        _is_in_date_range(seconds),
        date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int")),
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """The UTC wall time of a count of seconds since 1970, as a timestamp without time zone."""
    origin = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return when(_is_in_date_range(seconds), timestamp_add("SECOND", seconds, origin))


def parse_compact_date(text: Column, pattern: str) -> Column:
    """Read exactly eight digits laid out as ``pattern``, such as ``MMddyyyy``. Anything else gives null."""
    year, month, day = (
        substring(text, pattern.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    # Parsing by pattern would go through the session's time zone, in which some days do not exist.
    return when(
        text.rlike(r"\A[0-9]{8}\z") & (year != "0000"),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def extract_date_parts(day: Column) -> list[Column]:
    """Day of month, ISO week, month, calendar year and ISO weekday (Monday is 1) of a date.

    The year is not the ISO week's own, so 2016-01-01 lies in week 53 and year 2016.
    """
    return [
        dayofmonth(day).alias("day"),
        weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        (weekday(day) + 1).alias("weekday"),
    ]


def days_between(first: Column, last: Column) -> Column:
    """Days from one day number to a later or equal one; null if they are out of order."""
    return when(last >= first, last.cast("bigint") - first)
