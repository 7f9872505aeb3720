"""Date and time expressions for transfers. All results are independent of the session time zone."""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersieve.config import BASE_DATE

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# H:mm or H:mm:ss in 24-hour format. Unlike ``$``, ``\z`` does not allow a trailing newline.
_TIME_OF_DAY_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def is_valid_time(time_col: str) -> Column:
    """Return whether the string is a valid time of day (false for null)."""
    return F.coalesce(
        F.regexp_like(time_col, F.lit(_TIME_OF_DAY_PATTERN)), F.lit(False)
    )


def parse_hour(time_col: str, default: int) -> Column:
    """Extract the hour from a time string, or return ``default`` if it is invalid."""
    return F.when(
        is_valid_time(time_col), F.substring_index(time_col, ":", 1).try_cast("int")
    ).otherwise(default)


def parse_second_of_day(time_col: str) -> Column:
    """Parse a time string into seconds since midnight, or null if it is invalid."""
    hour = f"try_cast(substring_index({time_col}, ':', 1) AS int)"
    minute = f"try_cast(substring({time_col}, instr({time_col}, ':') + 1, 2) AS int)"
    second = f"coalesce(try_cast(nullif(substring({time_col}, instr({time_col}, ':') + 4, 2), '') AS int), 0)"
    return F.when(
        is_valid_time(time_col),
        F.expr(f"{hour} * {SECONDS_PER_HOUR} + {minute} * 60 + {second}"),
    )


def to_offset_seconds(day_col: str, time_col: str) -> Column:
    """Return seconds since the start of the base date, or null if the day is null or the time is invalid."""
    return F.col(day_col).cast("long") * SECONDS_PER_DAY + parse_second_of_day(time_col)


def to_timestamp(
    offset_seconds: Column, base_date: datetime.date = BASE_DATE
) -> Column:
    """Convert seconds since midnight UTC on the base date to a timestamp."""
    return F.timestamp_seconds(offset_seconds + calendar.timegm(base_date.timetuple()))


def offset_to_date(
    day_offset: Column | str, base_date: datetime.date = BASE_DATE
) -> Column:
    """Convert a day offset from the base date to a calendar date."""
    return F.date_add(F.lit(base_date.isoformat()).cast("date"), day_offset)
