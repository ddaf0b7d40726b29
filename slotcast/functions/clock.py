"""Time-of-day and day-of-week features derived from an ``H:M`` time string and a day index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    day,
    floor,
    lit,
    make_timestamp_ntz,
    month,
    pmod,
    substring_index,
    when,
    year,
)

from slotcast.functions.numeric import INTEGER_PATTERN, flag

# Dayparts as inclusive (start, end) hour ranges.
EARLY_MORNING_HOURS = (0, 5)
MORNING_HOURS = (6, 10)
AFTERNOON_HOURS = (11, 15)
EVENING_HOURS = (16, 20)
MORNING_RUSH_HOURS = (7, 9)
EVENING_RUSH_HOURS = (17, 19)

WEEKEND_DAYS = (5, 6)
SLOT_MINUTES = 15

_CLOCK_PATTERN = rf"\A{INTEGER_PATTERN}(?:\z|:{INTEGER_PATTERN}(?:\z|:))"


def parse_clock(time_str: Column) -> tuple[Column, Column]:
    """Parse a time string into hour and minute; both are null if either fails to parse.

    The minute defaults to 0 without a colon, fields after the minute are ignored, and ranges are not validated.
    """
    hour_and_minute = substring_index(concat(time_str, lit(":0")), ":", 2)
    hour = substring_index(time_str, ":", 1).try_cast("int")
    minute = substring_index(hour_and_minute, ":", -1).try_cast("int")
    is_valid = time_str.rlike(_CLOCK_PATTERN) & hour.isNotNull() & minute.isNotNull()
    return when(is_valid, hour), when(is_valid, minute)


def minutes_since_midnight(hour: Column, minute: Column) -> Column:
    """Return the minutes since midnight, as a bigint to avoid overflow on out-of-range hours."""
    return hour.cast("bigint") * 60 + minute


def is_valid_hour(hour: Column) -> Column:
    """Return whether the hour is between 0 and 23."""
    return hour.between(0, 23)


def quarter_hour_slot(hour: Column, minute: Column) -> Column:
    """Return the 15-minute slot index (0 to 95), or null if the time is not a valid slot start."""
    is_slot_start = is_valid_hour(hour) & minute.isin(*range(0, 60, SLOT_MINUTES))
    return when(
        is_slot_start, (minutes_since_midnight(hour, minute) / SLOT_MINUTES).cast("int")
    )


def time_slot(hour: Column) -> Column:
    """Bucket the hour: 0 early morning, 1 morning, 2 afternoon, 3 evening, 4 any other hour or null."""
    return (
        when(hour.between(*EARLY_MORNING_HOURS), 0)
        .when(hour.between(*MORNING_HOURS), 1)
        .when(hour.between(*AFTERNOON_HOURS), 2)
        .when(hour.between(*EVENING_HOURS), 3)
        .otherwise(4)
    )


def daypart_flags(hour: Column) -> dict[str, Column]:
    """Return a 0/1 indicator column for each daypart; all are 0 for a null hour."""
    return {
        "is_morning": flag(hour.between(*MORNING_HOURS)),
        "is_afternoon": flag(hour.between(*AFTERNOON_HOURS)),
        "is_evening": flag(hour.between(*EVENING_HOURS)),
        "is_night": flag(~hour.between(MORNING_HOURS[0], EVENING_HOURS[1])),
    }


def rush_hour_flag(hour: Column) -> Column:
    """Return 1 during the morning and evening rush hours, otherwise 0."""
    return flag(hour.between(*MORNING_RUSH_HOURS) | hour.between(*EVENING_RUSH_HOURS))


def quarter_of_day(hour: Column) -> Column:
    """Return the index of the hour's six-hour block, rounding down even for negative hours."""
    return floor(hour / 6).cast("int")


def day_of_week(day_no: Column) -> Column:
    """Return the day index modulo 7, in the range 0 to 6 even for negative days."""
    return pmod(day_no, 7)


def start_of_hour(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours that fall in a DST gap.
    """
    parts = (year(moment), month(moment), day(moment), F.hour(moment))
    return make_timestamp_ntz(*parts, lit(0), lit(0))
