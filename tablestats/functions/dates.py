"""Date parsing and labelling expressions. All are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    expr,
    floor,
    get,
    lit,
    make_dt_interval,
    pmod,
    substring,
    substring_index,
    timestamp_seconds,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from tablestats.functions import ColumnOrName, as_column

# Anchored patterns for M/d/yyyy HH:mm:ss and M/d/yy.
_MONTH_DAY_YEAR_TIME = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d:\d\d:[0-5]\d\z"
_MONTH_DAY_SHORT_YEAR = r"\A\d\d?/\d\d?/\d\d\z"

RUSH_HOURS = (6, 7, 8, 9, 16, 17, 18, 19)
DAYS_PER_UNIT = {"day": 1, "week": 7}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
SEASONS = ("winter", "spring", "summer", "fall")


def _parse_month_and_day(text: Column) -> tuple[Column, Column]:
    month = substring_index(text, "/", 1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    return month.try_cast("int"), day.try_cast("int")


def wall_clock(text: ColumnOrName) -> Column:
    """Parse `M/d/yyyy HH:mm:ss` as a `timestamp_ntz`, returning null for malformed text or an invalid date."""
    text = as_column(text)
    # Slicing binary avoids counting characters, which makes it twice as fast as slicing a string.
    year, hour, minute, second = (
        substring(text.cast("binary"), start, width).cast("string").try_cast("int")
        for start, width in ((-13, 4), (-8, 2), (-5, 2), (-2, 2))
    )
    timestamp = try_make_timestamp_ntz(
        year, *_parse_month_and_day(text), hour, minute, second
    )
    return when(text.rlike(_MONTH_DAY_YEAR_TIME), timestamp)


def instant(text: ColumnOrName, utc_offset: datetime.timedelta) -> Column:
    """Parse `M/d/yyyy HH:mm:ss` as a timestamp, interpreting it at a fixed UTC offset."""
    seconds = (wall_clock(text) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("long")
    return timestamp_seconds(seconds - int(utc_offset.total_seconds()))


def parse_short_year_date(text: ColumnOrName, first_year: int = 1969) -> Column:
    """Parse `M/d/yy` as a date in the 100-year window starting at `first_year`."""
    text = as_column(text)
    year = (
        pmod(substring(text, -2, 2).try_cast("int") - first_year, lit(100)) + first_year
    )
    return when(
        text.rlike(_MONTH_DAY_SHORT_YEAR),
        date_from_parts(year, *_parse_month_and_day(text)),
    )


def date_from_parts(
    year: ColumnOrName,
    month: ColumnOrName | None = None,
    day: ColumnOrName | None = None,
) -> Column:
    """Build a date, with month and day defaulting to 1. Return null if it is invalid or outside years 1-9999."""
    one, zero = lit(1), lit(0)
    midnight = try_make_timestamp_ntz(
        year,
        one if month is None else month,
        one if day is None else day,
        zero,
        zero,
        zero,
    )
    return when(as_column(year).between(1, 9999), midnight.cast("date"))


def period_start(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to the `hour`, or to the start date of its `day`, `week`, `month`, `quarter` or `year`."""
    day = as_column(timestamp).cast("date")
    if unit == "hour":
        return add_periods(day.cast("timestamp_ntz"), F.hour(timestamp), unit)
    return day if unit == "day" else trunc(day, unit)


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the months since January of year 0. Consecutive months differ by 1, and January is a multiple of 12."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def period_number(timestamp: ColumnOrName, unit: str) -> Column:
    """Return the index of the period containing the timestamp. Consecutive periods differ by 1."""
    if unit == "hour":
        return period_number(timestamp, "day") * 24 + F.hour(timestamp)
    if unit in MONTHS_PER_UNIT:
        return floor(month_number(timestamp) / MONTHS_PER_UNIT[unit]).cast("int")
    return floor(unix_date(period_start(timestamp, unit)) / DAYS_PER_UNIT[unit]).cast(
        "int"
    )


def add_periods(date: ColumnOrName, count: Column, unit: str) -> Column:
    if unit == "hour":
        return as_column(date) + make_dt_interval(hours=count)
    return (
        add_months(date, count * MONTHS_PER_UNIT[unit])
        if unit in MONTHS_PER_UNIT
        else date_add(date, count * DAYS_PER_UNIT[unit])
    )


def day_type(day_of_week: ColumnOrName) -> Column:
    """Label a day of the week (Sunday = 1) as `Weekend` or `Weekday`."""
    is_weekend = as_column(day_of_week).isin(1, 7)
    return when(is_weekend, "Weekend").when(~is_weekend, "Weekday")


def rush_label(hour: ColumnOrName) -> Column:
    is_rush_hour = as_column(hour).isin(*RUSH_HOURS)
    return when(is_rush_hour, "Rush hour").when(~is_rush_hour, "Not rush hour")


def season_label(month: ColumnOrName) -> Column:
    """Return the month's Northern Hemisphere meteorological season, where winter is December to February."""
    return get(lit(list(SEASONS)), (as_column(month) % 12 / 3).cast("int"))
