"""Dates and times that do not depend on the session time zone.

Landing times are instants; a landing day is their UTC calendar date,
taken from the epoch microseconds. Incident times written exactly as
MM/DD/YYYY hh:mm:ss AM or PM are read as UTC wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import col, strip_text

MICROS_PER_DAY = 86_400_000_000
# MM/DD/YYYY hh:mm:ss AM|PM: month, day, year, hour, minute, second, A or P.
CLOCK_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AP])M\z"


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def clock_time_utc(text: Column | str) -> Column:
    """An incident time written exactly as MM/DD/YYYY hh:mm:ss AM or PM, as a UTC instant.

    Null unless the text has exactly that form and names a real calendar
    time: a 12-hour clock from 01 to 12 (12 AM is midnight), minutes and
    seconds up to 59, and a day that exists in its month.
    """
    t = col(text)
    parts = F.split(t, "[/ :]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    hour12, minute, second = part(3), part(4), part(5)
    pm = F.get(parts, 6) == "PM"
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    valid = t.rlike(CLOCK_PATTERN) & hour12.between(1, 12) & (second <= 59)
    moment = F.try_make_timestamp(part(2), part(0), part(1), hour, minute, second, F.lit("UTC"))
    return F.when(valid, moment)


# month/day/year with a four-digit year, or YYYY-MM-DD.
US_DAY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
ISO_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def calendar_day(text: Column | str) -> Column:
    """The day that a date text begins with, or null.

    The text up to its first space or 'T' must read month/day/year or
    YYYY-MM-DD and name a day of the calendar; white space around it is ignored.
    """
    day = F.regexp_extract(strip_text(text), "^[^ T]*", 0)
    parts = F.when(day.rlike(US_DAY), F.split(day, "/")).when(day.rlike(ISO_DAY), F.split(day, "-"))
    first, second, third = (F.get(parts, i).try_cast("int") for i in range(3))
    us = F.instr(day, "/") > 0
    year, month, of_month = F.when(us, third).otherwise(first), F.when(us, first).otherwise(second), F.when(us, second).otherwise(third)
    return utc_day(F.try_make_timestamp(year, month, of_month, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
