"""Date and time expressions: export read dates, hour labels, hour starts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of

# 'MM/DD/YYYY hh:mm:ss AM' (12-hour clock) and 'YYYY-MM-DDTHH:MM:SS'.
US_CLOCK = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9]) ([AP]M)\z"
ISO_SECONDS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"


def ntz_literal(value: str | _dt.datetime | Column) -> Column:
    """A zone-less timestamp literal from ISO text or a datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def parse_read_date(c: str | Column, fallback: str | _dt.datetime | Column) -> Column:
    """Parse an export read date to ``timestamp_ntz``.

    Accepts the US 12-hour form and ISO text with seconds; anything else,
    including impossible dates such as 30 February, gives ``fallback``.
    The value is built from its parts, so the session time zone never
    shifts it.
    """
    c = col_of(c)
    hh = _part(c, US_CLOCK, 4)
    pm = F.regexp_extract(c, US_CLOCK, 7) == "PM"
    hour24 = F.when(hh == 12, F.lit(0)).otherwise(hh) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    us = F.when(
        c.rlike(US_CLOCK) & hh.between(1, 12),
        F.try_make_timestamp_ntz(
            _part(c, US_CLOCK, 3), _part(c, US_CLOCK, 1), _part(c, US_CLOCK, 2),
            hour24, _part(c, US_CLOCK, 5), _part(c, US_CLOCK, 6)),
    )
    iso = F.when(
        c.rlike(ISO_SECONDS),
        F.try_make_timestamp_ntz(
            _part(c, ISO_SECONDS, 1), _part(c, ISO_SECONDS, 2), _part(c, ISO_SECONDS, 3),
            _part(c, ISO_SECONDS, 4), _part(c, ISO_SECONDS, 5), _part(c, ISO_SECONDS, 6)),
    )
    return F.coalesce(us, iso, ntz_literal(fallback))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of year, month and day, or null when no such day exists."""
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(ok, F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                               F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def hour_label(hour: str | Column) -> Column:
    """'8:00-9:00': the hour and the next, unpadded; 23 ends at '24:00'."""
    h = col_of(hour)
    return F.format_string("%d:00-%d:00", h, h + 1)


def hour_start(date: str | Column, hour: str | Column) -> Column:
    """The zone-less timestamp at which an hour of a date starts."""
    return F.timestamp_add("HOUR", col_of(hour), col_of(date).cast("timestamp_ntz"))


def iso_date_text(date: str | Column) -> Column:
    return F.date_format(col_of(date), "yyyy-MM-dd")


def iso_seconds_text(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss")
