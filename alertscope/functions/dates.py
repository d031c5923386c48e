"""Date buckets and labels.

Event times are ``timestamp_ntz`` meant as UTC.  Buckets are computed on the
calendar date of the event, so no session time zone takes part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertscope.config import as_date

# English three-letter month names, January first, for labels built from parameters.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp_ntz (no time zone conversion)."""
    return F.to_date(ts)


def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timestamp_ntz (no time zone conversion)."""
    second = F.extract(F.lit("SECOND"), ts)
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (second * 1_000_000).cast("bigint")


def week_start(ts: Column) -> Column:
    """Monday on or before the event's date."""
    return F.trunc(F.to_date(ts), "week")


def period_start(week: Column, anchor: dt.date, days: int) -> Column:
    """Start of the ``days``-long period, counted from ``anchor``, holding ``week``."""
    offset = F.floor(F.datediff(week, F.lit(anchor)) / F.lit(days)) * F.lit(days)
    return F.date_add(F.lit(anchor), offset.cast("int"))


def ntz_bound(day) -> Column:
    """Midnight of ``day`` as a timestamp_ntz literal, for range filters that
    reach the Parquet scan."""
    return F.lit(as_date(day)).cast("timestamp_ntz")


def in_range(ts: Column, start, end) -> Column:
    """``start <= ts < end``; a bound of None is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ntz_bound(start))
    if end is not None:
        cond = cond & (ts < ntz_bound(end))
    return cond


def week_label(day: Column) -> Column:
    """'Jul 6': English month abbreviation and unpadded day, no year."""
    return F.date_format(F.to_date(day), "MMM d")


def quarter_label(as_of) -> str:
    """'Jul–Aug 2026': first month of the quarter, an en dash, the as_of month and year."""
    day = as_date(as_of)
    first_month = 3 * ((day.month - 1) // 3) + 1
    return (f"{MONTH_ABBREVIATIONS[first_month - 1]}–"
            f"{MONTH_ABBREVIATIONS[day.month - 1]} {day.year}")
