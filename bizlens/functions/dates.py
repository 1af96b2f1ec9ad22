"""Date and time rules for the raw text dates of the event tables.

All rules return null for text they cannot read instead of raising, so they give
the same answer with ANSI mode on or off, and results never depend on the
session time zone: times are built as timestamps without zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact review/check-in time layout: yyyy-MM-dd HH:mm:ss, nothing around it.
# ``\z`` is the very end; ``$`` would also match before a final newline.
_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
# A calendar date at the start of the text, followed by its end, a space or T.
_LEADING_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:\z|[ T])"
# Leading and trailing white space.
_EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def as_of_date(as_of: str | _dt.date) -> Column:
    """A literal date column from ``yyyy-MM-dd`` text or a date."""
    return F.lit(str(as_of)).cast("date")


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines too)."""
    return F.regexp_replace(col, _EDGE_SPACE_PATTERN, "")


def _part(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx).cast("int")


def parse_event_time(col: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` exactly, with valid calendar and clock values.

    Returns ``timestamp_ntz``; anything else (other layouts, surrounding spaces,
    February 30, hour 24, second 60) is null.
    """
    p = _TIME_PATTERN
    well_formed = col.rlike(p) & (_part(col, p, 6) < 60)
    built = F.try_make_timestamp_ntz(
        _part(col, p, 1), _part(col, p, 2), _part(col, p, 3),
        _part(col, p, 4), _part(col, p, 5), _part(col, p, 6),
    )
    return F.when(well_formed, built)


def parse_leading_date(col: Column) -> Column:
    """Read a valid ``yyyy-MM-dd`` date at the start of trimmed text.

    The date must be followed by the end of the text, a space or ``T``; anything
    else, including an impossible calendar date, is null.
    """
    text = strip_edges(col)
    p = _LEADING_DATE_PATTERN
    return F.when(
        text.rlike(p),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def leading_year(col: Column) -> Column:
    """Integer year from the first four characters once every space is removed.

    Null when those four characters are not all digits.
    """
    head = F.substring(F.regexp_replace(col, " ", ""), 1, 4)
    return F.when(head.rlike(r"^\d{4}\z"), head.cast("int"))


def as_utc_instant(time: Column) -> Column:
    """The instant at which clocks in UTC show ``time``, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(time)) * F.lit(86400).cast("long")
    return F.timestamp_seconds(seconds + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))


def utc_date(instant: Column) -> Column:
    """The calendar date in UTC at an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def days_before(as_of: str | _dt.date, date_col: Column) -> Column:
    """Calendar days from ``date_col`` (a date or timestamp) to ``as_of``.

    Time of day is ignored; events after ``as_of`` give negative values.
    """
    return F.datediff(as_of_date(as_of), F.to_date(date_col))
