"""Date and time expressions.

The feeds carry dates as text in fixed layouts.  Every parse here is strict:
the whole text must match the layout and the calendar date must exist,
otherwise the result is NULL (``try_to_timestamp`` under Spark's strict
resolver).  Parsing happens once per row inside whole-stage code generation;
nothing leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the text dates the feeds deliver.
SALE_TIME_LAYOUT = "ddMMMyyyy:HH:mm:ss"   # sales feed, e.g. 17JAN2024:00:00:00 (month in any case)
CLOSING_TIME_LAYOUT = "yy-dd-MM:HH:mm:ss"  # closings, year-day-month, e.g. 24-17-01:12:00:00 (yy is 20yy)
DAY_LAYOUT = "yyyy-MM-dd"                  # report history and account activity

# Display formats used by the reports, by their report names, for 2024-01-17 15:04:05:
# (Spark pattern, upper-case the result)
NAMED_FORMATS = {
    "yyyymm": ("yyyyMM", False),                # 202401
    "month_full": ("MMMM", False),              # January
    "eur_date": ("ddMMMyyyy", True),            # 17JAN2024
    "yyyymmdd": ("yyyyMMdd", False),            # 20240117
    "date9": ("ddMMMyyyy", True),               # 17JAN2024
    "iso_date": ("yyyy-MM-dd", False),          # 2024-01-17
    "dt14": ("ddMMMyy:HH:mm", True),            # 17JAN24:15:04
    "ampm": ("h:mm:ss a", False),               # 3:04:05 PM
    "long_date": ("MMMM dd, yyyy", False),      # January 17, 2024
    "clock": ("HH:mm:ss.SSSSSS", False),        # 15:04:05.000000
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _written_as(c, layout: str) -> Column:
    """Text ``c`` if it is as long as ``layout``, else NULL.

    The parser alone also takes signs and years of more digits, which make it longer.
    """
    return F.when(F.length(_col(c)) == len(layout), _col(c))


def parse_timestamp(c, layout: str, strict: bool = False) -> Column:
    """Timestamp denoted by text ``c`` in ``layout``; NULL when it does not match.

    With ``strict`` an unreadable text fails the query instead (ANSI mode),
    for inputs that must be clean.
    """
    if strict:
        return F.to_timestamp(_col(c), layout)
    return F.try_to_timestamp(_written_as(c, layout), F.lit(layout))


def parse_day(c, layout: str = DAY_LAYOUT) -> Column:
    """Date denoted by text ``c`` in ``layout``; NULL when unreadable."""
    return F.try_to_date(_written_as(c, layout), layout)


def sale_time(c="activity_date") -> Column:
    """Sales feed time, ``ddMMMyyyy:HH:mm:ss`` with the month in any letter case."""
    return parse_timestamp(c, SALE_TIME_LAYOUT)


def sale_day(c="activity_date") -> Column:
    """Calendar day of the sales feed time."""
    return F.to_date(sale_time(c))


def closing_time(c="activity_date") -> Column:
    """Closing time, written year-day-month ``yy-dd-MM:HH:mm:ss`` with yy meaning 20yy."""
    return parse_timestamp(c, CLOSING_TIME_LAYOUT)


def closing_day(c="activity_date") -> Column:
    """Calendar day of the closing time."""
    return F.to_date(closing_time(c))


def iso_day(c) -> Column:
    """A ``yyyy-MM-dd`` text day as a date."""
    return parse_day(c, DAY_LAYOUT)


def day_of(c) -> Column:
    """The date part of a datetime."""
    return _col(c).cast("date")


def date_shift(c, unit: str, n: int) -> Column:
    """Add ``n`` (signed) days or months to a date or datetime, giving a timestamp.

    Months clip to the target month's length (31 March minus one month is the
    last day of February).
    """
    unit = unit.upper().rstrip("S")
    if unit not in ("DAY", "MONTH"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.timestamp_add(unit, F.lit(n), _col(c).cast("timestamp"))


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def month_end(c) -> Column:
    """Last day of the month of a date (29 February in a leap year)."""
    return F.last_day(_col(c))


def shift_month(c, n: int, align: str = "beginning") -> Column:
    """Move ``n`` months and align to the beginning or end of that month."""
    moved = F.add_months(_col(c), n)
    if align.lower() in ("b", "beginning", "start"):
        return F.trunc(moved, "month")
    if align.lower() in ("e", "end"):
        return F.last_day(moved)
    if align.lower() in ("s", "same"):
        return moved
    raise ValueError(f"unsupported alignment {align!r}")


def date_parts(c) -> tuple[Column, Column]:
    """Year and month of a date as integers."""
    return F.year(_col(c)), F.month(_col(c))


def month_abbr(c) -> Column:
    """English three-letter month name with a capital first letter (Jan)."""
    return F.date_format(_col(c), "MMM")


def month_name(c) -> Column:
    """Full English month name (January)."""
    return F.date_format(_col(c), "MMMM")


def named_format(c, name: str) -> Column:
    """Render a date or datetime in one of the report display formats."""
    pattern, upper = NAMED_FORMATS[name]
    out = F.date_format(_col(c), pattern)
    return F.upper(out) if upper else out


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC.

    Built from the calendar day and clock fields, so the session time zone
    does not change the result.
    """
    t = _col(ts)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def epoch_to_iso_day(seconds) -> Column:
    """The UTC calendar day of an epoch second count, as ``yyyy-MM-dd`` text."""
    days = F.floor(_col(seconds) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def reporting_period(as_of, offset: int = 0) -> dict[str, Column]:
    """Reporting-period labels for the month ``offset`` months from ``as_of``.

    Returns the year, zero-padded month and month name of that month and of
    the month before it, plus its first and last day rendered as ``ddMMMyyyy``.
    """
    day = F.to_date(_col(as_of))
    cur = F.add_months(day, offset)
    prev = F.add_months(day, offset - 1)
    return {
        "year": F.year(cur).cast("string"),
        "month": F.lpad(F.month(cur).cast("string"), 2, "0"),
        "month_name": month_abbr(cur),
        "prev_year": F.year(prev).cast("string"),
        "prev_month": F.lpad(F.month(prev).cast("string"), 2, "0"),
        "prev_month_name": month_abbr(prev),
        "first_day": F.date_format(F.trunc(cur, "month"), "ddMMMyyyy"),
        "last_day": F.date_format(F.last_day(cur), "ddMMMyyyy"),
    }


def run_stamp(as_of: _dt.datetime | None = None) -> dict[str, Column]:
    """Run date and time audit columns (``yyyy-MM-dd`` and ``HH-mm-ss``).

    ``as_of`` is a wall-clock instant (UTC) rendered as a literal, so the
    clock is never read and the same instant always gives the same columns.
    Without it the query's start time is used (one value for the whole query).
    """
    if as_of is None:
        instant = F.current_timestamp()
    else:
        instant = F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")
    return {
        "run_day": F.date_format(instant, "yyyy-MM-dd"),
        "run_time": F.date_format(instant, "HH-mm-ss"),
    }
