"""Date and time parsing used by the archive and export jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header creation stamps: 12-hour US time first, then 24-hour.
HEADER_DATE_FORMATS = ["M/d/yyyy h:m:s a", "M/d/yyyy H:m:s"]

# Program effective dates, tried in this order; the whole text must match.
EFFECTIVE_DATE_FORMATS = [
    ("yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
]

# Serial day numbers count days since 1899-12-30; 25569 is 1970-01-01.
SERIAL_DAY_EPOCH = 25569


def _try_ts(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(text, F.lit(fmt))


def header_bucket_day(date_created: Column) -> Column:
    """The archive day of a header stamp such as ``3/31/2025 1:51:06 PM_Property``.

    The text is cut at the first ``_`` and read as 12-hour, then 24-hour US
    date-time. A date without a time gives null.
    """
    cut = F.substring_index(date_created, "_", 1)
    shaped = cut.rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}( [AaPp][Mm])?$")
    ts = F.coalesce(*[_try_ts(cut, f) for f in HEADER_DATE_FORMATS])
    return F.when(shaped, F.to_date(ts))


def iso_day_prefix(text: Column) -> Column:
    """The day of a value that starts with a valid ``yyyy-MM-dd`` date, else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(_try_ts(head, "yyyy-MM-dd")))


def effective_day(text: Column) -> Column:
    """The filing day of an effective date in one of five forms, else null."""
    candidates = [F.when(text.rlike(rx), F.to_date(_try_ts(text, fmt))) for fmt, rx in EFFECTIVE_DATE_FORMATS]
    return F.coalesce(*candidates)


def serial_day_timestamp(serial: Column) -> Column:
    """A serial day number (days since 1899-12-30) as a timestamp, rounded to the second."""
    days = serial.try_cast("decimal(24,10)")
    seconds = F.round((days - F.lit(SERIAL_DAY_EPOCH)) * F.lit(86400), 0).cast("long")
    return F.when(days.isNotNull(), F.timestamp_seconds(seconds))


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_path(day: Column, prefix: str | Column) -> Column:
    """``prefix/YYYY/MM/DD`` for a date column."""
    pre = prefix if isinstance(prefix, Column) else F.lit(prefix)
    return F.concat_ws("/", pre, F.date_format(day, "yyyy"), F.date_format(day, "MM"), F.date_format(day, "dd"))
