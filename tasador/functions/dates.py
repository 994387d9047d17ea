"""Capture times and periods.

A page file is named ``properties_<lat>_<lon>_<radius>_<type>_<operation>_<yyyyMMddHHmmss>.json``;
its capture time is the wall-clock time in the last 14 digits. Periods are
``yyyyMM`` text naming the last month of a calendar quarter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPTURE_FORMAT = "yyyyMMddHHmmss"
# The 14 capture digits that end a page file name, just before ".json".
CAPTURE_DIGITS = r"(\d{14})\.json$"
# A usable page name: an underscore, the 14 capture digits, then ".json".
TIMESTAMPED_NAME = r"_\d{14}\.json$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capture_digits(file_name: Column | str) -> Column:
    """The 14 digits ending the name before ``.json``, or ``''`` when absent."""
    return F.regexp_extract(_col(file_name), CAPTURE_DIGITS, 1)


def capture_time(digits: Column | str) -> Column:
    """``yyyyMMddHHmmss`` text as a timestamp; NULL for ``''`` or an invalid date."""
    return F.try_to_timestamp(_col(digits), F.lit(CAPTURE_FORMAT))


def timestamped_capture(file_name: Column | str) -> Column:
    """Capture time of a name ending ``_<14 digits>.json``; NULL otherwise."""
    name = _col(file_name)
    return F.when(name.rlike(TIMESTAMPED_NAME), capture_time(capture_digits(name)))


def wall_seconds(ts: Column | str) -> Column:
    """Seconds on the wall clock since 1970, so that a difference of two doesn't
    depend on the session's time zone or its summer time."""
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def quarter_end_period(ts: Column | str) -> Column:
    """The calendar quarter's last month of a timestamp, as ``yyyyMM`` text."""
    t = _col(ts)
    return (F.year(t) * 100 + F.quarter(t) * 3).cast("string")


def period_year(period: Column | str) -> Column:
    """Year of a ``yyyyMM`` period: its first four digits."""
    return F.substring(_col(period), 1, 4).try_cast("int")


def period_quarter(period: Column | str) -> Column:
    """Calendar quarter of a ``yyyyMM`` period: ceil(month / 3) of its last two digits."""
    month = F.substring(_col(period), 5, 2).try_cast("int")
    return F.when((month >= 1) & (month <= 12), F.ceil(month / 3).cast("int"))
