"""Timestamp parsing that never depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/year hour:minute:second with 1-2 digit parts and a 4-digit year
_DMY_HMS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy_hms(c: Column | str) -> Column:
    """Read ``d/M/yyyy H:m:s`` text as a wall-clock timestamp; anything else is NULL.

    Impossible dates (30/02) and times (25:00:00) give NULL rather than an error.
    """
    s = _c(c)
    parts = [F.regexp_extract(s, _DMY_HMS, i) for i in range(1, 7)]
    ok = s.rlike(_DMY_HMS)
    d, m, y, hh, mi, ss = (p.cast("int") for p in parts)
    ts = F.try_make_timestamp_ntz(y, m, d, hh, mi, ss.cast("decimal(16,6)"))
    return F.when(ok, ts)


_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_dmy(c: Column | str) -> Column:
    """Read ``d/M/yyyy`` text as a date; anything else, impossible dates included, is NULL."""
    s = _c(c)
    d, m, y = (F.regexp_extract(s, _DMY, i).cast("int") for i in range(1, 4))
    return F.when(s.rlike(_DMY), F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def wall_clock(c: Column | str) -> Column:
    """Read ISO 8601 text as local wall-clock time, dropping any offset unconverted."""
    return _c(c).try_cast("timestamp_ntz")


def ts_lit(value: dt.datetime | str | None) -> Column:
    """A TIMESTAMP_NTZ literal (NULL for None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def day_end(value: dt.datetime) -> dt.datetime:
    """23:59:00 of the given day (the average-ticket period end)."""
    return dt.datetime(value.year, value.month, value.day, 23, 59, 0)
