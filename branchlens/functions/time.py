"""Calendar helpers.  Dates are taken in UTC from the absolute instant, so they do
not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: Column | str) -> Column:
    """Unix seconds to a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(_col(c))


def timestamp_to_epoch(c: Column | str) -> Column:
    """Timestamp to whole Unix seconds; NULL stays NULL."""
    return F.unix_seconds(_col(c))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def week_start(c: Column | str) -> Column:
    """The Monday (UTC) that starts the ISO week of a timestamp."""
    d = utc_date(c)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is (2 + 5) % 7 = 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def period_start(c: Column | str, period: str) -> Column:
    """The UTC date that starts the day, ISO week, month or year of a timestamp."""
    if period == "day":
        return utc_date(c)
    if period == "week":
        return week_start(c)
    if period == "month":
        return F.trunc(utc_date(c), "month")
    if period == "year":
        return F.trunc(utc_date(c), "year")
    raise ValueError(f"period must be day, week, month or year, not {period!r}")
