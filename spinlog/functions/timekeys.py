"""Epoch-second and UTC day arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400
WEEK = 7 * DAY
DEFAULT_BACKFILL_FROM = "2013-08-01"


def utc_day(epoch: Column) -> Column:
    """UTC calendar date of an epoch second; NULL beyond the range of dates."""
    return F.date_from_unix_date(F.floor(epoch / F.lit(DAY)).try_cast("int"))


def day_start(epoch: Column) -> Column:
    """Epoch second of 00:00 UTC on the day of ``epoch``."""
    return epoch - F.pmod(epoch, F.lit(DAY))


def date_epoch(day: Column) -> Column:
    """Epoch second of 00:00 UTC on a date."""
    return F.unix_date(day).cast("long") * F.lit(DAY)


def year_start(year: Column) -> Column:
    """Epoch second of 1 January 00:00 UTC of a year."""
    return date_epoch(F.make_date(year, F.lit(1), F.lit(1)))


def shifted_years(play_time: Column) -> Column:
    """Years a play counts for under the shifted, inclusive year bounds.

    Year Y covers Y-01-01 00:00:01 through (Y+1)-01-01 00:00:01, both ends
    included, so a play at exactly 00:00:01 on 1 January belongs to two years.
    Returns an array of year numbers as strings (empty for a NULL time).
    """
    prev = play_time - F.lit(1)
    y = F.year(utc_day(prev))
    on_boundary = prev == year_start(y)
    return F.when(play_time.isNull(), F.array().cast("array<string>")).otherwise(
        F.when(on_boundary, F.array(y.cast("string"), (y - 1).cast("string")))
         .otherwise(F.array_compact(F.array(y.cast("string")))))


def shifted_year_bounds(year: int) -> tuple[int, int]:
    """(low, high) epoch bounds, both inclusive, of a shifted year."""
    import datetime as _dt
    lo = int(_dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc).timestamp()) + 1
    hi = int(_dt.datetime(year + 1, 1, 1, tzinfo=_dt.timezone.utc).timestamp()) + 1
    return lo, hi


def calendar_year_bounds(year: int) -> tuple[int, int]:
    """(low inclusive, high exclusive) epoch bounds of a calendar year."""
    lo, hi = shifted_year_bounds(year)
    return lo - 1, hi - 1
