"""Time handling: UTC instants, the Asia/Tokyo business day and ``as_of``.

Jobs never read the clock.  Every trailing window is anchored at an explicit
``as_of`` instant, turned into a literal so Catalyst folds it and pushes the
bound into the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "Asia/Tokyo"
DEFAULT_AS_OF = datetime(2026, 12, 1, 0, 0, 0, tzinfo=timezone.utc)


def parse_as_of(as_of: datetime | str | None) -> datetime:
    """An aware UTC datetime; naive values and strings without a zone are UTC."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        as_of = datetime.fromisoformat(text)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def iso_utc(dt: datetime) -> str:
    return parse_as_of(dt).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def ts_lit(dt: datetime | str | None) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.lit(iso_utc(parse_as_of(dt))).cast("timestamp")


def business_date(as_of: datetime | str | None) -> date:
    """The Asia/Tokyo calendar date of an instant."""
    return parse_as_of(as_of).astimezone(ZoneInfo(BUSINESS_TZ)).date()


def date_lit(d: date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def midnight_utc(d: date) -> datetime:
    """A calendar date taken as 00:00 UTC (how the feature windows start)."""
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def local_date(col: Column | str) -> Column:
    """Asia/Tokyo date of a UTC timestamp column (session zone must be UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.from_utc_timestamp(c, BUSINESS_TZ))


def days_before(dt: datetime, days: float) -> datetime:
    return dt - timedelta(days=days)
