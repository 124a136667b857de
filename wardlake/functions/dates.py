"""Date arithmetic pinned to UTC, whatever the session time zone.

Timestamps in the source tables are instants. Every rule that speaks of a
"calendar day" means the UTC date of the instant, so these helpers work from
``unix_micros`` instead of the session-zone ``to_date``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
DAYS_PER_YEAR = 365.25


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (a DATE stays as it is)."""
    micros = F.unix_micros(ts.cast("timestamp"))
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the UTC date of ``start`` to that of ``end``; NULL if either is NULL."""
    return F.datediff(utc_date(end), utc_date(start))


def date_days_between(start: Column, end: Column) -> Column:
    """``days_between`` for columns that are already dates."""
    return F.datediff(end, start)


def age_in_years(birth: Column, at: Column) -> Column:
    """floor(days(birth -> at) / 365.25) as an int; not a calendar age."""
    return F.floor(days_between(birth, at) / F.lit(DAYS_PER_YEAR)).cast("int")


def utc_midnight(day: Column) -> Column:
    """The instant 00:00:00 UTC of a DATE."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def month_start_utc(ts: Column) -> Column:
    """First instant of the UTC month of a timestamp."""
    return utc_midnight(F.trunc(utc_date(ts), "month"))


def shift_days(ts: Column, days: int) -> Column:
    """UTC date of ``ts`` plus ``days``; the time of day is dropped."""
    return F.date_add(utc_date(ts), F.lit(int(days)))


def as_of_literal(as_of) -> Column:
    """A timestamp literal for an ``as_of`` given as datetime, date or ISO text (UTC)."""
    value = to_utc_datetime(as_of)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def to_utc_datetime(as_of) -> _dt.datetime:
    """Normalise ``as_of`` to an aware UTC datetime."""
    if isinstance(as_of, _dt.datetime):
        value = as_of
    elif isinstance(as_of, _dt.date):
        value = _dt.datetime(as_of.year, as_of.month, as_of.day)
    else:
        text = str(as_of).strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def as_of_tag(as_of) -> str:
    """Compact text form of ``as_of`` for paths, e.g. ``20250115T000000``."""
    return to_utc_datetime(as_of).strftime("%Y%m%dT%H%M%S")
