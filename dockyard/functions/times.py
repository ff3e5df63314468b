"""Exact conversions between UTC wall-clock timestamps (timestamp_ntz) and
instants (timestamp), independent of the session time zone.

Streaming watermarks and event-time windows need instants; the data keeps
UTC wall-clock values.  Both conversions go through microseconds since the
epoch, so no time-zone rule can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_micros(ntz: Column | str) -> Column:
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive ``datetime``, via its text, so
    neither the Python process's nor the session's time zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hour_start(ntz: Column | str) -> Column:
    """The wall-clock hour a timestamp_ntz falls in."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def week_start(ntz: Column | str) -> Column:
    """The Monday of the week a timestamp_ntz falls in, as a date."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    d = F.to_date(c)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def to_instant(ntz: Column | str) -> Column:
    """A UTC wall-clock timestamp_ntz as the instant it names."""
    return F.timestamp_micros(utc_micros(ntz))


def to_utc_wall_clock(instant: Column | str) -> Column:
    """An instant as its UTC wall-clock timestamp_ntz."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())
