"""Time helpers for wall-clock timestamps without a zone.

All helpers work on ``timestamp_ntz`` values with calendar and interval
arithmetic, so their results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ISO text or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def parse_ts(value: str | dt.datetime) -> dt.datetime:
    """ISO text or a datetime as a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def hours(n: int) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.make_dt_interval(F.lit(0), F.lit(int(n)))


def seconds_of_minute(ts: Column | str) -> Column:
    """Seconds within the minute, fraction included, as decimal(8,6)."""
    return F.date_part(F.lit("SECOND"), _col(ts))


def trunc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its whole hour, kept without a zone."""
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), seconds_of_minute(ts))


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's calendar day, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    ts = _col(ts)
    whole = (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
             + F.hour(ts) * 3600 + F.minute(ts) * 60)
    return whole * 1_000_000 + (seconds_of_minute(ts) * 1_000_000).cast("bigint")


def on_five_minute_grid(ts: Column | str) -> Column:
    """True when the timestamp is a whole multiple of five minutes."""
    ts = _col(ts)
    return (F.minute(ts) % 5 == 0) & (seconds_of_minute(ts) == 0)
