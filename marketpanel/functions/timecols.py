"""Exchange wall-clock time, independent of the session time zone.

Instants are kept as ``TimestampType``; exchange time is a ``TimestampNTZType``
holding New York wall-clock fields. The conversion goes through epoch
microseconds, so no step reads ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_TZ = "America/New_York"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000



def _epoch_ntz() -> Column:
    # from text: a Python datetime literal would pass through the session time zone
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_micros(instant: Column, tz: str = EXCHANGE_TZ) -> Column:
    """Epoch microseconds of the wall-clock reading of ``instant`` in ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(instant, tz))


def micros_to_ntz(micros: Column) -> Column:
    """Timestamp without time zone whose fields are ``micros`` after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def utc_date(instant: Column | str) -> Column:
    """UTC date of an instant, computed from epoch seconds so that no session time zone is involved."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def to_exchange_time(instant: Column, tz: str = EXCHANGE_TZ) -> Column:
    """The instant as exchange wall-clock time, daylight saving included."""
    return micros_to_ntz(wall_clock_micros(instant, tz))


def ntz_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz)


def micros_of_day(ntz: Column) -> Column:
    return F.pmod(ntz_micros(ntz), F.lit(MICROS_PER_DAY))


def clock_micros(hhmm: str) -> int:
    """'09:30' or '09:30:00' as microseconds after midnight."""
    parts = [int(p) for p in hhmm.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return ((h * 60 + m) * 60 + s) * 1_000_000


def in_session(ntz: Column, open_: str = "09:30", close: str = "16:00") -> Column:
    """True when the wall-clock time of day lies in [open, close], both ends included."""
    tod = micros_of_day(ntz)
    return tod.between(clock_micros(open_), clock_micros(close))


def session_minute(day: Column, minute_index: Column, open_: str = "09:30") -> Column:
    """Wall-clock timestamp of the ``minute_index``-th minute after the open of ``day``."""
    open_minutes = clock_micros(open_) // MICROS_PER_MINUTE
    return F.timestamp_add("MINUTE", minute_index + F.lit(open_minutes), day.cast("timestamp_ntz"))


def weekday_embedding(ts: Column, period: int = 5) -> tuple[Column, Column]:
    """``sin`` and ``cos`` of 2π·weekday/period, Monday = 0."""
    phase = F.lit(2 * math.pi) * F.weekday(ts).cast("double") / F.lit(float(period))
    return F.sin(phase), F.cos(phase)


def bar_date_text(ts: Column) -> Column:
    """Bar end time as text 'yyyy-MM-dd HH:mm:ss' (wall clock)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
