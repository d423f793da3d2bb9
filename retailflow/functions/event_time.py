"""Order time parsing and UTC calendar helpers.

Producers send an order's ``time`` as ISO text ``YYYY-MM-DDTHH:MM:SS`` with an
optional fraction of 1 to 6 digits, or as epoch milliseconds written as
digits. Anything else (empty text, spaces, junk, impossible dates) gives a
null event time; a bad value never raises. Results do not depend on the
session time zone: ISO text is read as UTC and days are UTC days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# Largest epoch-millisecond value whose microsecond form still fits a long.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775
MICROS_PER_DAY = 86_400_000_000
GRAIN_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
                "day": MICROS_PER_DAY}


def parse_event_time(time: Column | str = "time") -> Column:
    """The instant named by an order's ``time`` text, or null."""
    t = F.col(time) if isinstance(time, str) else time
    millis = t.try_cast("bigint")
    from_millis = F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
                         F.timestamp_millis(millis))
    # The explicit zone makes the cast independent of the session time zone.
    from_iso = F.concat(t, F.lit("Z")).try_cast("timestamp")
    return (F.when(t.rlike(DIGITS_PATTERN), from_millis)
            .when(t.rlike(ISO_TIME_PATTERN), from_iso))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_utc(ts: Column | str, grain: str) -> Column:
    """Start of the UTC ``grain`` ('second', 'minute', 'hour' or 'day') holding an instant."""
    if grain not in GRAIN_MICROS:
        raise ValueError(f"grain must be one of {sorted(GRAIN_MICROS)}, not {grain!r}")
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(GRAIN_MICROS[grain])))


def with_event_time(lines, time_col: str = "time"):
    """Add ``event_time`` and ``event_date`` to a frame of lines."""
    return (lines.withColumn("event_time", parse_event_time(time_col))
            .withColumn("event_date", utc_date("event_time")))


def format_clock(clock) -> Column:
    """A clock time as ``YYYY-MM-DDTHH:MM:SS.ffffff`` text.

    ``clock`` is a ``datetime`` (naive values are taken as UTC), ISO text, or
    None for the current time.
    """
    import datetime as _dt

    if clock is None:
        now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
        return F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(clock, str):
        clock = _dt.datetime.fromisoformat(clock)
    if clock.tzinfo is not None:
        clock = clock.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(clock.strftime("%Y-%m-%dT%H:%M:%S.%f"))
