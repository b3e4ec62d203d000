"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS)))


def next_poll_time(timestamp: Column | str, poll_seconds: int) -> Column:
    """Return the first poll time at or after ``timestamp``. Polls occur at multiples of ``poll_seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(poll_seconds * MICROS)))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since the epoch."""
    return floor(unix_seconds(timestamp) / DAY).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(epoch_day(timestamp))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
