"""Time expressions: truncation, retention expiry, formats and differences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
SECOND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EPOCH_DATE = _dt.date(1970, 1, 1)

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_literal(value: _dt.datetime | str) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def to_seconds(col: Column | str) -> Column:
    """Cut a timestamp to whole seconds (no rounding)."""
    return F.date_trunc("second", _c(col))


def to_millis(col: Column | str) -> Column:
    """Cut a timestamp to whole milliseconds (no rounding)."""
    return F.date_trunc("millisecond", _c(col))


def expires_at(load_time: Column | str, days: int = 14) -> Column:
    """Start of the UTC day of a load plus ``days`` days."""
    return F.date_trunc("day", _c(load_time)) + F.make_dt_interval(F.lit(days))


def format_message_time(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text, the fraction cut to milliseconds."""
    return F.date_format(_c(col), MESSAGE_TIME_FORMAT)


def format_epoch_ns(col: Column | str) -> Column:
    """Epoch nanoseconds as message time text, cutting the microseconds."""
    micros = F.floor(_c(col).cast("decimal(20,0)") / F.lit(1000)).cast("bigint")
    return format_message_time(F.timestamp_micros(micros))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded down (also when negative)."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return F.floor(diff / F.lit(float(_MICROS_PER_SECOND))).cast("bigint")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole days, rounded down."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return F.floor(diff / F.lit(float(_MICROS_PER_DAY))).cast("bigint")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole hours, rounded down."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return F.floor(diff / F.lit(3600.0 * _MICROS_PER_SECOND)).cast("bigint")


def millis_between_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with millisecond precision, as a double."""
    return (F.unix_millis(_c(later)) - F.unix_millis(_c(earlier))) / F.lit(1000.0)


def midnight(day: Column | str) -> Column:
    """A date as the timestamp of its UTC midnight."""
    return F.to_timestamp(_c(day))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(_c(col))
