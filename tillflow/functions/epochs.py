"""Epoch-millisecond text and the times derived from it.

Tills send times as free text. Every conversion here is a native Column
expression that yields NULL on bad text instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer text: an optional minus sign and digits, nothing else.
_INTEGER_TEXT = r"^-?[0-9]+\z"

MILLIS_PER_SECOND = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_long(text: Column | str) -> Column:
    """Epoch text as BIGINT; exponent forms, decimals, spaces and overflow give NULL."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def floor_to_second_ms(ms: Column) -> Column:
    """``ms`` cut to the whole second at or before it, still in milliseconds."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(MILLIS_PER_SECOND)))


def millis_to_timestamp(ms: Column) -> Column:
    """The instant ``ms`` milliseconds after the epoch; NULL when out of range."""
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def event_time(text: Column | str) -> Column:
    """Epoch-millisecond text as a timestamp cut to whole seconds (toward the past)."""
    return millis_to_timestamp(floor_to_second_ms(epoch_long(text)))


def event_second(text: Column | str) -> Column:
    """Epoch-millisecond text as whole seconds since the epoch (BIGINT, floor)."""
    return F.try_divide(floor_to_second_ms(epoch_long(text)), F.lit(MILLIS_PER_SECOND)).cast("bigint")


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def epoch_text(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Epoch-millisecond text formatted in UTC with ``pattern``."""
    return utc_text(millis_to_timestamp(epoch_long(text)), pattern)


def offset_minutes(offset: str) -> int:
    """Minutes east of UTC for an offset text such as '+02:00' or '-05:30'."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 60 + int(minutes))


def local_iso_text(ts: Column, offset: str = "+02:00") -> Column:
    """Local ISO text of an instant at a fixed offset, e.g. 2026-03-02T08:30:31.662+02:00."""
    shifted = ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes(offset)))
    return F.concat(utc_text(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit(offset))


def epoch_millis_text(ts: Column) -> Column:
    """Milliseconds since the epoch of an instant, as base-10 text."""
    return F.unix_millis(ts).cast("string")


def time_strings(ts: Column | str, offset: str = "+02:00") -> tuple[Column, Column]:
    """The two wire forms of a time: local ISO text at ``offset`` and epoch-millisecond text."""
    ts = F.date_trunc("millisecond", _col(ts))
    return local_iso_text(ts, offset), epoch_millis_text(ts)
