"""Column expressions used by the log operators.

Each helper returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors
and never round-trips through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.patterns import CLOCK_PATTERN, WHOLE_MINUTE_CLOCK_PATTERN, full

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86400

# Characters outside the Basic Multilingual Plane take two UTF-16 units.
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units, as a JVM ``String.length()`` counts it.

    Spark's ``length`` counts code points; each supplementary character
    (an emoji, say) adds one more unit.
    """
    c = _col(c)
    return (F.length(c) + F.regexp_count(c, F.lit(_SUPPLEMENTARY))).cast("bigint")


def utf16_between(c: str | Column, start: str, end: str) -> Column:
    """``start <= c <= end`` in UTF-16 code-unit order, as a JVM ``String.compareTo`` orders text.

    Spark compares strings by their UTF-8 bytes, which orders characters
    above U+FFFF after U+E000..U+FFFF; UTF-16 orders them before. Comparing
    the UTF-16BE encodings as binary gives exactly the code-unit order.
    """
    def enc(x: Column) -> Column:
        return F.encode(x, "UTF-16BE")

    return enc(_col(c)).between(enc(F.lit(start)), enc(F.lit(end)))


def is_valid_clock(c: str | Column) -> Column:
    """True when the text is ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss.f`` (1-9 digits)."""
    return _col(c).rlike(full(CLOCK_PATTERN))


def is_whole_minute_clock(c: str | Column) -> Column:
    """True when the text is a valid clock whose seconds and fraction are zero."""
    return _col(c).rlike(full(WHOLE_MINUTE_CLOCK_PATTERN))


def clock_minute(c: str | Column) -> Column:
    """Minute of the day (0-1439) of a clock text; null unless the clock is valid.

    The ``when`` guard keeps the integer casts away from bad text, which
    matters because ANSI mode turns a failed cast into an error.
    """
    c = _col(c)
    return F.when(
        is_valid_clock(c),
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"),
    )


def clock_second(c: str | Column) -> Column:
    """Second of the day (0-86399) of a clock text, fraction ignored; null unless valid."""
    c = _col(c)
    seconds = F.when(F.length(c) >= 8, F.substring(c, 7, 2).cast("int")).otherwise(F.lit(0))
    return F.when(is_valid_clock(c), clock_minute(c) * 60 + seconds)


def clock_nanos(c: str | Column) -> Column:
    """Nanosecond of the day of a clock text, to its last digit; null unless valid."""
    c = _col(c)
    fraction = F.when(F.length(c) > 9, F.rpad(F.substring(c, 10, 9), 9, "0").cast("bigint")).otherwise(F.lit(0))
    return F.when(is_valid_clock(c), clock_second(c).cast("bigint") * 1_000_000_000 + fraction)


def minute_text(minute: Column) -> Column:
    """``HH:MM:00`` for a minute of the day in 0..1439."""
    return F.format_string("%02d:%02d:00", F.floor(minute / 60).cast("int"), F.pmod(minute, F.lit(60)))


def second_text(second: Column) -> Column:
    """``HH:MM:SS`` for a second of the day in 0..86399."""
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(second / 3600).cast("int"),
        F.pmod(F.floor(second / 60).cast("int"), F.lit(60)),
        F.pmod(second, F.lit(60)),
    )


def interval_label(start_minute: Column, width_minutes: int | Column) -> Column:
    """``HH:MM:00-HH:MM:00`` from a start minute and a width, wrapping at midnight.

    A null start (an unreadable clock) gives a null label, never text.

    ``pmod`` keeps both ends in 0..1439 for any width, zero and negative
    widths included, so the last minute reads ``23:59:00-00:00:00``.
    """
    width = F.lit(width_minutes) if isinstance(width_minutes, int) else width_minutes
    end = F.pmod(start_minute + width, F.lit(MINUTES_PER_DAY))
    label = F.concat(minute_text(start_minute), F.lit("-"), minute_text(end))
    return F.when(start_minute.isNotNull(), label)


def offset_minutes(offset: str) -> int:
    """Parse a clock offset such as ``01:30`` or ``00:00:00.000`` into minutes.

    An offset is added to every record's clock, so it must be whole
    minutes: a non-zero second would give labels that no longer read as
    ``HH:mm:ss-HH:mm:ss``.
    """
    if offset is None or not re.fullmatch(WHOLE_MINUTE_CLOCK_PATTERN, offset, flags=re.ASCII):
        raise ValueError(f"offset must be a whole-minute clock HH:mm[:00[.000]], got {offset!r}")
    return int(offset[0:2]) * 60 + int(offset[3:5])


def offset_minutes_column(c: str | Column) -> Column:
    """Column form of :func:`offset_minutes`; null unless the offset is whole minutes."""
    c = _col(c)
    return F.when(
        is_whole_minute_clock(c),
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"),
    )


def micros(at: Column) -> Column:
    """Microseconds from 1970 to a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), at)


def moment(since_1970: Column) -> Column:
    """The ``timestamp_ntz`` that :func:`micros` counts to."""
    return F.timestamp_add("MICROSECOND", since_1970, F.lit("1970-01-01").cast("timestamp_ntz"))
