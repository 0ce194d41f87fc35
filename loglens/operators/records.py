"""Record-level operators: parse, reject, filter, label and measure log lines.

Every function is a ``DataFrame -> DataFrame`` transform built from
Spark's own expressions, so it composes with ``df.transform`` and keeps
rows inside the JVM.

A *record* has the columns of the input lines (normally ``file_id``,
``byte_offset``, ``line``) plus the five grammar groups ``time_text``,
``thread``, ``level``, ``logger`` and ``message``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import (
    SECONDS_PER_DAY,
    clock_minute,
    clock_second,
    interval_label,
    is_valid_clock,
    offset_minutes,
    second_text,
    utf16_between,
    utf16_length,
)
from loglens.functions.patterns import (
    END_TIME,
    LINE_PATTERN,
    MESSAGE_PATTERN,
    OFFSET,
    START_TIME,
    WIDTH_MINUTES,
    full,
    full_given,
)

RECORD_FIELDS = ("time_text", "thread", "level", "logger", "message")

# What every line of the default grammar has: none of the line terminators that
# neither "." nor "\s" takes; a last separator with a message after it; and, before
# that separator, a thread, a level and a logger. Each test takes linear time, while
# the greedy grammar backtracks very long on lines that repeat headers without ever
# completing a record.
_TERMINATORS = "[\u0085\u2028\u2029]"
_HEAD = r"(?s)\A(.+)\s-\s+(?-s:.)"
_HEADER = r"(?s)\A(?>.+?\s\[).+?\]\s+(?:WARN|ERROR|DEBUG|INFO)\s."

# Separator for the one-pass parse. Lines that contain it take the
# slower group-by-group path, so no line can be mis-split.
_SEP = "\u0000"


def _may_match(line: Column, line_pattern: str) -> Column:
    """A cheap necessary condition for a full match (always true for custom grammars)."""
    if line_pattern == LINE_PATTERN:
        return ~line.rlike(_TERMINATORS) & F.regexp_extract(line, _HEAD, 1).rlike(_HEADER)
    return F.lit(True)


def is_well_formed(line: Column, line_pattern: str = LINE_PATTERN) -> Column:
    """True when the whole line matches the grammar (Java ``matches()``)."""
    return _may_match(line, line_pattern) & line.rlike(full(line_pattern))


def filter_well_formed(lines: DataFrame, line_pattern: str = LINE_PATTERN) -> DataFrame:
    """Keep the lines the grammar fully matches, unchanged; drop the rest silently."""
    return lines.where(is_well_formed(F.col("line"), line_pattern))


def rejected_lines(lines: DataFrame, line_pattern: str = LINE_PATTERN) -> DataFrame:
    """The lines the grammar rejects: the exact complement of :func:`filter_well_formed`.

    A null line counts as rejected, so the two together split the input
    row for row.
    """
    return lines.where(~F.coalesce(is_well_formed(F.col("line"), line_pattern), F.lit(False)))


def rejection_reason(line: Column) -> Column:
    """Why the default grammar rejects a line: the first of these that applies.

    ``blank`` (empty or only white space), ``stack_trace`` (``at ...``,
    ``Caused by: ...`` or ``... N more``), ``line_terminator`` (a line
    break, U+0085, U+2028 or U+2029 inside), ``no_level`` (no upper-case
    DEBUG, INFO, WARN or ERROR between blanks), ``no_separator`` (no
    blank-dash-blank before a message), else ``other``.
    """
    return (
        F.when(line.isNull() | line.rlike(r"\A\s*\z"), F.lit("blank"))
        .when(line.rlike(r"\A\s*(at |Caused by: |\.\.\. [0-9]+ more)"), F.lit("stack_trace"))
        .when(line.rlike("[\n\r\u0085\u2028\u2029]"), F.lit("line_terminator"))
        .when(~line.rlike(r"\s(WARN|ERROR|DEBUG|INFO)\s"), F.lit("no_level"))
        .when(~line.rlike(r"\s-\s"), F.lit("no_separator"))
        .otherwise(F.lit("other"))
    )


def _groups_by_extraction(line: Column, pattern: str) -> Column:
    anchored = full(pattern)
    return F.array(F.lit(""), *[F.regexp_extract(line, anchored, i) for i in range(1, 6)])


def parse_logs(lines: DataFrame, line_pattern: str = LINE_PATTERN) -> DataFrame:
    """Turn raw lines into records; lines the grammar does not fully match vanish.

    Groups 1 to 5 of ``line_pattern`` become ``time_text``, ``thread``,
    ``level``, ``logger`` and ``message``, verbatim. The grammar runs once
    per line: a single ``regexp_replace`` rewrites a matching line into its
    five groups joined by a separator, and ``split`` cuts them apart. The
    array is produced by a generator so that the optimizer cannot copy the
    regular expression into each of the five consumers. A line that
    contains the separator itself falls back to one extraction per group.
    """
    line = F.col("line")
    anchored = full(line_pattern)
    template = "".join(f"{_SEP}${i}" for i in range(1, 6))
    parts = (
        F.when(~_may_match(line, line_pattern), F.lit(None))
        .when(F.instr(line, _SEP) == 0, F.split(F.regexp_replace(line, anchored, template), _SEP))
        .when(line.rlike(anchored), _groups_by_extraction(line, line_pattern))
    )
    parsed = lines.select("*", F.explode(F.array(parts)).alias("_groups"))
    parsed = parsed.where(F.size("_groups") == 6)
    return parsed.select(
        *[c for c in lines.columns],
        *[F.col("_groups")[i + 1].alias(name) for i, name in enumerate(RECORD_FIELDS)],
    )


def parse_logs_by_group(lines: DataFrame, line_pattern: str = LINE_PATTERN) -> DataFrame:
    """Straightforward parse: a full-match filter, then one extraction per group.

    Same rows as :func:`parse_logs`; kept as the plain statement of the
    grammar that the one-pass parse is tested against.
    """
    anchored = full(line_pattern)
    return filter_well_formed(lines, line_pattern).select(
        "*",
        *[F.regexp_extract("line", anchored, i + 1).alias(n) for i, n in enumerate(RECORD_FIELDS)],
    )


def record_time(line: Column) -> Column:
    """The ``time_text`` of a line, for jobs that keep all lines; empty or null if the default grammar rejects it."""
    return F.when(_may_match(line, LINE_PATTERN), F.regexp_extract(line, full(LINE_PATTERN), 1))


def filter_time_range(records: DataFrame, start: str = START_TIME, end: str = END_TIME) -> DataFrame:
    """Keep ``start <= time_text <= end``, compared as text; both bounds inclusive.

    Text compares by UTF-16 code units (see ``utf16_between``).

    Nothing is parsed: a malformed time is ordinary text here, a start
    after its end keeps nothing, and the range never wraps past midnight.
    """
    return records.where(utf16_between("time_text", start, end))


# Message patterns that accept any text free of line terminators. Under the
# default grammar a message is a "(.+)" match, which holds none, so these
# accept every message and need not run.
_MATCH_ALL_MESSAGES = ("(.*?)", ".*", "(.*)", ".*?")


def message_matches(
    message_pattern: str = MESSAGE_PATTERN, line_pattern: str = LINE_PATTERN, message: str = "message"
) -> Column:
    """True when the whole message matches ``message_pattern`` (Java rules)."""
    if line_pattern == LINE_PATTERN and message_pattern in _MATCH_ALL_MESSAGES:
        return F.col(message).isNotNull()
    return F.col(message).rlike(full_given(message_pattern))


def filter_message(
    records: DataFrame, message_pattern: str = MESSAGE_PATTERN, line_pattern: str = LINE_PATTERN
) -> DataFrame:
    """Keep records whose whole message matches ``message_pattern`` (Java rules)."""
    return records.where(message_matches(message_pattern, line_pattern))


def filter_level(records: DataFrame, level: str) -> DataFrame:
    """Keep records of one level; the comparison is exact and case-sensitive."""
    return records.where(F.col("level") == F.lit(level))


def bad_time_records(records: DataFrame) -> DataFrame:
    """Records whose ``time_text`` is not a valid clock (see :func:`is_valid_clock`)."""
    return records.where(~is_valid_clock(F.col("time_text")))


def with_interval(
    records: DataFrame,
    width_minutes: int = WIDTH_MINUTES,
    offset: str = OFFSET,
    on_bad_time: str = "error",
) -> DataFrame:
    """Add ``interval_label``: the record's own minute and the minute ``width`` later.

    The start is the record's clock minute plus ``offset``, wrapped into the
    day; seconds and fractions are ignored. This is not a tumbling window:
    the width changes only the end of the label, so every width gives the
    same counts. Width is used as given (0 and negative widths included).

    ``on_bad_time`` decides what happens to a record whose time is not a
    valid clock: ``"error"`` fails the query, ``"drop"`` leaves it out.
    The check runs in the projection, after any filters applied earlier,
    so records that those filters remove can never trigger it.
    """
    if on_bad_time not in ("error", "drop"):
        raise ValueError(f"on_bad_time must be 'error' or 'drop', got {on_bad_time!r}")
    shift = offset_minutes(offset)
    minute = clock_minute(F.col("time_text"))
    start = F.pmod(minute + F.lit(shift), F.lit(1440))
    label = interval_label(start, width_minutes)
    if on_bad_time == "drop":
        return records.where(is_valid_clock(F.col("time_text"))).withColumn("interval_label", label)
    failing = F.when(
        minute.isNull(),
        F.raise_error(F.concat(F.lit("not a valid clock time: "), F.coalesce(F.col("time_text"), F.lit("null")))),
    )
    return records.withColumn("interval_label", F.coalesce(failing.cast("string"), label))


def with_tumbling_window(records: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Add ``interval_label`` of the fixed window of ``window_seconds`` holding each record.

    Windows start at multiples of the width counted from midnight; a record
    with second-of-day ``s`` falls in ``[floor(s / w) * w, + w)``. Records
    without a valid clock are left out. An end of 86400 s prints as
    ``00:00:00``.
    """
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive")
    s = clock_second(F.col("time_text"))
    start = F.floor(s / window_seconds).cast("bigint") * window_seconds
    end = F.pmod(start + window_seconds, F.lit(SECONDS_PER_DAY))
    label = F.concat(second_text(start), F.lit("-"), second_text(end))
    return records.where(s.isNotNull()).withColumn("interval_label", label)


def with_lengths(records: DataFrame) -> DataFrame:
    """Add ``line_len`` and ``message_len`` in UTF-16 code units (trailing blanks count)."""
    return records.withColumn("line_len", utf16_length("line")).withColumn(
        "message_len", utf16_length("message")
    )
