"""Messages grouped by their wording, and the durations that they state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import is_valid_clock, moment
from loglens.operators.aggregates import fold
from loglens.operators.calendar import file_dates
from loglens.operators.records import parse_logs
from loglens.plans.workspace import materialize

# A word of ASCII letters and digits with at least one digit; linear in the length of the text.
_WORD_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
# A whole number of milliseconds, not the end of a word, a decimal, a grouped number or a negative one.
_MILLISECONDS = r"(?<![A-Za-z0-9.,\-])([0-9]++) ms(?![A-Za-z0-9])"


def message_template(message: Column) -> Column:
    """The message without trailing blanks, with ``#`` for every word that contains a digit."""
    return F.regexp_replace(F.rtrim(message), _WORD_WITH_DIGIT, "#")


def message_templates(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """``level, template, n, files, first_seen, last_seen, example`` for each level and wording of the records in ``lines``.

    Records are folded per file before the listing is joined: a file has one
    date, so its earliest and latest clocks give its earliest and latest times.
    ``example`` is the message of the record at the smallest position. The fold
    keeps numbers only, so it needs no sort; a second pass over ``lines``
    then picks the examples by their positions and parses only those.
    """
    # HHmmss and nine digits of the fraction, as one number
    digits = F.rpad(F.translate("time_text", ":.", ""), 15, "0").try_cast("bigint")
    clock = F.when(is_valid_clock("time_text"), digits)
    per_file = parse_logs(lines).groupBy("file_id", "level", message_template(F.col("message")).alias("template")).agg(
        F.count(F.lit(1)).alias("n"), F.min(clock).alias("first"), F.max(clock).alias("last"), F.min("byte_offset").alias("byte_offset")
    )

    def seen(clock: str) -> Column:
        hours, minutes, rest = (F.expr(e) for e in (f"{clock} div 10000000000000", f"{clock} div 100000000000 % 100", f"{clock} div 1000 % 100000000"))
        return moment(((F.unix_date("log_date").cast("bigint") * 24 + hours) * 60 + minutes) * 60_000_000 + rest)

    found = (
        per_file.join(file_dates(log_files), "file_id")
        .groupBy("level", "template")
        .agg(
            F.sum("n").alias("n"),
            F.count(F.lit(1)).alias("files"),
            F.min(seen("first")).alias("first_seen"),
            F.max(seen("last")).alias("last_seen"),
            F.min(F.struct("file_id", "byte_offset")).alias("place"),
        )
    )
    found = materialize(found, "message-templates")
    chosen = parse_logs(lines.join(found.select("place.*"), ["file_id", "byte_offset"], "left_semi"))
    # a repeated line gives its position several times
    examples = chosen.groupBy("file_id", "byte_offset").agg(F.min("message").alias("example"))
    at = (F.col("place.file_id") == F.col("file_id")) & (F.col("place.byte_offset") == F.col("byte_offset"))
    return found.join(examples, at).select("level", "template", "n", "files", "first_seen", "last_seen", "example")


def slow_operations(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """``template, n, p50_ms, p95_ms, max_ms`` of the milliseconds stated in messages.

    A percentile is the smallest duration that at least that share of the
    group does not exceed. Equal durations are counted before they are
    ordered, so a frequent message costs as much as it has distinct durations.
    """
    duration = F.regexp_extract("message", _MILLISECONDS, 1).try_cast("bigint")
    timed = records.select("file_id", message_template(F.col("message")).alias("template"), duration.alias("ms"))
    counts = fold(timed.where(F.col("ms").isNotNull()), ["template", "ms"], {"n": F.count(F.lit(1))}, log_files=log_files)
    group = Window.partitionBy("template")
    until = F.sum("n").over(group.orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("template", "ms", "n", until.alias("until"), F.sum("n").over(group).alias("total"))
    reached = lambda percent: F.min(F.when(F.col("until") * 100 >= F.col("total") * percent, F.col("ms")))
    return ranked.groupBy("template").agg(
        F.sum("n").alias("n"), reached(50).alias("p50_ms"), reached(95).alias("p95_ms"), F.max("ms").alias("max_ms")
    )
