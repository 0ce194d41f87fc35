"""Regular expressions and parameter defaults shared by every log job.

All patterns are Java regular expressions: Spark evaluates ``rlike``,
``regexp_extract`` and ``regexp_replace`` with ``java.util.regex`` on the
executors, so a pattern means exactly what it means to a JVM log tool.
Patterns are never checked with Python's ``re``, whose dialect differs.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Default line grammar: time, [thread], LEVEL, logger, " - ", message.
# Groups 1 to 5 are time_text, thread, level, logger and message; every
# group is greedy, so a message holding " - " splits at its last " - ".
LINE_PATTERN = r"(.+)\s\[(.+)\]\s+(WARN|ERROR|DEBUG|INFO)\s+(.+)\s+-\s+(.+)\s*"

# Default message pattern; it accepts every message the grammar produces.
MESSAGE_PATTERN = "(.*?)"

# Default inclusive time-of-day range of the range report.
START_TIME = "02:28:27.282"
END_TIME = "03:39:59.629"

# Defaults of the interval report: level, width in minutes, clock offset.
INTERVAL_LEVEL = "ERROR"
WIDTH_MINUTES = 1
OFFSET = "00:00:00.000"

# A saved interval report row: label "HH:mm:ss-HH:mm:ss", a comma, a count.
REPORT_ROW_PATTERN = r"([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)"

# The four record levels, in report order (alphabetical, not by severity).
LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")

# Report names accepted by the run-reports entry points.
REPORT_NAMES = ("MR1", "MR2", "MR3", "MR4", "All")

# A valid clock: HH:mm, HH:mm:ss or HH:mm:ss.f with 1 to 9 fraction digits,
# hours 00-23, minutes and seconds 00-59, ASCII digits, nothing around it.
CLOCK_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?"

# A clock usable as an interval offset: whole minutes only.
WHOLE_MINUTE_CLOCK_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9](:00(\.0{1,9})?)?"


def full(pattern: str) -> str:
    """Anchor ``pattern`` so that a search succeeds only on a whole-string match.

    ``rlike`` searches; the log jobs need ``Matcher.matches()`` semantics.
    ``\\A`` and ``\\z`` are used rather than ``^`` and ``$`` because ``$``
    also matches before a final line terminator such as U+2028.
    """
    return r"\A(?:" + pattern + r")\z"


@lru_cache(maxsize=1024)
def full_given(pattern: str) -> str:
    """:func:`full` for any valid pattern that a user gives.

    An open ``\\Q`` quote or a trailing ``(?x)`` comment would take in the
    closing anchor. The quote is then ended, or the comment's line, whichever
    first makes the anchored pattern compile as Java.
    """
    if "\\Q" not in pattern and "#" not in pattern:
        return full(pattern)
    forms = [full(pattern + end) for end in ("", "\\E", "\n", "\\E\n")]
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("form"))
    spark = SparkSession.active()
    rows = spark.createDataFrame(list(enumerate(forms)), "place int, form string").where(compiled.isNotNull())
    best = rows.orderBy("place").first()
    return best["form"] if best else forms[0]
