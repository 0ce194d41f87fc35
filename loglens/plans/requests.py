"""Report requests: validate each requested run, then answer them all from one scan.

A request names a report (``MR1``..``MR4`` or ``All``) and optional
parameters; a null parameter means its default. Requests are checked
before anything runs (:func:`validate_report_requests`). The valid ones
are answered together: the logs are parsed once into one small aggregate
keyed by ``(level, minute)`` that holds a conditional count per range
request and per interval-report message pattern, and every request's
rows roll up from it. Reading the logs once for fifty requests instead of
fifty times is what keeps this job linear in the log size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import (
    clock_minute,
    interval_label,
    offset_minutes_column,
    utf16_between,
    utf16_length,
)
from loglens.functions.patterns import (
    END_TIME,
    INTERVAL_LEVEL,
    LINE_PATTERN,
    MESSAGE_PATTERN,
    OFFSET,
    REPORT_NAMES,
    START_TIME,
    WIDTH_MINUTES,
)
from loglens.operators.aggregates import fold, pack_lengths, unpack_line_len
from loglens.operators.records import message_matches, parse_logs
from loglens.plans.workspace import materialize

def is_java_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a ``java.util.regex.Pattern``.

    The check runs on the executors through ``try_reflect``, so it applies
    exactly the dialect that ``rlike`` uses later.
    """
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def request_status(report: Column, pattern: Column, reset: Column) -> Column:
    """The status of a request: the first failed check, else ``ok``."""
    return (
        F.when(~F.coalesce(report.isin(*REPORT_NAMES), F.lit(False)), F.lit("unknown_report"))
        .when(pattern.isNotNull() & ~is_java_regex(pattern), F.lit("bad_pattern"))
        .when(
            report.isin("MR2", "All") & reset.isNotNull() & offset_minutes_column(reset).isNull(),
            F.lit("bad_offset"),
        )
        .otherwise(F.lit("ok"))
    )


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """``request_id, report, status`` for every request.

    ``status`` is the first that applies: ``unknown_report`` (the name is
    not exactly one of MR1, MR2, MR3, MR4, All), ``bad_pattern`` (a message
    pattern that is not a valid Java regular expression), ``bad_offset``
    (an interval report whose clock offset is not a whole-minute clock),
    else ``ok``. Widths, levels and time bounds are used as given.
    """
    status = request_status(F.col("report"), F.col("message_pattern"), F.col("reset_time"))
    return requests.select("request_id", "report", status.alias("status"))


def request_parameters(requests: DataFrame) -> DataFrame:
    """Valid requests with every default filled in and the offset in minutes."""
    status = request_status(F.col("report"), F.col("message_pattern"), F.col("reset_time"))
    return requests.where(status == "ok").select(
        "request_id",
        "report",
        F.coalesce("start_time", F.lit(START_TIME)).alias("start_time"),
        F.coalesce("end_time", F.lit(END_TIME)).alias("end_time"),
        F.coalesce("message_pattern", F.lit(MESSAGE_PATTERN)).alias("message_pattern"),
        F.coalesce("level", F.lit(INTERVAL_LEVEL)).alias("level"),
        F.coalesce("width_minutes", F.lit(WIDTH_MINUTES)).alias("width_minutes"),
        offset_minutes_column(F.coalesce("reset_time", F.lit(OFFSET))).alias("offset_minutes"),
    )


@dataclass(frozen=True)
class Request:
    request_id: int
    report: str
    start_time: str
    end_time: str
    message_pattern: str
    level: str
    width_minutes: int
    offset_minutes: int

    def wants(self, part: str) -> bool:
        return self.report in (part, "All")


def collect_requests(requests: DataFrame) -> list[Request]:
    """The valid requests as parameter objects, ordered by id.

    Requests are run parameters, one row per asked-for run, not log data;
    each becomes literal patterns and bounds in the scan's plan.
    """
    rows = request_parameters(requests).orderBy("request_id").collect()
    return [Request(**row.asDict()) for row in rows]


def _request_summary(
    lines: DataFrame, batch: list[Request], line_pattern: str, log_files: DataFrame | None
) -> tuple[DataFrame, dict]:
    """One aggregate keyed by ``(level, minute)`` answering every request of ``batch``.

    A range request's count is ``count_if(in range AND message matches)``;
    an interval request's is ``count_if(level AND valid clock AND message
    matches)`` per distinct level and pattern. ``AND`` stops at the first
    false term, so a pattern runs only on records that are already in its
    range or of its level, and identical conditions are evaluated once.
    """
    records = parse_logs(lines, line_pattern)
    keyed = records.select(
        *["file_id"] * (log_files is not None),
        "level",
        "time_text",
        "message",
        clock_minute(F.col("time_text")).alias("minute"),
        pack_lengths(utf16_length("message"), utf16_length("line")).alias("_packed"),
    )
    counts = {"total": F.count(F.lit(1))}
    names: dict = {"range": {}, "interval": {}}
    for r in batch:
        if r.wants("MR1"):
            name = f"_r{r.request_id}"
            hit = utf16_between("time_text", r.start_time, r.end_time) & message_matches(
                r.message_pattern, line_pattern
            )
            counts[name] = F.count_if(hit).cast("bigint")
            names["range"][r.request_id] = name
    pairs = sorted({(r.level, r.message_pattern) for r in batch if r.wants("MR2")})
    for i, (level, pattern) in enumerate(pairs):
        name = f"_i{i}"
        hit = (F.col("level") == F.lit(level)) & F.col("minute").isNotNull() & message_matches(pattern, line_pattern)
        counts[name] = F.count_if(hit).cast("bigint")
        names["interval"][(level, pattern)] = name
    return fold(keyed, ["level", "minute"], counts, {"best": F.max("_packed")}, log_files), names


def _stack(df: DataFrame, keys: list[str], entries: list[tuple[Column, ...]], fields: list[str]) -> DataFrame:
    structs = [F.struct(*[v.alias(f) for v, f in zip(entry, fields)]) for entry in entries]
    return df.select(*keys, F.explode(F.array(*structs)).alias("_e")).select(
        *keys, *[F.col(f"_e.{f}").alias(f) for f in fields]
    )


def _batch_rows(summary: DataFrame, batch: list[Request], names: dict) -> DataFrame:
    """Every request's report rows, ranked within each request and part by one window.

    Per-level parts (``MR1``, ``MR3``, ``MR4``) come from the per-level roll-up
    of the summary, interval parts (``MR2``) from its minute rows; both are
    stacked into ``request_id, report, label, value`` rows and numbered by a
    single window partitioned by request and part: level order for per-level
    parts, count descending then label descending for interval parts.
    """
    per_level = summary.groupBy("level").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.max("best").alias("best"),
        *[F.sum(c).cast("bigint").alias(c) for c in names["range"].values()],
    )
    level_entries = []
    for r in batch:
        if r.wants("MR1"):
            level_entries.append((F.lit(r.request_id), F.lit("MR1"), F.col(names["range"][r.request_id])))
        if r.wants("MR3"):
            level_entries.append((F.lit(r.request_id), F.lit("MR3"), F.col("total")))
        if r.wants("MR4"):
            level_entries.append((F.lit(r.request_id), F.lit("MR4"), unpack_line_len(F.col("best"))))
    fields = ["request_id", "report", "value"]
    parts = []
    if level_entries:
        stacked = _stack(per_level, ["level"], level_entries, fields)
        parts.append(
            stacked.where((F.col("report") != "MR1") | (F.col("value") > 0)).select(
                "request_id", "report", F.col("level").alias("label"), "value"
            )
        )
    mr2 = [r for r in batch if r.wants("MR2")]
    if mr2:
        entries = [
            (
                F.lit(r.request_id),
                F.lit("MR2"),
                F.col(names["interval"][(r.level, r.message_pattern)]),
                F.lit(r.width_minutes),
                F.lit(r.offset_minutes),
            )
            for r in mr2
        ]
        minutes = summary.where(F.col("minute").isNotNull())
        stacked = _stack(minutes, ["minute"], entries, fields + ["width", "shift"]).where(F.col("value") > 0)
        label = interval_label(F.pmod(F.col("minute") + F.col("shift"), F.lit(1440)), F.col("width"))
        parts.append(stacked.select("request_id", "report", label.alias("label"), "value"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    interval = F.col("report") == "MR2"
    window = Window.partitionBy("request_id", "report").orderBy(
        F.when(interval, -F.col("value")).otherwise(F.lit(0)).asc(),
        F.when(interval, F.col("label")).desc_nulls_last(),
        F.when(~interval, F.col("label")).asc_nulls_last(),
    )
    return rows.withColumn("position", F.row_number().over(window).cast("bigint"))


def run_requests(
    lines: DataFrame,
    requests: list[Request],
    line_pattern: str = LINE_PATTERN,
    log_files: DataFrame | None = None,
    requests_per_scan: int = 64,
) -> DataFrame:
    """``request_id, report, label, value, position`` for every given request.

    ``MR1`` rows are the request's range counts, ``MR2`` its ranked
    intervals, ``MR3`` and ``MR4`` the whole-log level counts and
    longest-message line lengths (they take no parameters). ``position``
    is the row's place within its request's part. With ``log_files``, only
    lines of files that the reader accepts count. Every ``requests_per_scan``
    requests share one reading of the logs; the number changes no result.
    """
    schema = "request_id bigint, report string, label string, value bigint, position bigint"
    spark = lines.sparkSession
    if not requests:
        return spark.createDataFrame([], schema)
    results = []
    for i in range(0, len(requests), requests_per_scan):
        batch = requests[i : i + requests_per_scan]
        summary, names = _request_summary(lines, batch, line_pattern, log_files)
        summary = materialize(summary, "request-summary")
        results.append(_batch_rows(summary, batch, names))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        F.col("request_id").cast("bigint"), "report", "label", F.col("value").cast("bigint"), "position"
    )
