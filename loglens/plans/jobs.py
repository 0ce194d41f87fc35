"""Runnable jobs: each takes ``(spark, input_dir)`` and returns its result DataFrame.

``input_dir`` is a folder of parquet tables (``log_files``,
``log_lines``, ``saved_interval_reports``, ``report_requests``). Jobs
that write reports or tables put them under the session's checkpoint
folder (see :mod:`loglens.plans.workspace`), in a new folder per job,
input and run; earlier runs' output is left in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.patterns import INTERVAL_LEVEL, LEVELS, MESSAGE_PATTERN
from loglens.operators import aggregates as A
from loglens.operators import calendar as C
from loglens.operators import messages as M
from loglens.operators import records as R
from loglens.operators import traces as T
from loglens.operators import users as U
from loglens.operators.error_rates import error_rate_shifts as _error_rate_shifts
from loglens.operators.precursors import warnings_before_errors as _warnings_before_errors
from loglens.operators.timeline import merged_timeline as _merged_timeline
from loglens.plans import reports as P
from loglens.plans import requests as Q
from loglens.plans.workspace import input_key, materialize, run_id, state_path, work_path
from loglens.sources.listing import clean_lines
from loglens.sources.listing import read_log_lines as _read_log_lines
from loglens.sources.listing import skipped_input_files as _skipped_input_files
from loglens.sources.message_index import add_to_index, search_index
from loglens.sources.report_files import (
    parse_interval_rows,
    read_interval_counts,
    read_report_lines,
    write_report,
)
from loglens.sources.report_history import current_run, finish_run, read_daily_runs, save_daily_runs
from loglens.sources.records_table import merge_records, read_records_table
from loglens.sources.tables import load_log_tables, read_table

log = logging.getLogger(__name__)

# Words that lead to timeouts, failed ledgers, slow operations and user reports.
SEARCHES = ["timeout pool", "IllegalStateException ledger", "1000", "Пользователь"]


def _output(spark: SparkSession, job: str, input_dir: str) -> str:
    """A new folder for this run's output of ``job`` on ``input_dir``."""
    return work_path(spark, "reports", job, input_key(input_dir), run_id())


def _finish(spark: SparkSession, output: str) -> None:
    """Make this run's output the current report of its job."""
    finish_run(spark, *output.rsplit("/", 1))


def current_report(spark: SparkSession, job: str, input_dir: str) -> str | None:
    """The folder that the newest finished run of ``job`` on ``input_dir`` wrote, with one subfolder for each report."""
    return current_run(spark, work_path(spark, "reports", job, input_key(input_dir)))


def _inputs(input_dir: str) -> list[str]:
    return [input_dir]


def _written(report: DataFrame, path: str, input_dir: str) -> DataFrame:
    """Write a per-level report and return the rows read back from the written file.

    The scan runs once, for the write; the caller gets exactly what was
    written without evaluating the report's plan a second time.
    """
    spark = report.sparkSession
    write_report(report, path, inputs=_inputs(input_dir))
    _finish(spark, path.rsplit("/", 1)[0])
    value = report.columns[1]
    written = spark.read.schema(f"level string, {value} bigint").csv(path)
    return A.order_by_level(written)


def _written_ranking(ranked: DataFrame, path: str, input_dir: str) -> DataFrame:
    """Write a ranked interval report and return its ranking read back from the written file."""
    write_report(ranked.select("interval_label", "n"), path, inputs=_inputs(input_dir))
    _finish(ranked.sparkSession, path.rsplit("/", 1)[0])
    return A.rank_intervals(read_interval_counts(ranked.sparkSession, path))


def log_lines_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows of the input folder the reader accepts: ``file_id, byte_offset, line``."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return _read_log_lines(log_files, log_lines)


def unlisted_lines_of(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Arguments ``lines`` and ``log_files`` of the reports, which check the listing after folding the lines."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return {"lines": clean_lines(log_lines), "log_files": log_files}


def records_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parsed records of the input folder."""
    return R.parse_logs(log_lines_of(spark, input_dir))


# -- sources -----------------------------------------------------------------


def read_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every line of each readable listed file, with its file and byte position."""
    return log_lines_of(spark, input_dir)


def skipped_input_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listed files the reader skips, with the reason and their line count, by file id."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return _skipped_input_files(log_files, log_lines).orderBy("file_id")


# -- records -----------------------------------------------------------------


def parse_log_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the logs and write the records table; return the written table."""
    path = work_path(spark, "tables", "records", input_key(input_dir), run_id())
    records_of(spark, input_dir).write.parquet(path)
    return spark.read.parquet(path)


def well_formed_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """The raw lines the grammar fully matches, unchanged."""
    return R.filter_well_formed(log_lines_of(spark, input_dir))


def rejected_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the lines the grammar rejects to a quarantine table; return it."""
    path = work_path(spark, "tables", "quarantine", input_key(input_dir), run_id())
    R.rejected_lines(log_lines_of(spark, input_dir)).write.parquet(path)
    return spark.read.parquet(path)


def bad_time_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records whose time is not a valid clock: the ones that stop the interval report."""
    return R.bad_time_records(records_of(spark, input_dir)).select(
        "file_id", "byte_offset", "level", "time_text"
    )


def records_in_time_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records with a time between 02:28:27.282 and 03:39:59.629, compared as text."""
    return R.filter_time_range(records_of(spark, input_dir))


def records_matching_message(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records whose whole message matches ``Request .* failed.*``."""
    return R.filter_message(records_of(spark, input_dir), "Request .* failed.*")


def records_of_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records of level ERROR (exact, case-sensitive)."""
    return R.filter_level(records_of(spark, input_dir), INTERVAL_LEVEL)


def interval_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records with a valid clock, labelled with their minute and a one-minute interval end."""
    return R.with_interval(records_of(spark, input_dir), on_bad_time="drop")


def record_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records with the UTF-16 lengths of their line and message."""
    return R.with_lengths(records_of(spark, input_dir))


# -- reports -----------------------------------------------------------------


def level_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records per level, write the report, return it."""
    report = P.level_counts(**unlisted_lines_of(spark, input_dir))
    return _written(report, _output(spark, "level_counts", input_dir) + "/MR3", input_dir)


def level_counts_in_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count matching records per level in the default time range, write the report, return it."""
    report = P.level_counts_in_range(**unlisted_lines_of(spark, input_dir))
    return _written(report, _output(spark, "level_counts_in_range", input_dir) + "/MR1", input_dir)


def longest_message_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per level, the line length of the longest-message record; written and returned."""
    report = P.longest_message_lines(**unlisted_lines_of(spark, input_dir))
    return _written(report, _output(spark, "longest_message_lines", input_dir) + "/MR4", input_dir)


def longest_matching_message_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Longest-message line lengths among records whose message matches ``.*tenant=.*``."""
    records = R.filter_message(records_of(spark, input_dir), ".*tenant=.*")
    return A.order_by_level(A.longest_message_by_level(R.with_lengths(records)))


def interval_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unranked ERROR counts per minute label, written as an intermediate report."""
    counts = P.interval_counts(**unlisted_lines_of(spark, input_dir), on_bad_time="drop")
    path = _output(spark, "interval_counts", input_dir) + "/intermediate"
    write_report(counts, path, inputs=_inputs(input_dir))
    return read_interval_counts(spark, path)


def busiest_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """The interval report in two stages, failing on an invalid clock.

    Stage one counts selected records per minute label and writes the
    unranked counts; stage two re-reads them, keeps well-formed rows,
    ranks them and writes the final report in rank order. A bad clock
    among the selected records fails stage one, so no final report is
    written.
    """
    out = _output(spark, "busiest_intervals", input_dir)
    counts = P.interval_counts(**unlisted_lines_of(spark, input_dir), on_bad_time="error")
    write_report(counts, out + "/intermediate", inputs=_inputs(input_dir))
    ranked = A.rank_intervals(read_interval_counts(spark, out + "/intermediate"))
    return _written_ranking(ranked, out + "/MR2", input_dir)


def busiest_intervals_skipping_bad_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """The interval report leaving out records with an unreadable clock, and counting them.

    One aggregate holds the per-label counts and, under a null label, the
    selected records left out for a bad clock; the count of those is logged
    and written beside the report.
    """
    out = _output(spark, "busiest_intervals_skipping_bad_times", input_dir)
    counts = materialize(P.interval_counts_with_bad_clocks(**unlisted_lines_of(spark, input_dir)), "interval-counts")
    left_out = counts.agg(F.coalesce(F.sum(F.when(F.col("interval_label").isNull(), F.col("n"))), F.lit(0)).alias("left_out"))
    left_out.coalesce(1).write.option("header", True).csv(out + "/left_out")
    log.info("busiest intervals: count of records left out for a bad clock written to %s/left_out", out)
    ranked = A.rank_intervals(counts.where(F.col("interval_label").isNotNull()))
    return _written_ranking(ranked, out + "/MR2", input_dir)


def busiest_intervals_all_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per level, minutes ranked by that level's records (valid clocks only)."""
    records = R.filter_message(records_of(spark, input_dir), MESSAGE_PATTERN)
    labelled = R.with_interval(records.where(F.col("level").isin(*LEVELS)), on_bad_time="drop")
    counts = labelled.groupBy("level", "interval_label").agg(F.count(F.lit(1)).alias("n"))
    ranked = A.rank_within(counts, ["level"])
    return ranked.select("level", "position", "interval_label", "n").orderBy("level", "position")


def tumbling_interval_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """ERROR records per fixed 300-second window of the day, busiest first."""
    records = R.filter_level(records_of(spark, input_dir), INTERVAL_LEVEL)
    counts = A.count_by_interval(R.with_tumbling_window(records, 300))
    return A.rank_intervals(counts)


def approx_top_busiest_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated ten busiest ERROR minutes from a bounded-memory frequency sketch."""
    lines = log_lines_of(spark, input_dir)
    records = R.filter_message(R.filter_level(R.parse_logs(lines), INTERVAL_LEVEL), MESSAGE_PATTERN)
    return A.approx_top_intervals(R.with_interval(records, on_bad_time="drop"), k=10)


def level_counts_per_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records per input file and level, with the file's path."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    records = R.parse_logs(clean_lines(log_lines))
    return A.level_counts_per_file(records, log_files).orderBy("file_id", "level")


def level_counts_per_host(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records per producing host and level; files without a host form one group."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    records = R.parse_logs(clean_lines(log_lines))
    return A.level_counts_per_host(records, log_files).orderBy("host", "level")


def level_counts_per_logger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records per logger and level, busiest logger first within each level."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    counts = A.level_counts_per_logger(R.parse_logs(clean_lines(log_lines)), log_files)
    return counts.orderBy("level", F.col("n").desc(), "logger")


def rejected_line_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines the grammar rejects, counted per reason, so dropped data is explained."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return A.sort_small(A.count_by_reason(R.rejected_lines(clean_lines(log_lines)), log_files), "reason")


def late_line_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per file, how many lines carry an earlier time than the timed line before them."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return A.late_line_counts(R.parse_logs(clean_lines(log_lines)), log_files).orderBy("file_id")


def error_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stretches of calendar minutes with far more ERROR records than the hour before."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return C.error_incidents(R.parse_logs(clean_lines(log_lines)), log_files).orderBy("started_at")


def message_templates(spark: SparkSession, input_dir: str) -> DataFrame:
    """All messages grouped by level and wording, with when each kind was first and last seen."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return M.message_templates(clean_lines(log_lines), log_files)


def slow_operations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median, 95th percentile and maximum of the milliseconds stated in messages, per wording."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return M.slow_operations(R.parse_logs(clean_lines(log_lines)), log_files)


def records_with_stack_traces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records followed by a stack trace or other continuation lines, with those lines and the root cause."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return T.records_with_stack_traces(clean_lines(log_lines), log_files)


def warnings_before_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which wordings of warnings precede which wordings of errors on the same host by at most a minute."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    records = R.parse_logs(clean_lines(log_lines)).where(F.col("level").isin("WARN", "ERROR"))
    kinds = records.select("file_id", "byte_offset", "time_text", "level", M.message_template(F.col("message")).alias("kind"))
    return _warnings_before_errors(C.host_events(kinds, log_files))


def error_rate_shifts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each host's history, cut into periods of steady error rate."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    records = R.parse_logs(clean_lines(log_lines)).select("file_id", "byte_offset", "time_text", "level")
    return _error_rate_shifts(C.host_events(records, log_files))


def active_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated daily, weekly and monthly active users, from summaries of each day kept as a table."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    path = work_path(spark, "tables", "daily_users", input_key(input_dir), run_id())
    U.daily_user_sketches(R.parse_logs(clean_lines(log_lines)), log_files).write.parquet(path)
    return U.active_users(spark.read.parquet(path)).orderBy("log_date")


def merged_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """All lines of all files as one log in time order, also written as text files."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    return _merged_timeline(clean_lines(log_lines), log_files, _output(spark, "merged_timeline", input_dir))


def search_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records that hold all words of a search, found by a word index."""
    index = work_path(spark, "tables", "message_index", input_key(input_dir), run_id())
    add_to_index(records_of(spark, input_dir), index)
    return search_index(spark, index, SEARCHES)


def run_all_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """All four reports from one reading of the input, each in its own folder."""
    out = _output(spark, "run_all_reports", input_dir)
    reports = P.run_reports(**unlisted_lines_of(spark, input_dir), names="All", output_dir=out, inputs=_inputs(input_dir))
    _finish(spark, out)
    return P.report_rows(reports)


def daily_report_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """All four reports as of each day on which files changed; the newest day's are the current ones."""
    log_files, log_lines = load_log_tables(spark, input_dir)
    rows, days = P.reports_by_day(clean_lines(log_lines), log_files)
    store = _output(spark, "daily_report_runs", input_dir)
    save_daily_runs(rows, days, store)
    return read_daily_runs(spark, store).select("run_date", *P.REPORT_COLUMNS, "current")


def write_level_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the level counts as a report folder and return the data file's numbered lines."""
    out = _output(spark, "write_level_report", input_dir)
    path = write_report(P.level_counts(**unlisted_lines_of(spark, input_dir)), out + "/MR3", inputs=_inputs(input_dir))
    _finish(spark, out)
    return read_report_lines(spark, path)


def write_busiest_intervals_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the interval ranking as a report folder and return the data file's numbered lines."""
    out = _output(spark, "write_busiest_intervals_report", input_dir)
    ranked = P.busiest_intervals(**unlisted_lines_of(spark, input_dir), on_bad_time="drop")
    path = write_report(ranked.select("interval_label", "n"), out + "/MR2", inputs=_inputs(input_dir))
    _finish(spark, out)
    return read_report_lines(spark, path)


# -- saved reports -----------------------------------------------------------


def parse_saved_interval_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows of saved interval reports that read ``label,count``, typed."""
    saved = read_table(spark, input_dir, "saved_interval_reports")
    return parse_interval_rows(saved).select("report_id", "line_no", "interval_label", "n")


def rank_saved_interval_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each saved report on its own and write the ranked rows, one folder per report.

    The rank is computed with :func:`rank_within_spread`, so a report that
    holds a large share of all rows is ranked by many tasks. The output is
    sorted by report and position before the write; a report split over
    several tasks gets several part files whose name order is rank order.
    """
    saved = read_table(spark, input_dir, "saved_interval_reports")
    rows = parse_interval_rows(saved).select("report_id", "interval_label", "n").distinct()
    ranked = A.rank_within_spread(rows, ["report_id"]).select("report_id", "position", "interval_label", "n")
    ranked = materialize(ranked, "saved-ranking").orderBy("report_id", "position")
    path = _output(spark, "rank_saved_interval_reports", input_dir)
    ranked.select("report_id", "interval_label", "n").write.partitionBy("report_id").csv(path)
    return ranked


# -- report requests ---------------------------------------------------------


def validate_report_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """The status of every report request, by request id."""
    return Q.validate_report_requests(read_table(spark, input_dir, "report_requests")).orderBy(
        "request_id"
    )


def requested_range_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The range report for every valid request that asks for it, with the request's own range and pattern."""
    requests = [
        r
        for r in Q.collect_requests(read_table(spark, input_dir, "report_requests"))
        if r.wants("MR1")
    ]
    only_range = [Q.Request(**{**r.__dict__, "report": "MR1"}) for r in requests]
    rows = Q.run_requests(requests=only_range, **unlisted_lines_of(spark, input_dir))
    return rows.select("request_id", F.col("label").alias("level"), F.col("value").alias("n")).orderBy(
        "request_id", "level"
    )


def requested_busiest_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """The interval ranking for every valid request that asks for it, with its own level, pattern, width and offset."""
    requests = [
        r
        for r in Q.collect_requests(read_table(spark, input_dir, "report_requests"))
        if r.wants("MR2")
    ]
    only_intervals = [Q.Request(**{**r.__dict__, "report": "MR2"}) for r in requests]
    rows = Q.run_requests(requests=only_intervals, **unlisted_lines_of(spark, input_dir))
    return rows.select(
        "request_id", "position", F.col("label").alias("interval_label"), F.col("value").alias("n")
    ).orderBy("request_id", "position")


def run_requested_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run every valid request; write each request's parts to a folder per request and part.

    The statuses of all requests, skipped ones included, are written
    beside the reports.
    """
    requests_table = read_table(spark, input_dir, "report_requests")
    out = _output(spark, "run_requested_reports", input_dir)
    Q.validate_report_requests(requests_table).coalesce(1).write.option("header", True).csv(
        out + "/request_status"
    )
    rows = Q.run_requests(requests=Q.collect_requests(requests_table), **unlisted_lines_of(spark, input_dir))
    rows = materialize(rows, "request-rows")
    (
        rows.repartition("request_id", "report")
        .sortWithinPartitions("request_id", "report", "position")
        .select("request_id", "report", "label", "value")
        .write.partitionBy("request_id", "report")
        .csv(out + "/reports")
    )
    return rows.orderBy("request_id", "report", "position")



# -- tables ------------------------------------------------------------------


def records_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all records with their full date and time to a table divided by day; return the table.

    The rows are gathered by day before the write, so a day has few files;
    adaptive execution splits the days that are too large for one task.
    """
    log_files, log_lines = load_log_tables(spark, input_dir)
    dated = C.date_records(R.parse_logs(clean_lines(log_lines)), log_files)
    path = work_path(spark, "tables", "records_by_day", input_key(input_dir), run_id())
    dated.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(path)
    return spark.read.schema(dated.schema).parquet(path).select(*dated.columns)


def merge_records_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the input's records into the records table kept for this input; return the table.

    Running it again over the same input adds nothing.
    """
    table = state_path(spark, "tables", "merged_records", input_key(input_dir))
    merge_records(log_lines_of(spark, input_dir), table, R.parse_logs)
    return read_records_table(spark, table)
