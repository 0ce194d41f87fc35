"""Full dates for log records, whose lines carry only a time of day, and incidents over calendar minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import clock_minute, is_valid_clock
from loglens.functions.patterns import INTERVAL_LEVEL
from loglens.operators.records import filter_level
from loglens.plans.workspace import materialize
from loglens.sources.listing import readable_files

_PATH_DATE = r"(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"


def file_dates(log_files: DataFrame) -> DataFrame:
    """``file_id, host, log_date`` of every file the reader accepts.

    ``log_date`` is the first calendar date in the file's path, else the date
    of its last change.
    """
    found = F.regexp_extract_all("path", F.lit(_PATH_DATE), F.lit(0))
    dates = F.array_compact(F.transform(found, lambda d: d.try_cast("date")))
    log_date = F.coalesce(F.get(dates, F.lit(0)), F.col("modified_at").cast("date"))
    return readable_files(log_files).select("file_id", "host", log_date.alias("log_date"))


def logged_at(log_date: Column, time_text: Column) -> Column:
    """The date at the record's clock, cut to microseconds; null unless the clock is valid."""
    text = F.concat(log_date.cast("string"), F.lit(" "), F.substring(time_text, 1, 15))
    return F.when(is_valid_clock(time_text), text.try_cast("timestamp_ntz"))


def date_records(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """``records`` of the files the reader accepts, with ``log_date`` and ``logged_at``.

    All records of a file have its date, also when their clocks pass midnight.
    """
    dated = records.join(file_dates(log_files).drop("host"), "file_id")
    return dated.select(*records.columns, "log_date", logged_at(F.col("log_date"), F.col("time_text")).alias("logged_at"))


def host_events(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """``records`` that have a full time and a known host, with ``host`` and ``logged_at`` for ``time_text``.

    Repeated positions count once. They are found by a shuffle, so select the
    columns of ``records`` that are needed beforehand.
    """
    dated = records.join(file_dates(log_files).where("host is not null"), "file_id")
    others = [c for c in records.columns if c != "time_text"]
    timed = dated.select(*others, "host", logged_at(F.col("log_date"), F.col("time_text")).alias("logged_at"))
    return timed.where("logged_at is not null").dropDuplicates(["file_id", "byte_offset"])


def error_incidents(
    records: DataFrame,
    log_files: DataFrame,
    level: str = INTERVAL_LEVEL,
    least: int = 5,
    factor: int = 5,
    look_back: int = 60,
) -> DataFrame:
    """``started_at, minutes, n, peak_n, hosts``: runs of calendar minutes with unusually many records of ``level``.

    A minute belongs to an incident when it has at least ``least`` records and
    more than ``factor`` times the mean of the ``look_back`` minutes before it;
    minutes without records count as zero. Records are counted per file and
    minute before the listing is joined. The windows that follow see one row
    for each calendar minute, half a million a year whatever the volume.
    """
    per_file = (
        filter_level(records, level)
        .select("file_id", clock_minute("time_text").alias("clock"))
        .where(F.col("clock").isNotNull())
        .groupBy("file_id", "clock")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    minute = F.unix_date("log_date").cast("bigint") * 1440 + F.col("clock")
    per_host = per_file.join(file_dates(log_files), "file_id").groupBy(minute.alias("minute"), "host").agg(F.sum("n").alias("n"))
    per_host = materialize(per_host, "minute-counts")

    in_order = Window.orderBy("minute")
    before = F.coalesce(F.sum("total").over(in_order.rangeBetween(-look_back, -1)), F.lit(0))
    totals = per_host.groupBy("minute").agg(F.sum("n").alias("total")).withColumn("before", before)
    spikes = totals.where((F.col("total") >= least) & (look_back * F.col("total") > factor * F.col("before")))
    runs = spikes.select("minute", "total", (F.col("minute") - F.row_number().over(in_order)).alias("run"))
    started = F.timestamp_add("MINUTE", F.min("minute"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return (
        runs.join(per_host, "minute")
        .groupBy("run")
        .agg(
            started.alias("started_at"),
            (F.max("minute") - F.min("minute") + 1).alias("minutes"),
            F.sum("n").alias("n"),
            F.max("total").alias("peak_n"),
            F.count_distinct("host").alias("hosts"),
        )
        .drop("run")
    )
