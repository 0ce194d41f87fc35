"""Jobs over folders of tables: failures, listings of any size, late lines, and tables stored as folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.plans import jobs
from loglens.plans.workspace import work_path
from loglens.sources.records_table import merge_records, read_records_table


def _tables(spark, folder, lines, files=None):
    """A folder with made-up log tables; ``lines`` are ``(file_id, byte_offset, line)``."""
    files = files or [(1, "a.log", "h"), (2, "_b.log", "h")]
    spark.createDataFrame(files, "file_id long, path string, host string").write.mode("overwrite").parquet(f"{folder}/log_files.parquet")
    rows = spark.createDataFrame(lines, "file_id long, byte_offset long, line string")
    rows.repartition(3).write.mode("overwrite").parquet(f"{folder}/log_lines.parquet")
    return folder


def _line(clock, level="ERROR", message="m"):
    return f"{clock} [t] {level} app.X - {message}"


def _written(spark):
    root = work_path(spark, "reports", "busiest_intervals").removeprefix("file:")
    return {os.path.join(d, n) for d, names, _ in os.walk(root) for n in names if n == "MR2"}


def test_interval_report_is_written_only_when_all_clocks_are_valid(spark, scratch):
    good = [(1, 0, _line("10:00:01.000")), (1, 50, _line("10:00:59.000")), (1, 90, _line("10:05:00.000")), (2, 0, _line("bad"))]
    before = _written(spark)
    found = jobs.busiest_intervals(spark, _tables(spark, f"{scratch}/good", good)).collect()
    assert [(r.position, r.interval_label, r.n) for r in found] == [(1, "10:00:00-10:01:00", 2), (2, "10:05:00-10:06:00", 1)]
    after = _written(spark)
    assert len(after - before) == 1
    with pytest.raises(Exception, match="not a valid clock"):
        jobs.busiest_intervals(spark, _tables(spark, f"{scratch}/bad", [*good, (1, 99, _line("25:00"))]))
    assert _written(spark) == after


def test_late_lines_of_a_file_spread_over_tasks(spark, scratch):
    import random

    rng = random.Random(2)
    clocks = [f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:00.{rng.randrange(10)}" for _ in range(400)]
    lines = [(1, 10 * i, _line(c, "INFO") if i % 7 else "no record") for i, c in enumerate(clocks)]
    found = jobs.late_line_counts(spark, _tables(spark, scratch, lines + lines[:50])).collect()
    timed = [c for i, c in enumerate(clocks) if i % 7]
    late = sum(b < a for a, b in zip(timed, timed[1:]))
    assert [(r.file_id, r.path, r.timed_lines, r.late_lines) for r in found] == [(1, "a.log", len(timed), late)]


def test_merged_file_is_spread_and_a_rerun_writes_no_rows(spark, scratch):
    rows = spark.range(20000).select(F.lit(1).cast("long").alias("file_id"), F.col("id").alias("byte_offset"), F.lit("x").alias("line"))
    limit = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        first = merge_records(rows, f"{scratch}/t")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", limit)
    assert spark.read.parquet(f"{scratch}/t/data/batch={first}").select("_metadata.file_path").distinct().count() > 1
    again = merge_records(rows, f"{scratch}/t")
    assert spark.read.schema("file_id long").parquet(f"{scratch}/t/data/batch={again}").count() == 0
    assert read_records_table(spark, f"{scratch}/t").count() == 20000


def test_requests_answered_in_several_scans_give_the_same_rows(spark, small_dir):
    from loglens.plans import requests as Q
    from loglens.sources.tables import read_table

    asked = Q.collect_requests(read_table(spark, small_dir, "report_requests"))[:6]
    source = jobs.unlisted_lines_of(spark, small_dir)
    one, many = (Q.run_requests(requests=asked, requests_per_scan=n, **source).collect() for n in (64, 4))
    assert sorted(one) == sorted(many)
