"""File dates, incidents, wordings, durations and stack traces on made-up log lines."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from loglens.operators.calendar import error_incidents, file_dates
from loglens.operators.messages import message_template, slow_operations
from loglens.operators.records import parse_logs
from loglens.operators.traces import records_with_stack_traces

LINES = "file_id long, byte_offset long, line string"


def listing(spark, *paths):
    rows = [(i, p, f"h{i % 2}", dt.datetime(2026, 3, 9, 1)) for i, p in enumerate(paths, 1)]
    return spark.createDataFrame(rows, "file_id long, path string, host string, modified_at timestamp_ntz")


def entry(clock, message="m", level="ERROR"):
    return f"{clock} [t] {level} app.X - {message}"


def test_a_file_takes_the_first_calendar_date_of_its_path(spark):
    files = listing(spark, "a.log", "a-2026-02-30-2026-03-01.log", "x12026-01-01.2026-01-02", "2024-02-29", "sub/2026-01-01")
    found = {r.file_id: str(r.log_date) for r in file_dates(files).collect()}
    assert found == {1: "2026-03-09", 2: "2026-03-01", 3: "2026-01-02", 4: "2024-02-29"}


def test_incidents_cross_midnight_and_compare_with_the_hour_before(spark):
    clocks = {1: ["23:59:10"] * 6 + ["10:00"] * 4, 2: ["00:00:59.999"] * 40 + ["00:01"] * 20 + ["00:30"] * 5, 3: ["23:59"] * 2}
    lines = [(f, i, entry(c)) for f, all_of_file in clocks.items() for i, c in enumerate(all_of_file)]
    files = listing(spark, "2026-03-01", "2026-03-02", "2026-03-01.b")
    found = error_incidents(parse_logs(spark.createDataFrame(lines, LINES)), files).collect()
    assert [tuple(r) for r in found] == [(dt.datetime(2026, 3, 1, 23, 59), 3, 68, 40, 2)]
    assert error_incidents(parse_logs(spark.createDataFrame([], LINES)), files).count() == 0


def test_wordings_leave_out_words_with_digits(spark):
    cases = {
        "order 81 of user=9f2c placed  ": "order # of user=# placed",
        "a1b2-c3 é4é ٣ x": "#-# é#é ٣ x",
        " \t": " \t",
        "a" * 50_000: "a" * 50_000,
    }
    rows = spark.createDataFrame([(m,) for m in cases], "message string")
    assert {r.message: r.t for r in rows.select("message", message_template(F.col("message")).alias("t")).collect()} == cases


def test_durations_are_whole_milliseconds(spark):
    messages = [f"took {n} ms" for n in range(1, 21)] + ["took x5 ms", "took 1.5 ms", "took -5 ms", "took 5  ms", "took 5 msec", f"took {2**63} ms"]
    messages += ["in 3 msx then 70 ms, 9 ms"]
    lines = [(1, i, entry("10:00", m)) for i, m in enumerate(messages)] + [(2, 0, entry("10:00", "took 999 ms"))]
    found = slow_operations(parse_logs(spark.createDataFrame(lines, LINES)), listing(spark, "a", "_b")).collect()
    assert sorted(tuple(r) for r in found) == [("in # msx then # ms, # ms", 1, 70, 70, 70), ("took # ms", 20, 10, 19, 20)]


def test_traces_of_a_file_spread_over_tasks(spark):
    rng, lines, expected, owner = random.Random(4), [], {}, None
    for at in range(3000):
        kind = rng.choices(["record", "dated", "blank", "trace", "cause"], [2, 1, 2, 9, 3])[0]
        text = {"record": entry("10:00"), "dated": "2026-03-01 cut", "blank": " \t", "trace": f"\tat x{at}", "cause": f"Caused by: {at}"}[kind]
        lines.append((1, at * 10, text))
        if kind in ("record", "dated"):
            owner = at * 10 if kind == "record" else None
        elif kind != "blank" and owner is not None:
            expected.setdefault(owner, []).append(text)
    lines += lines[:200] + [(2, 0, entry("10:00")), (2, 9, "\tat y"), (3, 0, "\tat z")]
    table = spark.createDataFrame(lines, LINES).repartition(5)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or one task takes these few rows
    try:
        found = records_with_stack_traces(table, listing(spark, "a", "_b", "c")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert {(r.file_id, r.byte_offset): r.trace for r in found} == {(1, at): trace for at, trace in expected.items()}
    assert len(found) == len(expected)
    for r in found:
        causes = [t[11:] for t in r.trace if t.startswith("Caused by: ")]
        assert r.cause == (causes[-1] if causes else None)
