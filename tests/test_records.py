"""Grammar, record operators and labels on hand-derived cases."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from edge_cases import EDGE_LINES, PARSED, edge_lines_df
from loglens.functions.columns import offset_minutes
from loglens.operators import records as R


def test_sample_line_parses_into_five_fields(spark):
    # made up for the test: a bracket, a comma, a "$" and a backslash in plain words
    message = "moved [3 of 8], price $12 kept in C:\\tmp"
    line = f"07:41:12.305 [worker-pool-executor-3] DEBUG app.cache.Loader$ - {message}"
    rec = R.parse_logs(edge_lines_df(spark, [line])).first()
    assert rec.time_text == "07:41:12.305"
    assert rec.thread == "worker-pool-executor-3"
    assert rec.level == "DEBUG"
    assert rec.logger == "app.cache.Loader$"
    assert rec.message == message


def test_edge_lines_split_into_parsed_and_rejected(spark):
    lines = edge_lines_df(spark)
    parsed = R.parse_logs(lines).orderBy("byte_offset").collect()
    assert [r.line for r in parsed] == EDGE_LINES[:PARSED]
    rejected = R.rejected_lines(lines).orderBy("byte_offset").collect()
    assert [r.line for r in rejected] == EDGE_LINES[PARSED:]


def test_groups_are_greedy(spark):
    recs = {r.byte_offset // 100: r for r in R.parse_logs(edge_lines_df(spark)).collect()}
    # a message holding " - " splits at its last separator
    assert recs[6].logger == "app.A - a very long head" and recs[6].message == "tail"
    # trailing blanks stay in the message
    assert recs[11].message == "pad  "
    # a quoted header wins: the outer header is swallowed by the time text
    quoted = recs[12]
    assert quoted.level == "INFO" and quoted.thread == "x" and quoted.logger == "b"
    assert quoted.message == "c" and quoted.time_text == "12:00:00.000 [main] ERROR app.A - saw"
    assert recs[13].time_text == "2024-01-01 03:00:00.000"


def test_line_terminator_inside_is_rejected(spark):
    lines = edge_lines_df(spark, ["12:00:00.000 [main] INFO  app.A - x\u2028", "12:00:00.000 [main] INFO  app.A - x\u2028y"])
    assert R.parse_logs(lines).count() == 0
    assert R.rejected_lines(lines).count() == 2


def test_one_pass_parse_equals_group_by_group_parse(spark, odd_dir):
    odd = spark.read.parquet(f"{odd_dir}/log_lines.parquet")
    extra = edge_lines_df(spark, EDGE_LINES + ["12:00:00.000 [a\u0000b] INFO  app.A - sep\u0000inside"])
    for lines in (odd, extra):
        fast, plain = R.parse_logs(lines), R.parse_logs_by_group(lines)
        assert fast.exceptAll(plain).count() == 0
        assert plain.exceptAll(fast).count() == 0


def test_separator_in_line_still_parses(spark):
    line = "12:00:00.000 [a\u0000b] INFO  app.A - sep\u0000inside"
    rec = R.parse_logs(edge_lines_df(spark, [line])).first()
    assert rec.thread == "a\u0000b" and rec.message == "sep\u0000inside"


def test_time_range_is_inclusive_text_comparison(spark):
    recs = R.parse_logs(edge_lines_df(spark))
    kept = {r.message for r in R.filter_time_range(recs).collect()}
    assert "at start" in kept and "at end" in kept
    assert "before" not in kept and "after" not in kept
    assert R.filter_time_range(recs, "03:39:59.629", "02:28:27.282").count() == 0
    assert R.filter_time_range(recs, "03:00", "03:00:59.999").count() == 2


def test_message_pattern_must_match_whole_message(spark):
    recs = R.parse_logs(edge_lines_df(spark))
    assert R.filter_message(recs, "disk").count() == 1
    assert R.filter_message(recs, "disk.*").count() == 2
    assert R.filter_level(recs, "error").count() == 0


@pytest.mark.parametrize(
    "time_text,width,offset,label",
    [
        ("12:30:00", 15, "00:00", "12:30:00-12:45:00"),
        ("12:59:00", 1, "00:00", "12:59:00-13:00:00"),
        ("12:37:45.123", 15, "00:00", "12:37:00-12:52:00"),
        ("12:30:00", 0, "00:00", "12:30:00-12:30:00"),
        ("00:00:10.000", -1, "00:00", "00:00:00-23:59:00"),
        ("23:59:30.000", 1, "00:00", "23:59:00-00:00:00"),
        ("12:30:00", 1, "01:30", "14:00:00-14:01:00"),
        ("12:30", 1, "00:00", "12:30:00-12:31:00"),
        ("23:30:00.123456789", 60, "00:45:00.000", "00:15:00-01:15:00"),
    ],
)
def test_interval_labels(spark, time_text, width, offset, label):
    df = spark.createDataFrame([(time_text,)], "time_text string")
    assert R.with_interval(df, width, offset).first().interval_label == label


@pytest.mark.parametrize("bad", ["24:00:00", "1:00:00", "12:00:00,123", "12:00:00.", "12:00:00.1234567890", " 12:00", "12:60"])
def test_bad_clock_fails_or_is_dropped(spark, bad):
    df = spark.createDataFrame([(bad,)], "time_text string")
    with pytest.raises(Exception, match="not a valid clock"):
        R.with_interval(df, on_bad_time="error").collect()
    assert R.with_interval(df, on_bad_time="drop").count() == 0
    assert R.bad_time_records(df).count() == 1


def test_offsets_must_be_whole_minutes():
    assert offset_minutes("00:00:00.000") == 0
    assert offset_minutes("01:30") == 90
    assert offset_minutes("23:00") == 1380
    for bad in ("00:00:30.000", "24:00", "1:30", "01:30:00,000", ""):
        with pytest.raises(ValueError):
            offset_minutes(bad)


def test_lengths_count_utf16_units(spark):
    recs = R.with_lengths(R.parse_logs(edge_lines_df(spark)))
    emoji = recs.where(F.col("level") == "WARN").where(F.col("message").startswith("\U0001F600")).first()
    assert emoji.message_len == 8
    assert emoji.line_len == len(emoji.line.encode("utf-16-le")) // 2
    assert recs.where(F.col("message_len") >= F.col("line_len")).count() == 0


def test_tumbling_windows(spark):
    df = spark.createDataFrame(
        [("00:04:59.999",), ("00:05:00",), ("23:58:00.000",), ("bad",)], "time_text string"
    )
    labels = [r.interval_label for r in R.with_tumbling_window(df, 300).collect()]
    assert labels == ["00:00:00-00:05:00", "00:05:00-00:10:00", "23:55:00-00:00:00"]


def test_rejection_reasons(spark):
    # made-up rejected lines, one per reason
    lines = [
        "   ",
        "\tat app.A.run(A.java:1)",
        "Caused by: java.io.IOException: disk",
        "\t... 12 more",
        "12:00:00.000 [main] INFO  app.A - x\u2028",
        "12:00:00.000 [main] TRACE app.A - x",
        "12:00:00.000 [main] INFO  app.A-x",
        "12:00:00.000 [main] INFO  - no logger",
    ]
    df = edge_lines_df(spark, lines)
    assert R.rejected_lines(df).count() == len(lines)
    got = [r.reason for r in R.rejected_lines(df).select(R.rejection_reason(F.col("line")).alias("reason")).collect()]
    assert got == [
        "blank", "stack_trace", "stack_trace", "stack_trace", "line_terminator", "no_level", "no_separator", "other",
    ]


def test_time_range_orders_by_utf16_units(spark):
    # U+E000 sorts after an emoji in UTF-8 bytes but before it in UTF-16 units
    df = spark.createDataFrame([("\ue000",), ("\U0001F600",), ("a",)], "time_text string")
    kept = [r.time_text for r in R.filter_time_range(df, "\U0001F600", "\uffff").collect()]
    assert sorted(kept) == sorted(["\ue000", "\U0001F600"])


def test_lines_that_repeat_headers_are_rejected_quickly(spark):
    # made up for the test: long lines that never complete a record
    header = "10:00:00.000 [a] INFO b "
    hard = [
        "x - y " + header * 800,
        header * 800 + "-",
        header * 800 + "- m\u2028",
        " [" * 9000 + " - x",
        "] INFO x " * 2000 + " - x",
    ]
    start = time.monotonic()
    assert R.parse_logs(edge_lines_df(spark, hard)).count() == 0
    assert time.monotonic() - start < 20


def test_message_patterns_that_take_in_their_end(spark):
    lines = edge_lines_df(spark, [f"10:00:00.000 [t] INFO b - {m}" for m in ("Request", "Request 7", "other")])
    records = R.parse_logs(lines)
    assert R.filter_message(records, r"\QRequest").count() == 1
    assert R.filter_message(records, "(?x)Request.* # all").count() == 2
    assert R.filter_message(records, "Request #?.*").count() == 1
