"""Report requests: validation, and the one-scan answers against one run per request."""

from __future__ import annotations

import datetime as dt

from loglens.functions.patterns import OFFSET
from loglens.plans import requests as Q
from loglens.sources.listing import read_log_lines

SCHEMA = (
    "request_id bigint, report string, start_time string, end_time string, message_pattern string, "
    "level string, width_minutes int, reset_time string, requested_at timestamp"
)


def _requests(spark, rows):
    when = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(*r, when) for r in rows], SCHEMA)


def test_validation_statuses(spark):
    # made-up report requests, one per rule
    reqs = _requests(
        spark,
        [
            (1, "MR1", None, None, None, None, None, None),
            (2, "mr1", None, None, None, None, None, None),
            (3, " MR2", None, None, None, None, None, None),
            (4, "", None, None, None, None, None, None),
            (5, "MR1", None, None, "a(b", None, None, None),
            (6, "MR2", None, None, None, None, None, "00:00:30.000"),
            (7, "MR1", None, None, None, None, None, "00:00:30.000"),
            (8, "MR2", "05:00", "01:00", "(?i).*x.*", "error", -1, "23:00"),
            (9, "All", None, None, "[", None, None, "bad"),
            (10, "All", None, None, None, None, 0, "24:00"),
            (11, "MR5", None, None, "a(b", None, None, None),
        ],
    )
    got = {r.request_id: r.status for r in Q.validate_report_requests(reqs).collect()}
    assert got == {
        1: "ok",
        2: "unknown_report",
        3: "unknown_report",
        4: "unknown_report",
        5: "bad_pattern",
        6: "bad_offset",
        7: "ok",
        8: "ok",
        9: "bad_pattern",
        10: "bad_offset",
        11: "unknown_report",
    }


def test_defaults_fill_missing_parameters(spark):
    reqs = _requests(spark, [(1, "All", None, None, None, None, None, None)])
    (request,) = Q.collect_requests(reqs)
    assert request.start_time == "02:28:27.282" and request.end_time == "03:39:59.629"
    assert request.message_pattern == "(.*?)" and request.level == "ERROR"
    assert request.width_minutes == 1 and request.offset_minutes == 0 and OFFSET == "00:00:00.000"
