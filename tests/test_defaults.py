"""The documented defaults of the reports, as constants and as keyword defaults."""

from __future__ import annotations

import inspect

from loglens.functions import patterns as D


def test_default_values():
    assert D.LINE_PATTERN == r"(.+)\s\[(.+)\]\s+(WARN|ERROR|DEBUG|INFO)\s+(.+)\s+-\s+(.+)\s*"
    assert D.MESSAGE_PATTERN == "(.*?)"
    assert (D.START_TIME, D.END_TIME) == ("02:28:27.282", "03:39:59.629")
    assert (D.INTERVAL_LEVEL, D.WIDTH_MINUTES, D.OFFSET) == ("ERROR", 1, "00:00:00.000")
    assert D.REPORT_ROW_PATTERN == r"([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)"
    assert D.REPORT_NAMES == ("MR1", "MR2", "MR3", "MR4", "All")
