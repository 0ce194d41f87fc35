"""The Spark parse against a plain backtracking matcher on thousands of random lines."""

from __future__ import annotations

import random
import re

from edge_cases import edge_lines_df
from loglens.operators import records as R

# The line grammar with "." and "\s" written out as Java reads them, so that
# Python's backtracking engine gives the same greedy groups.
DOT = "[^\n\r\x85\u2028\u2029]"
WS = "[ \t\n\x0b\f\r]"
GRAMMAR = re.compile(
    f"({DOT}+){WS}\\[({DOT}+)\\]{WS}+(WARN|ERROR|DEBUG|INFO){WS}+({DOT}+){WS}+-{WS}+({DOT}+){WS}*"
)

TOKENS = [
    " ", " ", " ", "-", " - ", "[", "]", "[t]", "INFO", "WARN", "ERROR", "DEBUG", "TRACE", "info",
    "12:00:00.000", "a", "b.c", "x", "\t", "\u2028", "\U0001F600", "\u00e9", "--", "] ", " [",
]


def _random_line(rng: random.Random) -> str:
    if rng.random() < 0.5:
        # header-shaped lines with random pieces, so many of them parse
        head = rng.choice(["12:00:00.000", "1:2", "x y", "12:00 [a]"])
        level = rng.choice(["INFO ", "WARN", "ERROR", "DEBUG", "INFO", "TRACE"])
        tail = "".join(rng.choice(TOKENS) for _ in range(rng.randint(0, 8)))
        thread = "".join(rng.choice(["t", "a b", "[x]", " ", "]"]) for _ in range(rng.randint(1, 3)))
        return f"{head} [{thread}] {level} {rng.choice(['app.A', 'a - b', 'x'])} - {tail}"
    return "".join(rng.choice(TOKENS) for _ in range(rng.randint(0, 14)))


def test_parse_matches_backtracking_matcher(spark):
    rng = random.Random(20260307)  # made-up random lines for the comparison
    lines = [_random_line(rng) for _ in range(3000)]
    expected = {}
    for i, line in enumerate(lines):
        m = GRAMMAR.fullmatch(line)
        if m:
            expected[i * 100] = m.groups()
    got = {
        r.byte_offset: (r.time_text, r.thread, r.level, r.logger, r.message)
        for r in R.parse_logs(edge_lines_df(spark, lines)).collect()
    }
    assert len(expected) > 300
    assert got == expected
    rejected = {r.byte_offset for r in R.rejected_lines(edge_lines_df(spark, lines)).collect()}
    assert rejected == {i * 100 for i in range(len(lines))} - set(expected)
