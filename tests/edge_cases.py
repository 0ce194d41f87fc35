"""Hand-made log lines covering the grammar's corner cases.

All lines are made up for the tests. The first 14 parse; the last 7 are
rejected (TRACE level, stack trace, blank, missing logger, empty message,
lower-case level, and a U+2028 line separator at the end).
"""

EDGE_LINES = [
    "02:28:27.281 [main] INFO  app.A - before",
    "02:28:27.282 [main] INFO  app.A - at start",
    "03:39:59.629 [main] WARN  app.A - at end",
    "03:39:59.630 [main] WARN  app.A - after",
    "03:00:01.000 [main] ERROR app.A - disk full",
    "03:00:59.999 [main] ERROR app.A - disk",
    "03:01:00.000 [main] ERROR app.A - a very long head - tail",
    "23:59:30.000 [main] ERROR app.A - late",
    "12:00:00.000 [t] DEBUG app.A - tie1",
    "12:00:00.000 [longer-thread] DEBUG app.A - tie2",
    "12:00:00.000 [main] WARN  app.A - \U0001F600\U0001F600\U0001F600\U0001F600",
    "12:00:00.000 [main] INFO  app.A - pad  ",
    "12:00:00.000 [main] ERROR app.A - saw [x] INFO b - c",
    "2024-01-01 03:00:00.000 [main] ERROR app.A - dated",
    "12:00:00.000 [main] TRACE app.A - x",
    "\tat app.A.run(A.java:1)",
    "",
    "12:00:00.000 [main] INFO  - no logger",
    "12:00:00.000 [main] INFO  app.A - ",
    "12:00:00.000 [main] info  app.A - x",
    "12:00:00.000 [main] INFO  app.A - x\u2028",
]

PARSED = 14


def edge_lines_df(spark, lines=EDGE_LINES):
    rows = [(7, i * 100, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, byte_offset bigint, line string")
