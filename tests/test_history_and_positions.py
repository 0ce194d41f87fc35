"""Runs of reports that stay readable, byte positions in text logs, and what is found across files."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import os
import random
import re
from collections import defaultdict

import pytest

from loglens.operators import copies
from loglens.operators.copies import copied_files
from loglens.operators.timeline import merged_timeline, placed_lines
from loglens.plans import jobs
from loglens.plans.workspace import materialize
from loglens.sources.message_index import add_to_index, search_index
from loglens.sources.text_positions import read_positioned_text


def test_the_newest_finished_run_is_the_current_report(spark, small_dir):
    first = jobs.level_counts(spark, small_dir).collect()
    before = jobs.current_report(spark, "level_counts", small_dir)
    assert jobs.level_counts(spark, small_dir).collect() == first
    current = jobs.current_report(spark, "level_counts", small_dir)
    assert current > before
    for folder in (before, current):
        assert sorted(tuple(r) for r in spark.read.schema("level string, n long").csv(f"{folder}/MR3").collect()) == [tuple(r) for r in first]


def plain_lines(content: bytes):
    """``(byte offset, line)`` of each line."""
    out, at = [], 0
    for part in re.findall(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\Z", content):
        out.append((at, part.rstrip(b"\r\n").decode().removeprefix("﻿" if at == 0 else "\0")))
        at += len(part)
    return out


def test_positions_match_the_bytes_of_the_files(spark, scratch):
    mark = "﻿".encode()
    texts = {
        "plain.log": "one\ntwo é\n\nlast without end".encode(),
        "ends.log": b"a\r\nb\rc\n\r\r\n\nd\r\r\ne\r",
        "marked.log": mark + b"x\ny\r\nz",
        "empty.log": b"",
        "large.log": mark + "".join(f"{i} {'é' * (i % 90)}\n" for i in range(4000)).encode(),
    }
    written = dict(texts)
    for name, content in texts.items():
        written[f"{name}.gz"] = content
    written |= {"old.log.bz2": texts["ends.log"], "_hidden.log": b"no\n", ".swap": b"no\n", "sub/inner.log": b"no\n"}
    os.mkdir(f"{scratch}/sub")
    for name, content in written.items():
        pack = {"gz": gzip.compress, "bz2": bz2.compress}.get(name.rsplit(".")[-1], bytes)
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(pack(content))
    expected = sorted((n, *line) for n, c in written.items() if n[0] not in "_." and "/" not in n for line in plain_lines(c))
    found = sorted(tuple(r) for r in read_positioned_text(spark, scratch).collect())
    assert found == expected
    # the same in many splits
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        assert sorted(tuple(r) for r in read_positioned_text(spark, scratch).collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_small_files_are_opened_once(spark, scratch):
    mark = "﻿".encode()
    texts = [b"one\n\nlast \xc3\xa9", b"\n a\r\nb \rc\n\r\r\n\nd\r\r\ne\r", mark + b"x\ny\r\nz", mark, mark + b"\n", mark + mark + b"\r\nx", b"", b"\n"]
    texts.append(mark + b"".join(b"%d %s\n" % (i, b"long " * 2000) for i in range(2000)))  # 20 MB, gzipped far less
    files = {f"{i}.log{end}": text for i, text in enumerate(texts) for end in ("", ".gz", ".bz2")} | {"_hidden.log": b"no\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write({"gz": gzip.compress, "bz2": bz2.compress}.get(name.rsplit(".")[-1], bytes)(text))
    # marks in bz2 files are not counted
    expected = {n: plain_lines(t) for n, t in files.items() if n[0] != "_" and not (n.endswith(".bz2") and t.startswith(mark))}
    expected = sorted((n, *line) for n, lines in expected.items() for line in lines if line != (0, "") or files[n] != mark)
    for limit in (30, 1 << 20, 1 << 30):
        found = read_positioned_text(spark, scratch, whole_up_to=limit)
        counted = ~found.file.rlike("^[23458].log.bz2")
        assert sorted(tuple(r) for r in found.where(counted).collect()) == expected
        assert found.where(~counted).count() == 2000 + 3 + 1 + 2


def test_many_small_files_take_few_tasks(spark, scratch):
    for i in range(2000):
        with open(f"{scratch}/{i}.log", "w") as file:
            file.write(f"{i}\n")
    found = read_positioned_text(spark, scratch, whole_up_to=1 << 20)
    assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(int(r.line) for r in found.collect()) == list(range(2000))


def test_the_index_takes_new_files_and_reads_only_some_shelves(spark, scratch):
    schema = "file_id long, byte_offset long, level string, message string"
    first = [(1, 0, "INFO", "Pool timeout"), (1, 0, "INFO", "Pool timeout"), (1, 9, "WARN", "time out pool"), (2, 0, "INFO", "the pool"), (3, 5, "INFO", "É 10000")]
    index = f"{scratch}/index"
    add_to_index(spark.createDataFrame(first, schema), index)
    later = [(1, 50, "INFO", "pool timeout not indexed, as its file is"), (4, 0, "ERROR", "TIMEOUT_of pool-7"), (4, 8, "INFO", "é 1000")]
    add_to_index(spark.createDataFrame(later, schema), index)
    search = lambda *s: sorted(tuple(r)[:3] for r in search_index(spark, index, list(s)).collect())
    assert search("timeout pool") == [("timeout pool", 1, 0), ("timeout pool", 4, 0)]
    assert search("1000", "1000", "É", "nowhere", " - ") == [("1000", 4, 8), ("É", 3, 5)]
    plan = search_index(spark, index, ["the"])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*shelf", plan)


def test_contained_files_match_all_pairs(spark):
    rng = random.Random(3)
    content = {f"f{i}": {f"line {rng.randint(0, 4000)}" for _ in range(rng.randint(1, 60))} for i in range(20)}
    for i in range(12):
        source = sorted(content[f"f{i}"])
        content[f"part{i}"] = set(source[: len(source) * rng.randint(5, 10) // 10 + 1]) | {f"new {i} {k}" for k in range(rng.randint(0, 12))}
        content[f"same{i % 3}-{i}"] = content[f"f{i % 3}"]
    expected = sorted((a, b, len(x), len(x & y)) for a, x in content.items() for b, y in content.items() if a != b and len(x & y) >= 0.8 * len(x))
    rows = [(f, line) for f, lines in content.items() for line in lines] + [("f1", sorted(content["f1"])[0]), ("f1", None)]
    table = spark.createDataFrame(rows, "file string, line string").repartition(4)
    assert sorted(tuple(r) for r in copied_files(table).collect()) == expected
    assert len(expected) > 60
    assert copied_files(table.where("false")).count() == 0


def test_lines_of_one_file_are_not_kept_for_the_comparison(spark, monkeypatch):
    common = [f"common {i}" for i in range(8)]
    content = {"a": common, "b": [*common, *(f"b {i}" for i in range(50))], "c": [*common, "c 0", "c 1", "c 2"], "d": ["d 0", common[0]], "copy of b": []}
    content["copy of b"] = content["b"]
    rows = [(f, line) for f, lines in content.items() for line in lines] + [(None, line) for line in common] + [("a", None), ("a", common[0]), ("e", None)]
    kept = defaultdict(list)

    def keep(table, name):
        kept[name].append(materialize(table, name))
        return kept[name][-1]

    monkeypatch.setattr(copies, "materialize", keep)
    found = copied_files(spark.createDataFrame(rows, "file string, line string").repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", "b", 8, 8), ("a", "c", 8, 8), ("a", "copy of b", 8, 8), ("b", "copy of b", 58, 58), ("copy of b", "b", 58, 58)
    ]
    assert {name: [t.count() for t in tables] for name, tables in kept.items() if "lines" in name} == {"file-lines": [8 + 58 + 11 + 2 + 58 + 8], "held-lines": [8 + 8 + 8 + 1]}


def test_the_timeline_is_written_in_order(spark, small_dir, scratch):
    lines, log_files = jobs.unlisted_lines_of(spark, small_dir).values()
    merged = merged_timeline(lines, log_files, f"{scratch}/merged").orderBy("position").collect()
    assert [r.position for r in merged] == list(range(1, len(merged) + 1))
    written = b"".join(open(f"{scratch}/merged/{name}", "rb").read() for name in sorted(os.listdir(f"{scratch}/merged")) if name.startswith("part-"))
    assert written.decode() == "".join(r.line + "\n" for r in merged)


def test_the_stored_timeline_is_sorted_once(spark, scratch, monkeypatch):
    rows = [(f, i, f"{9 + i % 3:02}:00:0{f} [t] INFO app.X - {i}" if i % 7 == f else f"\tat {i}") for f in (1, 2) for i in range(2000)]
    rows += [*rows[:50], (1, None, "no place"), (1, 2500, None), (3, 0, "not listed")]
    log_files = spark.createDataFrame([(f, f"{f}.log", "h", dt.datetime(2026, 3, f)) for f in (1, 2)], "file_id long, path string, host string, modified_at timestamp")
    lines = spark.createDataFrame(rows, "file_id long, byte_offset long, line string")
    ranged = []
    by_range = type(lines).repartitionByRange
    monkeypatch.setattr(type(lines), "repartitionByRange", lambda self, *by: ranged.append(by) or by_range(self, *by))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "20000"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        merged = merged_timeline(lines, log_files, f"{scratch}/merged").orderBy("position").collect()
        assert merged_timeline(lines.where("false"), log_files, f"{scratch}/none").count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert ranged == [("file_id", "byte_offset"), ("placed_at", "file_id", "byte_offset")] * 2
    placed, time, last_file = [], None, None
    for f, i, line in sorted({r for r in rows if r[0] < 3}, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        time = None if f != last_file else time
        time = dt.datetime(2026, 3, f, int(line[:2]), 0, f) if line and "[t]" in line else time
        placed.append((time or dt.datetime.min, f, -1 if i is None else i, line))
        last_file = f
    assert [(r.placed_at or dt.datetime.min, r.file_id, -1 if r.byte_offset is None else r.byte_offset, r.line) for r in merged] == sorted(placed, key=lambda r: r[:3])
    assert [r.position for r in merged] == list(range(1, len(placed) + 1))
    names = sorted(name for name in os.listdir(f"{scratch}/merged") if name.startswith("part-"))
    assert len(names) > 3
    assert "".join(open(f"{scratch}/merged/{name}").read() for name in names) == "".join((r.line or "") + "\n" for r in merged)


def test_times_are_carried_across_tasks_without_a_shuffle_of_text(spark, scratch):
    clocks = {0: "09:00:00", 1500: "10:00:00", 1501: "11:00:00"}
    text = lambda f, i: f"{clocks[i]} [t] INFO app.X - m" if f != 2 and i in clocks and (f, i) != (3, 0) else f"\tat line {i}"
    spark.createDataFrame([(f, i, text(f, i)) for f in (1, 2, 3) for i in range(3000)], "file_id long, byte_offset long, line string").write.parquet(f"{scratch}/lines")
    log_files = spark.createDataFrame([(f, f"{f}.log", "h", dt.datetime(2026, 3, 1)) for f in (1, 2, 3)], "file_id long, path string, host string, modified_at timestamp")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        placed = placed_lines(spark.read.parquet(f"{scratch}/lines"), log_files)
        plan = placed._jdf.queryExecution().executedPlan().toString().split("\n")
        found = sorted((r.file_id, r.byte_offset, r.placed_at and r.placed_at.hour) for r in placed.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    hour = lambda f, i: None if f == 2 or (f == 3 and i < 1500) else 9 if i < 1500 else 10 if i == 1500 else 11
    assert found == [(f, i, hour(f, i)) for f in (1, 2, 3) for i in range(3000)]
    depth = [len(node) - len(node.lstrip(" :+-")) for node in plan]
    at = next(i for i, node in enumerate(plan) if "FileScan" in node and "line#" in node)
    above = [plan[i] for i in range(at) if depth[i] < min(depth[i + 1 : at + 1])]
    assert above and not any("Exchange" in node and "Broadcast" not in node for node in above)


def test_positions_need_no_shuffle_of_text(spark, scratch):
    with open(f"{scratch}/a.log", "w") as f:
        f.write("one\ntwo\n")
    plan = read_positioned_text(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_a_file_that_is_split_anew_stops_the_job(spark, scratch):
    with open(f"{scratch}/a.log", "w") as f:
        f.write("a line\n" * 2000)
    rows = read_positioned_text(spark, scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        with pytest.raises(Exception, match="split anew"):
            rows.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows.count() == 2000
