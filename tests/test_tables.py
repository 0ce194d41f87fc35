"""The records table merge, the frequency-sketch top list, and plan shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from loglens.operators import aggregates as A
from loglens.operators import records as R
from loglens.sources.listing import read_log_lines
from loglens.sources.records_table import merge_records, read_records_table
from loglens.sources.tables import load_log_tables


@pytest.fixture(scope="module")
def records(spark, data_dir):
    log_files, log_lines = load_log_tables(spark, os.path.join(data_dir, "sf0.001"))
    return R.parse_logs(read_log_lines(log_files, log_lines)).cache()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_once_or_in_pieces_gives_one_row_per_position(spark, records, scratch):
    once, pieces = os.path.join(scratch, "once"), os.path.join(scratch, "pieces")
    merge_records(records, once)
    a, b, c = records.randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in (a, b, a.union(c), records):  # re-delivered and overlapping pieces
        merge_records(part, pieces)
    left, right = read_records_table(spark, once), read_records_table(spark, pieces)
    assert _same(left, right)
    assert left.count() == records.select("file_id", "byte_offset").distinct().count()
    assert left.groupBy("file_id", "byte_offset").count().where("count > 1").count() == 0


def test_rerun_changes_nothing_and_unfinished_merge_is_invisible(spark, records, scratch):
    table = os.path.join(scratch, "t")
    merge_records(records, table)
    before = read_records_table(spark, table)
    merge_records(records, table)
    assert _same(before, read_records_table(spark, table))
    # rows written for a merge that never committed stay invisible, and the
    # next merge writes under a name of its own
    records.limit(5).write.parquet(f"{table}/data/batch=unfinished")
    assert _same(before, read_records_table(spark, table))
    name = merge_records(records, table)
    assert name != "unfinished" and os.path.isdir(f"{table}/data/batch={name}")
    assert _same(before, read_records_table(spark, table))


def test_sketch_top_list_is_within_its_error_bound(spark, records):
    labelled = R.with_interval(R.filter_level(records, "ERROR"), on_bad_time="drop")
    exact = {r.interval_label: r.n for r in A.count_by_interval(labelled).collect()}
    total = sum(exact.values())
    approx = A.approx_top_intervals(labelled, k=10).collect()
    assert len(approx) == min(10, len(exact))
    for r in approx:
        assert abs(r.n - exact[r.interval_label]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    must = {k for k, v in exact.items() if v > kth + 0.002 * total}
    assert must <= {r.interval_label for r in approx}
    assert [r.position for r in approx] == list(range(1, len(approx) + 1))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_laws_on_small_tables(spark, records):
    level = {r.level: r.n for r in A.count_by_level(records).collect()}
    assert sum(level.values()) == records.count()
    ranged = {r.level: r.n for r in A.count_by_level(R.filter_time_range(records)).collect()}
    assert all(ranged[k] <= level[k] for k in ranged)
    errors = R.filter_level(records, "ERROR")
    valid = errors.where(F.col("time_text").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?\z"))
    by_width = {}
    for width in (1, 15, 0, -1):
        counts = A.count_by_interval(R.with_interval(errors, width, on_bad_time="drop"))
        assert counts.agg(F.sum("n")).first()[0] == valid.count()
        by_width[width] = sorted(r.n for r in counts.collect())
    assert len({tuple(v) for v in by_width.values()}) == 1


def test_spread_ranking_equals_window_ranking_with_a_hot_group(spark):
    import random

    rng = random.Random(1)
    # made-up saved-report rows; report 1 holds about 60% of them
    rows = [
        (1 if rng.random() < 0.6 else rng.randrange(2, 50), f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:00-x{i}", rng.randrange(100))
        for i in range(20000)
    ]
    df = spark.createDataFrame(rows, "report_id bigint, interval_label string, n bigint")
    cols = ("report_id", "interval_label", "n", "position")
    plain = A.rank_within(df, ["report_id"]).select(*cols)
    spread = A.rank_within_spread(df, ["report_id"]).select(*cols)
    assert _same(plain, spread)
    hot = spread.where("report_id = 1")
    assert hot.agg(F.max("position")).first()[0] == hot.count()
