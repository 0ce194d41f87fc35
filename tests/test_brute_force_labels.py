"""Interval labels and the sketch top list against plain Python computations."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from loglens.operators import aggregates as A
from loglens.operators import records as R


def _label(time_text: str, width: int, offset: str) -> str:
    start = (int(time_text[:2]) * 60 + int(time_text[3:5]) + int(offset[:2]) * 60 + int(offset[3:5])) % 1440
    end = (start + width) % 1440
    return f"{start // 60:02d}:{start % 60:02d}:00-{end // 60:02d}:{end % 60:02d}:00"


def test_interval_labels_match_clock_arithmetic(spark):
    rng = random.Random(5)
    cases = []
    for _ in range(400):
        h, m, s = rng.randrange(24), rng.randrange(60), rng.randrange(60)
        form = rng.choice([f"{h:02d}:{m:02d}", f"{h:02d}:{m:02d}:{s:02d}", f"{h:02d}:{m:02d}:{s:02d}.{rng.randrange(10**6):06d}"])
        cases.append((form, rng.choice([1, 5, 15, 60, 0, -1, -30, 1439, 2000]), f"{rng.randrange(24):02d}:{rng.randrange(60):02d}"))
    for width, offset in {(w, o) for _, w, o in cases[:40]}:
        subset = [t for t, w, o in cases if (w, o) == (width, offset)] or [cases[0][0]]
        df = spark.createDataFrame([(t,) for t in subset], "time_text string")
        got = [r.interval_label for r in R.with_interval(df, width, offset).collect()]
        assert got == [_label(t, width, offset) for t in subset]


def test_sketch_keeps_its_bound_when_it_must_evict(spark):
    rng = random.Random(9)
    # made-up labels: a few hot ones and a long tail of 20,000 rare ones
    labels = [f"hot-{rng.randrange(5)}" for _ in range(30000)] + [f"tail-{i}" for i in range(20000)]
    labels += [f"warm-{rng.randrange(50)}" for _ in range(10000)]
    df = spark.createDataFrame([(x,) for x in labels], "interval_label string").repartition(8)
    exact = Counter(labels)
    total = len(labels)
    tracked = 1000
    top = A.approx_top_intervals(df, k=10, max_items_tracked=tracked).collect()
    assert len(top) == 10
    bound = 3.5 / tracked * total
    for r in top:
        assert abs(r.n - exact[r.interval_label]) <= bound
    kth = sorted(exact.values(), reverse=True)[9]
    must = {k for k, v in exact.items() if v > kth + 2 * bound}
    assert must <= {r.interval_label for r in top}
    assert df.where(F.col("interval_label").startswith("hot")).count() == 30000
