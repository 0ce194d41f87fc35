"""Sessions, active users, precursors, silences and error rates on made-up events, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from loglens.operators.error_rates import cut_into_periods, error_rate_shifts
from loglens.operators.precursors import warnings_before_errors
from loglens.operators.silences import missed_heartbeats
from loglens.operators.users import active_users, activity_sessions, first_user, named_users
from loglens.plans import jobs

START = dt.datetime(2026, 3, 1, 23, 0)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_users_are_named_by_letters_and_digits(spark):
    cases = {"user= user=-x user=a1b-2 user=c": ("a1b", ["a1b", "c"]), "superuser=é user": (None, []), "user=007,user=7": ("007", ["007", "7"])}
    rows = spark.createDataFrame([(m,) for m in cases], "message string")
    found = rows.select("message", first_user(F.col("message")).alias("one"), named_users(F.col("message")).alias("every")).collect()
    assert {r.message: (r.one, r.every) for r in found} == cases


def test_sessions_match_a_plain_walk(spark):
    rng = random.Random(4)
    rows = [(f"u{rng.randint(0, 5)}", at(rng.choice([0, 1800, 3600, 5400]) + rng.randint(0, 40_000) * rng.randint(0, 1)), rng.randint(1, 3)) for _ in range(400)]
    rows += [("edge", at(0), 1), ("edge", at(1800), 2), ("edge", at(3600.000001), 1), ("edge", at(3600.000001), 1)]
    by_user = defaultdict(list)
    for user, time, file in rows:
        by_user[user].append((time, file))
    expected = []
    for user, events in by_user.items():
        session = []
        for time, file in [*sorted(events), (dt.datetime.max, 0)]:
            if session and time - session[-1][0] > dt.timedelta(minutes=30):
                expected.append((user, session[0][0], session[-1][0], len(session), len({f for _, f in session})))
                session = []
            session.append((time, file))
    table = spark.createDataFrame([*rows, (None, at(1), 1), ("gone", None, 1)], "user_name string, logged_at timestamp_ntz, file_id long")
    assert sorted(tuple(r) for r in activity_sessions(table.repartition(3)).collect()) == sorted(expected)
    assert activity_sessions(table.where("false")).count() == 0


def test_active_users_are_within_five_percent(spark, small_dir):
    found = {r.log_date: r[1:] for r in jobs.active_users(spark, small_dir).collect()}
    records = jobs.records_by_day(spark, small_dir).select("log_date", F.explode(named_users(F.col("message"))).alias("name"))
    named = defaultdict(set)
    for r in records.distinct().collect():
        named[r.log_date].add(r.name)
    assert found.keys() == named.keys()
    for day, estimates in found.items():
        for days, estimate in zip((1, 7, 30), estimates):
            exact = len(set().union(*(users for d, users in named.items() if 0 <= (day - d).days < days)))
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_users_of_many_days_are_estimated_from_sketches(spark):
    rows = spark.range(60_000).select(F.expr("date'2026-01-01' + cast(id % 40 as int)").alias("log_date"), F.expr("string(id div 2)").alias("name"))
    sketches = rows.where("log_date <> date'2026-01-20'").groupBy("log_date").agg(F.hll_sketch_agg("name", 14).alias("users"))
    found = {r.log_date.day + 31 * (r.log_date.month - 1): r[1:] for r in active_users(sketches).collect()}
    assert len(found) == 39 and 20 not in found
    assert all(abs(n - 1500) <= 75 for n, _, _ in found.values())
    assert abs(found[40][2] - 22_500) <= 1125


def test_precursors_match_all_pairs(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), at(rng.choice([rng.randint(0, 900), 60 * rng.randint(0, 15)])), rng.choice(["WARN", "ERROR", "INFO"]), rng.choice("xyz")) for _ in range(300)]
    rows += [("c", at(0), "WARN", "x"), ("c", at(60), "ERROR", "x"), ("c", at(60.000001), "ERROR", "y"), ("c", at(0), "ERROR", "z")]
    warned, failed = defaultdict(set), defaultdict(set)
    for (i, w), (j, e) in itertools.permutations(enumerate(rows), 2):
        if w[0] == e[0] and (w[2], e[2]) == ("WARN", "ERROR") and 0 < (e[1] - w[1]).total_seconds() <= 60:
            warned[w[3], e[3]].add(i)
            failed[w[3], e[3]].add(j)
    count = lambda level, kind: sum(r[2] == level and r[3] == kind for r in rows)
    expected = [(*k, len(warned[k]), len(failed[k]), count("WARN", k[0]), count("ERROR", k[1])) for k in warned]
    table = spark.createDataFrame([*rows, (None, at(0), "WARN", "q"), (None, at(1), "ERROR", "q")], "host string, logged_at timestamp_ntz, level string, kind string")
    assert sorted(tuple(r) for r in warnings_before_errors(table).collect()) == sorted(expected)
    assert warnings_before_errors(table.where("false")).count() == 0


def test_silences_are_measured_by_the_median_gap(spark):
    beats = {"a": [0, 60, 120, 120, 300, 360, 451, 541], "b": [0, 10, 110], "c": [5], "d": [0, 2, 5]}
    rows = [(h, at(s)) for h, times in beats.items() for s in times] + [(None, at(0)), ("a", None)]
    table = spark.createDataFrame(rows, "host string, beat timestamp_ntz").repartition(5)
    found = sorted(tuple(r) for r in missed_heartbeats(table).collect())
    # the gaps of a are 60, 60, 180, 60, 91, 90; those of b are 10, 100
    assert found == [("a", at(120), at(300), 2), ("a", at(360), at(451), 1), ("b", at(10), at(110), 9)]
    assert missed_heartbeats(table.where("false")).count() == 0


def plain_periods(n, errors, penalty):
    """The best of all ways to cut a short series."""
    def cost(low, high):
        total, bad = sum(n[low:high]), sum(errors[low:high])
        return penalty - 2 * sum(x * math.log(x / total) for x in (bad, total - bad) if x)

    best = None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(n)), k) for k in range(len(n))):
        starts = [0, *cuts]
        total = sum(cost(low, high) for low, high in zip(starts, [*cuts, len(n)]))
        if best is None or total < best[0] - 1e-6:
            best = total, starts
    return best[1]


def test_periods_match_all_ways_to_cut():
    rng, several = random.Random(8), 0
    for _ in range(60):
        rates = rng.choices([0.01, 0.3, 0.9], k=3)
        n = [rng.randint(1, 60) for _ in range(rng.randint(1, 10))]
        errors = [sum(rng.random() < rates[3 * i // len(n)] for _ in range(x)) for i, x in enumerate(n)]
        found = cut_into_periods(np.array(n), np.array(errors), 6)
        assert found == plain_periods(n, errors, 6)
        several += len(found) > 1
    assert several > 20
    # two equal cuts: the earlier one wins
    assert cut_into_periods(np.array([50, 1, 50]), np.array([50, 0, 0]), 12) == [0, 1]


def test_error_rates_of_hosts(spark):
    rows = [("a", at(3600 * h + i), "ERROR" if i < 40 * (h > 30) else "INFO") for h in range(60) if h != 20 for i in range(50)]
    rows += [("b", at(1), "WARN"), (None, at(1), "ERROR"), ("a", None, "ERROR")]
    table = spark.createDataFrame(rows, "host string, logged_at timestamp_ntz, level string")
    assert sorted(tuple(r) for r in error_rate_shifts(table).collect()) == [
        ("a", at(0), at(3600 * 30), 1500, 0), ("a", at(3600 * 31), at(3600 * 59), 1450, 1160), ("b", at(0), at(0), 1, 0)
    ]
    assert error_rate_shifts(table.where("false")).count() == 0
