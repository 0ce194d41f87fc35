"""Every job that has a reference query returns exactly the rows DuckDB computes."""

from __future__ import annotations

import duckdb
import pytest

from loglens.plans import jobs
from loglens.plans.sql import reference_names, reference_sql

TABLES = ("log_files", "log_lines", "saved_interval_reports", "report_requests")


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _compare(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    res = _duck(folder).execute(reference_sql(name))
    want = [tuple(r) for r in res.fetchall()]
    assert df.columns == [c[0] for c in res.description]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    return got, want


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_on_small_tables(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_on_odd_tables(spark, odd_dir, name):
    _compare(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name", ["busiest_intervals_skipping_bad_times", "level_counts", "write_level_report", "run_all_reports"]
)
def test_ordered_jobs_keep_reference_order(spark, small_dir, name):
    got, want = _compare(spark, small_dir, name)
    assert got == want
