"""Moments at which a host's share of errors changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import micros, moment

_HOUR = 3_600_000_000
_EQUAL = 1e-6


def cut_into_periods(n: np.ndarray, errors: np.ndarray, penalty: float = 12.0) -> list[int]:
    """Starts of the periods of steady error rate in a series of counts, the first one 0.

    The sum of all periods' costs is the least possible: twice the negative
    log-likelihood of one rate for the whole period, plus ``penalty``. Of equal
    sums, fewer periods win, then the earlier second start, and so on.

    Solved from the end. An end of the first period that costs more than the
    best one by more than a cut could save is never looked at again.
    """
    size = len(n)
    all_n, all_errors = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (n, errors))
    best, periods, onward = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    ends = np.array([size])
    for start in range(size - 1, -1, -1):
        total, bad = all_n[ends] - all_n[start], all_errors[ends] - all_errors[start]
        good = total - bad
        fit = bad * np.log(np.where(bad > 0, bad / total, 1)) + good * np.log(np.where(good > 0, good / total, 1))
        rest = best[ends] - 2 * fit
        close = np.flatnonzero(rest <= rest.min() + _EQUAL)
        chosen = close[np.lexsort((ends[close], periods[ends[close]]))[0]]
        best[start], onward[start] = rest[chosen] + penalty, ends[chosen]
        periods[start] = periods[ends[chosen]] + 1
        ends = np.append(ends[rest <= best[start] + _EQUAL], start)
    starts = [0]
    while onward[starts[-1]] < size:
        starts.append(int(onward[starts[-1]]))
    return starts


def error_rate_shifts(events: DataFrame, penalty: float = 12.0) -> DataFrame:
    """``host, started_at, last_hour, n, errors``: periods of steady error rate in ``events (host, logged_at, level)``.

    Events are counted by host and calendar hour first. A host's history is
    then cut in one task, which sees at most 8,784 rows a year whatever the
    volume. Hours without events are passed over; events without a host or a
    time are left out.
    """
    hour = F.floor(micros(F.col("logged_at")) / _HOUR).alias("hour")
    hours = events.where("host is not null and logged_at is not null").groupBy("host", hour)
    counts = hours.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "ERROR").alias("errors"))

    def cut(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("hour", ignore_index=True)
        starts = cut_into_periods(history["n"].to_numpy(), history["errors"].to_numpy(), penalty)
        period = np.searchsorted(starts, np.arange(len(history)), side="right")
        return history.groupby(period).agg(host=("host", "first"), first=("hour", "min"), last=("hour", "max"), n=("n", "sum"), errors=("errors", "sum"))

    periods = counts.groupBy("host").applyInPandas(cut, "host string, first long, last long, n long, errors long")
    return periods.select(
        "host", moment(F.col("first") * _HOUR).alias("started_at"), moment(F.col("last") * _HOUR).alias("last_hour"), "n", "errors"
    )
