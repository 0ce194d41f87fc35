"""What log messages say about users: their sessions, and how many were active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import micros, moment
from loglens.operators.calendar import file_dates
from loglens.plans.workspace import materialize

_USER = r"user=([A-Za-z0-9]++)"
# Registers of a user sketch, as a power of two: estimates err by 0.8% (one standard deviation).
_SKETCH_BITS = 14


def first_user(message: Column) -> Column:
    """The letters and digits after the first ``user=`` that has some; null without one."""
    return F.nullif(F.regexp_extract(message, _USER, 1), F.lit(""))


def named_users(message: Column) -> Column:
    """All users that a message names."""
    return F.regexp_extract_all(message, F.lit(_USER), F.lit(1))


def activity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_name, started_at, ended_at, n, files`` for ``events (user_name, logged_at, file_id)``.

    A session ends where a user's next event comes more than ``gap_minutes``
    later. Events are first folded into slots as long as the gap: two events
    in one slot always belong together. What is then put in order holds one row
    for each slot in which a user was active, however busy the user is.
    Events without a user or a time are left out.
    """
    gap = gap_minutes * 60_000_000
    timed = events.where("user_name is not null and logged_at is not null").select("user_name", "file_id", micros(F.col("logged_at")).alias("at"))
    per_file = timed.groupBy("user_name", F.floor(F.col("at") / gap).alias("slot"), "file_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    per_file = materialize(per_file, "active-slots")
    slots = per_file.groupBy("user_name", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_name").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return (
        per_file.join(numbered.select("user_name", "slot", "session"), ["user_name", "slot"])
        .groupBy("user_name", "session")
        .agg(
            moment(F.min("first")).alias("started_at"),
            moment(F.max("last")).alias("ended_at"),
            F.sum("n").alias("n"),
            F.count_distinct("file_id").alias("files"),
        )
        .drop("session")
    )


def daily_user_sketches(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """``log_date, users``: one mergeable sketch of the users named on each day.

    Tasks fold their records into a sketch for each file, so only sketches are
    shuffled. A repeated name changes nothing, wherever it is repeated.
    """
    named = records.select("file_id", F.explode(named_users(F.col("message"))).alias("name"))
    per_file = named.groupBy("file_id").agg(F.hll_sketch_agg("name", _SKETCH_BITS).alias("users"))
    return per_file.join(file_dates(log_files), "file_id").groupBy("log_date").agg(F.hll_union_agg("users").alias("users"))


def active_users(sketches: DataFrame, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``log_date`` and ``users_<n>d`` for each of ``days``: users named in the ``n`` days that end with ``log_date``.

    Only ``sketches (log_date, users)``, one row a day, are read. Days that
    they lack have no row and add nothing to the others.
    """
    later = sketches.select(F.col("users"), F.posexplode(F.sequence("log_date", F.date_add("log_date", max(days) - 1))).alias("age", "log_date"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"users_{n}d") for n in days
    ]
    return later.join(sketches.select("log_date"), "log_date", "left_semi").groupBy("log_date").agg(*estimates)
