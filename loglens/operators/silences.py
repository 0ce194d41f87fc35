"""Gaps in messages that normally come at a steady pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import micros, moment
from loglens.plans.workspace import materialize


def missed_heartbeats(beats: DataFrame, factor: float = 1.5) -> DataFrame:
    """``host, last_beat, next_beat, missed``: gaps of more than ``factor`` times the host's pace in ``beats (host, beat)``.

    The pace is the median gap between a host's beats, the lower one of two
    middle values, and ``missed`` how many beats would have fit into the gap.
    Equal beats count once; beats without a host or a time are left out.

    Beats are range-partitioned, so a busy host is spread over many tasks. Each
    task looks back within its own beats, and a host's first beat in a task
    takes the last one of the tasks before it. The median comes from counts of
    equal gaps.
    """
    times = beats.select("host", micros(F.col("beat")).alias("at")).where("host is not null and at is not null")
    spread = times.distinct().repartitionByRange("host", "at").withColumn("part", F.spark_partition_id())
    spread = materialize(spread, "beats")
    tasks_before = Window.partitionBy("host").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = spread.groupBy("host", "part").agg(F.max("at").alias("last")).withColumn("carried", F.max("last").over(tasks_before))
    before = F.lag("at").over(Window.partitionBy("host", "part").orderBy("at"))
    gaps = spread.withColumn("before", before).join(ends.drop("last"), ["host", "part"])
    gaps = gaps.select("host", F.coalesce("before", "carried").alias("last"), "at").where("last is not null").withColumn("gap", F.expr("at - last"))
    gaps = materialize(gaps, "gaps")

    counts = gaps.groupBy("host", "gap").agg(F.count(F.lit(1)).alias("n"))
    of_host = Window.partitionBy("host")
    until = F.sum("n").over(of_host.orderBy("gap").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("host", "gap", until.alias("until"), F.sum("n").over(of_host).alias("total"))
    paces = ranked.where("2 * until >= total").groupBy("host").agg(F.min("gap").alias("pace"))
    missed = F.expr("(2 * gap + pace) div (2 * pace) - 1")
    silent = gaps.join(paces, "host").where(F.col("gap") > factor * F.col("pace"))
    return silent.select("host", moment(F.col("last")).alias("last_beat"), moment(F.col("at")).alias("next_beat"), missed.alias("missed"))
