"""Aggregations and orderings over log records.

All aggregates are declared with ``groupBy().agg()`` on built-in
functions, so Spark plans a map-side partial aggregate before the
shuffle: with four levels or at most 1,440 minute labels, each task sends
a handful of rows no matter how many records it read, and a hot key
(a level or minute holding a third of all rows) is folded inside the
tasks that read it instead of landing on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import clock_nanos
from loglens.operators.records import rejection_reason
from loglens.plans.workspace import materialize
from loglens.sources.listing import readable_files

# Packing (message_len, line_len) into one bigint keeps the arg-max on the
# hash-aggregate path; a struct key would force a sort-based aggregate.
_LOW_BITS = 32
_LOW_MASK = (1 << _LOW_BITS) - 1


def fold(
    rows: DataFrame,
    keys: list[str],
    counts: dict[str, Column],
    peaks: dict[str, Column] | None = None,
    log_files: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``rows`` by ``keys``: ``counts`` add up over the rows, ``peaks`` are maxima.

    With ``log_files``, only rows of files that the reader accepts count. The
    rows are then folded per file first, and the listing is joined with those
    few partial results, so no log text crosses a shuffle however long the
    listing is.
    """
    peaks = peaks or {}
    partial = [c.alias(name) for name, c in {**counts, **peaks}.items()]
    if log_files is None:
        return rows.groupBy(*keys).agg(*partial)
    per_file = rows.groupBy("file_id", *keys).agg(*partial)
    read = per_file.join(readable_files(log_files).select("file_id"), "file_id", "left_semi")
    return read.groupBy(*keys).agg(
        *[F.sum(name).cast("bigint").alias(name) for name in counts], *[F.max(name).alias(name) for name in peaks]
    )


def count_by_level(records: DataFrame, log_files: DataFrame | None = None) -> DataFrame:
    """``level, n``: records per level. A level without records is absent, not zero."""
    return fold(records, ["level"], {"n": F.count(F.lit(1))}, log_files=log_files)


def count_by_interval(labelled: DataFrame, log_files: DataFrame | None = None) -> DataFrame:
    """``interval_label, n``: records per interval label. Empty minutes are absent."""
    return fold(labelled, ["interval_label"], {"n": F.count(F.lit(1))}, log_files=log_files)


def pack_lengths(message_len: Column, line_len: Column) -> Column:
    """One bigint ordered by message length first, then line length."""
    return F.shiftleft(message_len.cast("bigint"), _LOW_BITS) + line_len.cast("bigint")


def unpack_line_len(packed: Column) -> Column:
    """The line length stored in the low bits of :func:`pack_lengths`."""
    return packed.bitwiseAND(F.lit(_LOW_MASK))


def longest_message_by_level(measured: DataFrame, log_files: DataFrame | None = None) -> DataFrame:
    """``level, line_len``: line length of each level's longest-message record.

    This is an arg-max, not ``max(line_len)``: the record with the longest
    message wins, ties go to the longer line, and that record's line length
    is reported. Input needs ``level``, ``message_len`` and ``line_len``.
    """
    best = F.max(pack_lengths(F.col("message_len"), F.col("line_len")))
    return fold(measured, ["level"], {}, {"_best": best}, log_files).select(
        "level", unpack_line_len(F.col("_best")).alias("line_len")
    )


def sort_small(report: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort a result whose size is bounded by its key domain, in one task.

    Per-level reports hold at most one row per level and interval reports
    at most one row per minute label, whatever the input size. The final
    aggregate still runs in parallel; only its few output rows are moved
    to one partition and sorted there, which avoids the sampling job of a
    range-partitioned sort. (``coalesce(1)`` would instead pull the whole
    final aggregate, with every task's partial rows, into a single task.)
    """
    return report.repartition(1).sortWithinPartitions(*cols)


def order_by_level(report: DataFrame, label: str = "level") -> DataFrame:
    """Order a per-level report alphabetically: DEBUG, ERROR, INFO, WARN."""
    return sort_small(report, F.col(label).asc())


def rank_order(n: str = "n", label: str = "interval_label") -> list[Column]:
    """Busiest first: count descending, then label descending as text."""
    return [F.col(n).desc(), F.col(label).desc()]


def rank_intervals(counts: DataFrame) -> DataFrame:
    """Collapse identical ``(interval_label, n)`` rows and rank them busiest first.

    Rows with one label but different counts both stay; they are not summed.
    Adds ``position`` from 1 and returns the rows in rank order. The rank is
    computed on the deduplicated counts, which hold at most one row per
    label and count, so the window runs on a small, bounded input.
    """
    distinct = counts.select("interval_label", "n").distinct()
    ranked = distinct.withColumn(
        "position", F.row_number().over(Window.orderBy(*rank_order())).cast("bigint")
    )
    return sort_small(ranked.select("position", "interval_label", "n"), "position")


def rank_within(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Rank ``(interval_label, n)`` rows busiest first separately within each key group.

    One window task per group: right when groups are bounded, as the
    minute labels of one level are. :func:`rank_within_spread` handles
    groups of any size.
    """
    window = Window.partitionBy(*keys).orderBy(*rank_order())
    return counts.withColumn("position", F.row_number().over(window).cast("bigint"))


def rank_within_spread(counts: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """:func:`rank_within` for groups of any size, a hot group included.

    Rows are range-partitioned on the group keys and the rank order, so a
    group that holds a large share of the rows is spread over many tasks.
    Each task numbers its rows in order; a small table of per-task counts
    per group (at most one row per task and group) gives every task's
    offset within its group, and the position is offset plus local number.
    The range-partitioned rows are written to the checkpoint folder once,
    so both uses see the same partitioning.
    """
    spark = counts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = rank_order()
    spread = counts.repartitionByRange(parts, *[F.col(k) for k in keys], *order).sortWithinPartitions(
        *keys, *order
    )
    tagged = materialize(
        spread.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq")),
        "rank-spread",
    )
    per_task = tagged.groupBy("_part", *keys).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    ranked = tagged.join(offsets.drop("_rows"), ["_part", *keys])
    position = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    return ranked.withColumn("position", position).drop("_part", "_seq", "_first", "_offset")


def level_counts_per_logger(records: DataFrame, log_files: DataFrame | None = None) -> DataFrame:
    """``logger, level, n``: records per logger and level, to find the components behind errors."""
    return fold(records, ["logger", "level"], {"n": F.count(F.lit(1))}, log_files=log_files)


def count_by_reason(rejected: DataFrame, log_files: DataFrame | None = None) -> DataFrame:
    """``reason, n``: rejected lines per rejection reason (see ``rejection_reason``)."""
    explained = rejected.withColumn("reason", rejection_reason(F.col("line")))
    return fold(explained, ["reason"], {"n": F.count(F.lit(1))}, log_files=log_files)


def late_line_counts(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """``file_id, path, timed_lines, late_lines`` of every read file with a timed line.

    A timed line is a record with a valid clock; it is late when its clock is
    earlier than that of the timed line before it in its file. Repeated rows
    count once. The positions are range-partitioned, so a file with a large
    share of the lines is spread over many tasks; each task compares its own
    lines, and the first line of a file in a task is compared with the last
    clock of the tasks before it.
    """
    timed = records.select("file_id", "byte_offset", clock_nanos(F.col("time_text")).alias("clock"))
    spread = timed.where(F.col("clock").isNotNull()).repartitionByRange("file_id", "byte_offset")
    tagged = materialize(
        spread.dropDuplicates(["file_id", "byte_offset"]).withColumn("_part", F.spark_partition_id()), "timed-lines"
    )
    in_task = Window.partitionBy("file_id", "_part").orderBy("byte_offset")
    late = F.col("clock") < F.lag("clock").over(in_task)
    per_task = (
        tagged.withColumn("_late", late)
        .groupBy("file_id", "_part")
        .agg(
            F.count(F.lit(1)).alias("timed"),
            F.count_if("_late").alias("late"),
            F.min_by("clock", "byte_offset").alias("first"),
            F.max_by("clock", "byte_offset").alias("last"),
        )
    )
    first_late = F.col("first") < F.lag("last").over(Window.partitionBy("file_id").orderBy("_part"))
    per_file = (
        per_task.withColumn("_late", F.coalesce(first_late.cast("int"), F.lit(0)))
        .groupBy("file_id")
        .agg(F.sum("timed").alias("timed_lines"), F.sum(F.col("late") + F.col("_late")).alias("late_lines"))
    )
    return per_file.join(readable_files(log_files).select("file_id", "path"), "file_id").select(
        "file_id", "path", "timed_lines", "late_lines"
    )


def level_counts_per_file(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """``file_id, path, level, n``: records per input file and level.

    Records are counted per ``(file_id, level)`` before the listing is
    joined, so the join sees one row per file and level, never per record.
    """
    counts = records.groupBy("file_id", "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(readable_files(log_files).select("file_id", "path"), "file_id", "inner").select(
        "file_id", "path", "level", "n"
    )


def level_counts_per_host(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """``host, level, n``: records per producing host and level (null host is one group).

    Counts are first folded per ``(file_id, level)``, then mapped to hosts
    through the listing and summed, so the record-level shuffle carries
    only partial counts.
    """
    per_file = records.groupBy("file_id", "level").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.join(readable_files(log_files).select("file_id", "host"), "file_id", "inner")
        .groupBy("host", "level")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def approx_top_intervals(labelled: DataFrame, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """Estimate the ``k`` busiest interval labels with a mergeable frequency sketch.

    Each task folds its labels into a frequent-items sketch (Spark's
    ``approx_top_k``, backed by Apache DataSketches); the sketches merge
    in a partial/final aggregate, so no exact per-label count is kept and
    memory stays bounded by ``max_items_tracked`` whatever the number of
    labels. The estimate of a label is within ``3.5 / max_items_tracked``
    of the record count, about 0.00035 of all records at the default.

    The sketch is asked for more than ``k`` candidates so that ties at the
    cut are settled by the documented order (estimate descending, label
    descending), not by the sketch's internal order.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    candidates = min(max(4 * k, k + 16), max_items_tracked)
    top = labelled.agg(
        F.call_function(
            "approx_top_k", F.col("interval_label"), F.lit(candidates), F.lit(max_items_tracked)
        ).alias("top")
    )
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("interval_label"), F.col("t.count").cast("bigint").alias("n")
    )
    ranked = items.withColumn(
        "position", F.row_number().over(Window.orderBy(*rank_order())).cast("bigint")
    )
    return sort_small(ranked.where(F.col("position") <= k).select("position", "interval_label", "n"), "position")
