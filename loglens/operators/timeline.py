"""The logs of all files and hosts as one log in time order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.calendar import file_dates, logged_at
from loglens.operators.records import record_time
from loglens.plans.workspace import materialize

ORDER = ("placed_at", "file_id", "byte_offset")
BROADCAST_FILES = 5_000_000


def _carry_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives ``placed_at, file_id, ..., part`` rows without a time the last time before them in their file.

    Adds ``ends``, which is ``part`` in the last row of all and null elsewhere.
    """
    last_file, last, waiting = None, None, None
    for batch in batches:
        if not len(batch):
            continue
        own, files, row = batch.column(0), batch.column(1).to_numpy(), np.arange(len(batch))
        timed = np.maximum.accumulate(np.where(own.is_valid().to_numpy(zero_copy_only=False), row, -1))
        first = np.maximum.accumulate(np.where(np.append(True, files[1:] != files[:-1]), row, 0))
        untimed = timed < first
        placed = own.take(pa.array(timed, mask=untimed))
        if files[0] == last_file:
            placed = pc.if_else(pa.array(untimed & (first == 0)), last, placed)
        last_file, last = files[-1], placed[-1]
        if waiting:
            yield waiting
        waiting = pa.RecordBatch.from_arrays([placed, *batch.columns[1:], pa.nulls(len(batch), pa.int32())], names=[*batch.schema.names, "ends"])
    if waiting:
        is_last = pa.array(np.arange(len(waiting)) == len(waiting) - 1)
        yield waiting.set_column(waiting.num_columns - 1, "ends", pc.if_else(is_last, waiting.column("part"), None))


def placed_lines(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """``placed_at, file_id, byte_offset, line``: every position of the files that the reader accepts, with its place in time.

    A record with a readable clock stands at its full time, and any other line
    at that of the line before it in its file, or at null if there is none.
    Lines are range-partitioned by position, so a busy file is spread over many
    tasks; its first lines in a task take the last time of the tasks before it.

    The text is shuffled once. Range partitioning reads its input twice, so
    lines are parsed after it, and up to ``BROADCAST_FILES`` dates of log files
    go to every task.
    """
    dates = file_dates(log_files).select("file_id", "log_date")
    if dates.count() <= BROADCAST_FILES:
        dates = F.broadcast(dates)
    position = ["file_id", "byte_offset"]
    spread = lines.join(dates, "file_id").repartitionByRange(*position).dropDuplicates(position).sortWithinPartitions(*position)
    timed = spread.withColumn("time_text", record_time(F.col("line")))
    timed = timed.select(logged_at(F.col("log_date"), F.col("time_text")).alias("placed_at"), *position, "line", F.spark_partition_id().alias("part"))
    schema = "placed_at timestamp_ntz, file_id long, byte_offset long, line string, part int, ends int"
    placed = materialize(timed.mapInArrow(_carry_times, schema), "positions")

    # only the last file of a task can go on in the next one, so there is one row for each task
    in_order = Window.orderBy("part")
    known = F.when(F.col("placed_at").isNotNull(), F.struct("file_id", "placed_at"))
    ends = placed.where("ends is not null").select(
        "file_id", F.lead("part").over(in_order).alias("part"), F.last(known, ignorenulls=True).over(in_order).alias("latest")
    )
    carried = F.broadcast(ends.where("file_id = latest.file_id").select("file_id", "part", F.col("latest.placed_at").alias("carried")))
    placed = placed.join(carried, ["file_id", "part"], "left")
    return placed.select(F.coalesce("placed_at", "carried").alias("placed_at"), *position, "line")


def merged_timeline(lines: DataFrame, log_files: DataFrame, text_folder: str | None = None) -> DataFrame:
    """``position, placed_at, file_id, byte_offset, line`` of all lines by time, file and place, from position 1.

    With ``text_folder``, which must not exist yet, the lines are also written
    as text files that give the merged log when read by name.

    Sorted ranges are numbered by their tasks; the rows in the ranges before
    each are added afterwards. The text files have the same ranges.
    """
    ordered = placed_lines(lines, log_files).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    numbered = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("seq"))
    numbered = materialize(numbered, "timeline")
    parts = numbered.groupBy("part").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = materialize(parts.select("part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift")), "timeline-parts")
    merged = numbered.join(F.broadcast(parts), "part").select((F.col("seq") + F.col("shift")).alias("position"), *ORDER, "line")
    if text_folder:
        ranges = parts.agg(F.coalesce(F.max("part"), F.lit(0)) + 1).first()[0]
        numbered.repartitionById(ranges, "part").sortWithinPartitions("seq").select("line").write.text(text_folder)
    return merged
