"""Stack traces and other continuation lines, joined to the record they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.records import is_well_formed, parse_logs
from loglens.plans.workspace import materialize
from loglens.sources.listing import readable_files

_BLANK = r"\A[ \t]*\z"
_DATED = r"\A(?:[0-9]{1,2}:[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})"
_CAUSE = "Caused by: "
_NO_RECORD = -1


def records_with_stack_traces(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """``file_id, byte_offset, level, logger, message, trace, cause`` of every record with continuation lines.

    A continuation line is no record and begins with neither a time nor a
    date; blank lines are passed over. It belongs to the last other line
    before it in its file, if that is a record. Repeated rows count once.

    Positions are range-partitioned, with the text of continuation lines only,
    so a file with a large share of the lines is spread over many tasks. Each
    task looks for the record within its own lines, and the first lines of a
    file in a task take the last one of the tasks before it.
    """
    line = F.col("line")
    is_record = F.coalesce(is_well_formed(line), F.lit(False))
    kinds = lines.where(~line.rlike(_BLANK)).select("file_id", "byte_offset", "line", is_record.alias("is_record"))
    continued = ~F.col("is_record") & ~line.rlike(_DATED)
    head = F.when(F.col("is_record"), F.col("byte_offset")).when(~continued, F.lit(_NO_RECORD))
    places = kinds.select("file_id", "byte_offset", head.alias("head"), F.when(continued, line).alias("line"))
    spread = places.repartitionByRange("file_id", "byte_offset").dropDuplicates(["file_id", "byte_offset"])
    places = materialize(spread.withColumn("part", F.spark_partition_id()), "line-places")

    in_task = Window.partitionBy("file_id", "part").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, 0)
    tasks_before = Window.partitionBy("file_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last_heads = places.groupBy("file_id", "part").agg(F.max_by("head", F.when(F.col("head").isNotNull(), F.col("byte_offset"))).alias("last"))
    carried = last_heads.select("file_id", "part", F.last("last", ignorenulls=True).over(tasks_before).alias("carried"))
    followed = places.withColumn("head", F.last("head", ignorenulls=True).over(in_task)).where(line.isNotNull())
    followed = followed.join(carried, ["file_id", "part"]).withColumn("head", F.coalesce("head", "carried"))
    traces = (
        followed.where(F.col("head") != _NO_RECORD)
        .join(readable_files(log_files).select("file_id"), "file_id", "left_semi")
        .groupBy("file_id", F.col("head").alias("byte_offset"))
        .agg(F.array_sort(F.collect_list(F.struct("byte_offset", "line"))).alias("found"))
        .select("file_id", "byte_offset", F.col("found.line").alias("trace"))
    )
    causes = F.filter("trace", lambda t: t.startswith(_CAUSE))
    cause = F.substring(F.try_element_at(causes, F.lit(-1)), len(_CAUSE) + 1, 2**31 - 1)
    records = parse_logs(lines.join(materialize(traces, "traces"), ["file_id", "byte_offset"]))
    return records.dropDuplicates(["file_id", "byte_offset"]).select(
        "file_id", "byte_offset", "level", "logger", "message", "trace", cause.alias("cause")
    )
