"""Reading the input log folder.

Logs arrive in two forms:

* as tables: ``log_files`` (the folder listing: file_id, path, host, ...)
  and ``log_lines`` (file_id, byte_offset, line), one row per physical
  line of every file;
* as a folder of text files, read directly with Spark's text source.

Both follow the same reader rules: only files directly in the folder are
read (a subfolder is skipped, not an error), names starting with ``_``
(temporary files) or ``.`` (hidden, editor and checksum files) are
skipped, and compressed files are read like the rest. One leading byte
order mark (U+FEFF) at the very start of a file is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"


def _skip_reason(path: Column) -> Column:
    """Why the reader skips a listed file, or null when it reads it."""
    return (
        F.when(F.instr(path, "/") > 0, F.lit("subfolder"))
        .when(path.startswith("."), F.lit("hidden"))
        .when(path.startswith("_"), F.lit("underscore"))
    )


def readable_files(log_files: DataFrame) -> DataFrame:
    """Rows of the folder listing that the reader accepts."""
    return log_files.where(_skip_reason(F.col("path")).isNull())


def strip_bom(line: Column, byte_offset: Column) -> Column:
    """Drop one U+FEFF at the very start of a file (byte offset 0) only."""
    return F.when(
        (byte_offset == 0) & line.startswith(BOM), F.substr(line, F.lit(2))
    ).otherwise(line)


def clean_lines(log_lines: DataFrame) -> DataFrame:
    """``file_id, byte_offset, line`` of every row, without byte order marks.

    Rows of files the reader skips are still there: reports take the listing
    into account after they have folded the rows of each file.
    """
    return log_lines.select("file_id", "byte_offset", strip_bom(F.col("line"), F.col("byte_offset")).alias("line"))


def read_log_lines(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Every line of every readable listed file: ``file_id, byte_offset, line``.

    Lines of files missing from the listing are not read. Repeated rows
    stay, once per occurrence. The listing side of the semi join holds one
    bigint per file, so the planner broadcasts it when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise
    (with adaptive skew splitting for the busiest files).
    """
    files = readable_files(log_files).select("file_id")
    return clean_lines(log_lines.join(files, "file_id", "left_semi"))


def skipped_input_files(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Listed files the reader skips: ``file_id, path, reason, line_count``.

    ``line_count`` counts the file's rows in ``log_lines`` (0 when none), so
    silent skips become visible. Lines are counted per file before the
    listing is joined, so only one row per file and task crosses the shuffle.
    """
    skipped = log_files.select(
        "file_id", "path", _skip_reason(F.col("path")).alias("reason")
    ).where(F.col("reason").isNotNull())
    counts = log_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"))
    return skipped.join(counts, "file_id", "left").select(
        "file_id",
        "path",
        "reason",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def read_log_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a log file, folder or glob as text: ``file_path, line``.

    Spark's text source follows the reader rules above: it lists the
    folder without descending into plain subfolders, skips ``_*`` and
    ``.*`` files, decompresses by extension (``.gz``, ``.bz2``, ...) and
    splits on LF, CRLF or CR. Large uncompressed files are split across
    tasks by ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
    )
