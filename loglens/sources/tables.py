"""Loading the log tables of an input folder.

An input folder holds parquet tables named after their content:
``log_files``, ``log_lines``, ``saved_interval_reports`` and
``report_requests``. Parquet scans prune columns and push filters down,
so a job reads only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(input_dir: str, name: str) -> str:
    """Path of table ``name`` in an input folder."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of an input folder."""
    return spark.read.parquet(table_path(input_dir, name))


def load_log_tables(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(log_files, log_lines)`` of an input folder."""
    return read_table(spark, input_dir, "log_files"), read_table(spark, input_dir, "log_lines")
