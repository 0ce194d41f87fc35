"""A records table kept current by insert-if-absent merges keyed by line position.

Log lines can be delivered more than once: a file is re-read after a
restart, a reader retries a batch, a rerun covers lines already loaded.
:func:`merge_records` adds only positions ``(file_id, byte_offset)`` the
table does not hold yet, so every position appears once however often its
line arrives.

Layout under the table folder::

    data/batch=<name>/part-*.parquet    rows added by one merge
    commits/part-*.parquet              one row per finished merge (its name)

A merge writes its new rows into a new ``data/batch=<name>`` folder and
only then appends ``name`` to ``commits``. Readers take only committed
batches, so a merge that stops part-way leaves no visible rows; the next
merge writes under a new name, and nothing is ever written over. One
writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.workspace import run_id

KEY = ("file_id", "byte_offset")


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}/commits").select("batch").distinct()
    except AnalysisException:
        return None


def read_records_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The committed rows of a records table (empty when nothing is committed yet)."""
    commits = _commits(spark, table)
    if commits is None:
        if schema is None:
            raise ValueError(f"records table {table!r} has no committed rows and no schema was given")
        return spark.createDataFrame([], schema)
    data = spark.read.option("basePath", f"{table}/data").parquet(f"{table}/data")
    return data.withColumn("batch", F.col("batch").cast("string")).join(commits, "batch", "left_semi").drop("batch")


def merge_records(
    rows: DataFrame, table: str, transform: Callable[[DataFrame], DataFrame] = lambda new: new
) -> str:
    """Insert the rows whose position the table lacks; return the merge's batch name.

    Positions the table holds are removed first, by a left anti join that
    reads only its keys within the ``file_id`` range of ``rows``. What is left
    is range-partitioned by position, so a file with a large share of the rows
    is written by many tasks and every part file covers a narrow range. Equal
    positions then lie in one task and are copies of one line, of which one is
    kept. Only these rows go through ``transform`` (the parse, say).
    """
    spark = rows.sparkSession
    name = run_id()
    if _commits(spark, table) is not None:
        lo, hi = rows.agg(F.min("file_id"), F.max("file_id")).first()
        if lo is not None:
            held = read_records_table(spark, table).where(F.col("file_id").between(lo, hi)).select(*KEY)
            rows = rows.join(held, list(KEY), "left_anti")
    placed = rows.repartitionByRange(*KEY).dropDuplicates(list(KEY)).sortWithinPartitions(*KEY)
    transform(placed).write.parquet(f"{table}/data/batch={name}")
    spark.createDataFrame([(name,)], "batch string").write.mode("append").parquet(f"{table}/commits")
    return name
