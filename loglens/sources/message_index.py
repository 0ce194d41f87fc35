"""A word index over log messages, so that a search reads only the files that can answer it.

Layout under the folder of an index::

    files/batch=<name>/...                the ids of the log files that a batch added
    messages/batch=<name>/shelf=<n>/...   their records, a log file's all on one shelf
    words/batch=<name>/drawer=<n>/...     which files hold a word, a word's all in one drawer
    commits/part-*.parquet                the names of finished batches

New files are added as a batch of their own; what is there already is neither
read nor written again. Batches count only once they are finished.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize, run_id

_WORD = r"[\p{L}\p{M}\p{N}]++"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHELVES = DRAWERS = 64


def words(text: Column) -> Column:
    """The runs of letters, marks and digits in a text, with ASCII letters in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _place(key: str, places: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(places)).cast("int")


def _finished(spark: SparkSession, index: str) -> list[str]:
    try:
        return [row["batch"] for row in spark.read.parquet(f"{index}/commits").distinct().collect()]
    except AnalysisException:
        return []


def _read(spark: SparkSession, index: str, part: str) -> DataFrame:
    paths = [f"{index}/{part}/batch={batch}" for batch in _finished(spark, index)]
    return spark.read.option("basePath", f"{index}/{part}").parquet(*paths)


def add_to_index(records: DataFrame, index: str) -> None:
    """Add the log files of ``records (file_id, byte_offset, level, message)`` that the index lacks; repeated positions count once."""
    spark = records.sparkSession
    if _finished(spark, index):
        records = records.join(_read(spark, index, "files").select("file_id"), "file_id", "left_anti")
    name = run_id()
    kept = records.dropDuplicates(["file_id", "byte_offset"]).select("file_id", "byte_offset", "level", "message")
    # a busy file is divided, and stays on its shelf
    kept.withColumn("shelf", _place("file_id", SHELVES)).hint("rebalance", "shelf").sortWithinPartitions("shelf", "file_id").write.partitionBy(
        "shelf"
    ).parquet(f"{index}/messages/batch={name}")
    added = spark.read.parquet(f"{index}/messages/batch={name}")
    found = added.select("file_id", F.explode(F.array_distinct(words(F.col("message")))).alias("word")).distinct()
    found = found.withColumn("drawer", _place("word", DRAWERS)).hint("rebalance", "drawer").sortWithinPartitions("drawer", "word")
    found.write.partitionBy("drawer").parquet(f"{index}/words/batch={name}")
    added.select("file_id").distinct().write.parquet(f"{index}/files/batch={name}")
    spark.createDataFrame([(name,)], "batch string").write.mode("append").parquet(f"{index}/commits")


def search_index(spark: SparkSession, index: str, searches: list[str]) -> DataFrame:
    """``search, file_id, byte_offset, level, message`` of every record that holds all words of a search.

    Case counts for letters outside ASCII only. Parts of words do not match,
    and a search without words finds nothing. The drawers of the searched words
    say which log files hold them all; only the shelves of these are read.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.array_distinct(words(F.col("search"))).alias("wanted")).where("size(wanted) > 0")
    wanted = asked.select("search", F.size("wanted").alias("n"), F.explode("wanted").alias("word")).withColumn("drawer", _place("word", DRAWERS))
    drawers = [row["drawer"] for row in wanted.select("drawer").distinct().collect()]
    holding = _read(spark, index, "words").where(F.col("drawer").isin(drawers)).select("word", "file_id").join(F.broadcast(wanted), "word")
    files = holding.groupBy("search", "file_id").agg(F.count(F.lit(1)).alias("found"), F.first("n").alias("n")).where("found = n")
    files = materialize(files.select("search", "file_id").withColumn("shelf", _place("file_id", SHELVES)), "searched-files")
    shelves = [row["shelf"] for row in files.select("shelf").distinct().collect()]  # at most SHELVES
    messages = _read(spark, index, "messages").where(F.col("shelf").isin(shelves))
    hits = messages.join(files.drop("shelf"), "file_id").join(F.broadcast(asked), "search")
    hits = hits.where(F.size(F.array_except("wanted", words(F.col("message")))) == 0)
    return hits.select("search", "file_id", "byte_offset", "level", "message")
