"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, input_dir)`` and returns the documents that
go on, with the columns of ``documents``; the last one returns the pieces of
the packed sequences. ``run`` writes each stage as a parquet table and hands it
to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.line_quality import keep_good_documents, train_quality
from loglens.llm.mixing import resample_documents
from loglens.llm.packing import pack_documents
from loglens.llm.secret_scan import redact_secrets
from loglens.llm.simhash_dedup import keep_one_of_each_group
from loglens.plans.workspace import materialize
from loglens.sources.tables import read_table


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents whose lines read as good text."""
    return keep_good_documents(docs, train_quality(docs, read_table(spark, input_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return _with_lengths(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return _with_lengths(resample_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicate removal", drop_near_copies),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``input_dir``."""
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir), name.replace(" ", "-"))
    return docs
