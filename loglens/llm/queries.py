"""Jobs over a folder of parquet tables: ``documents``, ``embeddings`` and ``labels``.

Each takes ``(spark, input_dir)`` and applies one operator to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.block_labeller import extract_main_text
from loglens.llm.collision_search import nearest_neighbours
from loglens.llm.embedding_dedup import group_near_vectors
from loglens.llm.line_quality import held_out, score_quality, train_quality
from loglens.llm.mixing import mix_documents
from loglens.llm.packing import pack_documents
from loglens.llm.secret_scan import listed_spans, scan_secrets
from loglens.llm.simhash_dedup import group_near_copies
from loglens.llm.substring_dedup import remove_repeated_passages
from loglens.llm.token_alignment import align_tokens
from loglens.llm.token_counts import count_tokens
from loglens.llm.whitening import whiten_vectors
from loglens.sources.tables import read_table


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of those that stay."""
    kept = remove_repeated_passages(read_table(spark, input_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_table(spark, input_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """The secrets of each document: counts by pattern, a digest of those spans, and all spans."""
    found = scan_secrets(read_table(spark, input_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(of_kind, ("assign", "access", "hex", "random")),
        F.sha2(listed_spans(known), 256).alias("base_sha256"),
        listed_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def near_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors within their labels, and the vector that stays of each."""
    groups = group_near_vectors(read_table(spark, input_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, input_dir, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    mixed = mix_documents(read_table(spark, input_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """The quality score of each document, by a model fitted on the labels that are not held out."""
    docs = read_table(spark, input_dir, "documents")
    scores = score_quality(docs, train_quality(docs, read_table(spark, input_dir, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    groups = group_near_copies(read_table(spark, input_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of each page, and its length in characters."""
    return extract_main_text(read_table(spark, input_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first sixteen whitened components of every vector."""
    return whiten_vectors(read_table(spark, input_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document."""
    return align_tokens(read_table(spark, input_dir, "documents"))
