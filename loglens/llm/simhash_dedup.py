"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Equal fingerprints are folded first. Each distinct fingerprint carries a table
of its Hamming distances to a fixed set of reference fingerprints. By the
triangle inequality, two fingerprints that differ in ``d`` bits have distances
to any reference that differ by at most ``d``: pairs with a larger coordinate
difference are discarded, and the rest are verified bit by bit. Pairs are only
formed between fingerprints that agree on all but ``d`` of ``d + 2`` segments,
which every pair within ``d`` bits does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import smallest_reachable
from loglens.plans.workspace import materialize

HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text: each bit set in more than half of its shingles' hashes."""
    words = text.lower().split()  # of bytes: lower-cases A-Z, splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(begins, ends[min(shingle_words, len(words)) - 1 :].tolist())]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (64 bits as a signed long) for every row; a null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            values = [simhash(text.as_py() or b"", shingle_words) for text in texts]
            prints = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), prints], names=["doc_id", "text_hash", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def close_fingerprints(distinct: DataFrame, max_bits: int = 2, pivots: int = 12) -> DataFrame:
    """``a, b`` for each pair of the distinct longs ``fingerprint`` that differ in at most ``max_bits`` bits."""
    references = np.random.default_rng(10).integers(-(2**63), 2**63 - 1, pivots).tolist()
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    segments = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(segments, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    fp = F.col("fingerprint")
    table = materialize(
        distinct.select("fingerprint", *[F.bit_count(fp.bitwiseXOR(F.lit(r))).cast("byte").alias(f"to_{i}") for i, r in enumerate(references)]),
        "pivot-distances",
    )
    keys = F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in signed])).alias("part", "key")
    rows = table.select("*", keys)
    a, b = rows.alias("a"), rows.alias("b")
    differences = [F.abs(F.col(f"a.to_{i}") - F.col(f"b.to_{i}")) for i in range(pivots)]
    near = F.greatest(*differences) <= max_bits
    verified = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    same = (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key"))
    pairs = a.join(b, same & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near & verified)
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def group_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_hash, root`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable by links. Texts
    without words have fingerprint zero and link like any others. Rows with a
    null id get the component of their text, or null if no row in it has an
    id. ``root``, the smallest fingerprint reachable, tells such groups apart.
    Other columns are ignored.
    """
    marks = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marks.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("least_id"))
    links = close_fingerprints(distinct.select(F.col("node").alias("fingerprint")), max_bits)
    groups = smallest_reachable(distinct, links)
    return marks.join(groups, F.col("fingerprint") == F.col("node")).select(
        "doc_id", "fingerprint", "component_id", "text_hash", "root"
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest id.

    Among different texts with that id, or in a group without ids, the text
    with the smallest hash stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    groups = group_near_copies(docs, id_col, text_col).groupBy("root").agg(F.min(order).alias("least"))
    known = lambda column: F.coalesce(F.col(column).cast("long"), F.lit(-(2**63))).alias("id")
    least = groups.select(known("least.doc_id"), F.col("least.text_hash").alias("hash"))
    rows = docs.select(F.struct("*").alias("row"), known(id_col), F.xxhash64(text_col).alias("hash"))
    return rows.join(least, ["id", "hash"], "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
