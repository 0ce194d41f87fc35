"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Every text is encoded by a byte-level BPE (A) and a sentencepiece BPE (B), and
both encodings are laid over the same bytes. Where tokens of both end, a group
ends; tokens whose bytes overlap are linked. Most groups are a single token on
either side with equal bytes. These links follow from an array that maps each A
id to the B id of the same bytes, so they are counted in one vector as long as
the vocabulary. Only the other links are counted as pairs of ids.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.byte_bpe import ByteBpe, load_bpe, tokenizer_spec
from loglens.llm.token_counts import encode_spliced
from loglens.plans.workspace import materialize

BLANK = "▁"
_CUT = re.compile(f"(?<=[^ {BLANK}]) (?=[^ {BLANK}])")


def piece_model(path: str | None = None) -> bytes:
    """The bytes of a sentencepiece model; ``piece_bpe_32k.model`` in ``TOKENIZER_DIR`` unless named."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceBpe:
    """Encodes texts with a sentencepiece model, which puts a blank before each."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.vocab_size())
        pieces = [self.processor.id_to_piece(i) for i in ids]
        if any(BLANK in piece[1:] and piece.strip(BLANK) for piece in pieces):
            raise ValueError("only models whose pieces end at blanks are supported")
        self.is_byte = [self.processor.is_byte(i) for i in ids]
        self.contents = [
            bytes([int(piece[3:5], 16)]) if byte else piece.replace(BLANK, " ").encode() for piece, byte in zip(pieces, self.is_byte)
        ]

    def encode(self, text: str, chunk_chars: int = 1 << 16) -> np.ndarray:
        """The ids of one text.

        A long text is cut at single blanks, which no piece reaches across;
        the blank cut out is the one that the model puts before the next part.
        """
        done, start = [], 0
        while cut := _CUT.search(text, start + chunk_chars):
            done.append(self.processor.encode(text[start : cut.start()]))
            start = cut.end()
        done.append(self.processor.encode(text[start:]))
        return np.concatenate([np.array(ids, np.int64) for ids in done])


class Aligner:
    """Lays the tokens of two encoders over the same text."""

    def __init__(self, first: ByteBpe, second: PieceBpe):
        self.first, self.second = first, second
        a_bytes = [b""] * len(first.widths)
        for token, i in first.ranks.items():
            a_bytes[i] = token
        self.a_bytes, self.b_bytes = np.array(a_bytes, object), np.array(second.contents, object)
        self.a_widths, self.b_widths = (np.array([len(t) for t in side], np.int64) for side in (a_bytes, second.contents))
        # of several pieces with the same bytes, one that is not made for single bytes
        ranked = sorted(range(len(second.contents)), key=lambda i: (second.is_byte[i], i), reverse=True)
        by_bytes = {second.contents[i]: i for i in ranked}
        self.same = np.array([by_bytes.get(token, -1) for token in a_bytes], np.int64)
        a_ids, b_ids = ([str(i) for i in range(len(side))] for side in (a_bytes, second.contents))
        self.listed = np.array([i + end for ids, ends in ((a_ids, ",|"), (b_ids, ",;")) for end in ends for i in ids], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both encoders; none where one of them changes the text."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        a, b = encode_spliced(" " + text, self.first).astype(np.int64), self.second.encode(text)
        whole = (" " + text).encode()
        if b"".join(self.a_bytes[a]) != whole or b"".join(self.b_bytes[b]) != whole:
            return none, none
        return a, b

    def groups_and_links(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray]:
        """The number of groups, their list as text, and the linked ids as ``a * (size of B) + b``."""
        if not len(a):
            return 0, "", np.zeros(0, np.int64)
        a_ends, b_ends = np.cumsum(self.a_widths[a]), np.cumsum(self.b_widths[b])
        ends = np.zeros((2, int(a_ends[-1]) + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        places = np.flatnonzero(ends[0] | ends[1])
        in_a, in_b = ends[:, places]
        # between two neighbouring places lies one overlap of an A token with a B token
        at_a, at_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        shared = in_a & in_b
        group = np.cumsum(shared) - shared
        last_a, last_b = at_a[shared], at_b[shared]
        before = np.concatenate([[0], last_b[:-1] + 1])  # B tokens of earlier groups
        order = np.empty(len(a) + len(b), np.int64)
        listed_a, listed_b = a.copy(), b + 2 * len(self.a_widths)
        listed_a[last_a] += len(self.a_widths)
        listed_b[last_b] += len(self.b_widths)
        order[np.arange(len(a)) + before[group[in_a]]] = listed_a
        order[np.arange(len(b)) + last_a[group[in_b]] + 1] = listed_b
        return len(last_a), "".join(self.listed[order])[:-1], a[at_a] * len(self.b_widths) + b[at_b]


@lru_cache(maxsize=1)
def _load_aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(load_bpe(spec, special=False), PieceBpe(model))


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), kind))


def align_documents(docs: DataFrame, tokenizers: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of every row of ``docs``, and its different links with how often each occurs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _load_aligner(*tokenizers.value)
        for batch in batches:
            rows, links, times = [], [], []
            for text in batch.column(1):
                a, b = aligner.encode(text.as_py() or "")
                groups, listed, linked = aligner.groups_and_links(a, b)
                rows.append((len(a), len(b), groups, len(linked), hashlib.sha256(listed.encode()).hexdigest() if listed else ""))
                different, count = np.unique(linked, return_counts=True)
                links.append(different)
                times.append(count)
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                lists = [_lists(links, pa.int64()), _lists(times, pa.int64())]
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *lists], names=names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<long>"
    return texts.mapInArrow(align, columns)


def count_links(aligned: DataFrame, tokenizers: Broadcast, held_links: int = 1 << 20) -> DataFrame:
    """``a, b, docs``: how many rows of ``aligned`` hold each link; ``b`` is null for the B id with the bytes of ``a``.

    Tasks hand on sums: at most one row for each A id from their vector, and
    other pairs once for about every ``held_links`` of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _load_aligner(*tokenizers.value)
        size = len(aligner.b_widths)
        same, others, held = np.zeros(len(aligner.same), np.int64), [], 0

        def pairs() -> pa.RecordBatch:
            links, docs = np.unique(np.concatenate(others), return_counts=True)
            return pa.RecordBatch.from_pydict({"a": links // size, "b": links % size, "docs": docs})

        for batch in batches:
            links = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            equal = aligner.same[links // size] == links % size
            same += np.bincount(links[equal] // size, minlength=len(same))
            others.append(links[~equal])
            held += len(others[-1])
            if held > held_links:
                yield pairs()
                others, held = [], 0
        if held:
            yield pairs()
        ids = np.flatnonzero(same)
        yield pa.RecordBatch.from_pydict({"a": ids, "b": pa.nulls(len(ids), pa.int64()), "docs": same[ids]})

    return aligned.select("links").mapInArrow(count, "a long, b long, docs long").groupBy("a", "b").agg(F.sum("docs").alias("docs"))


def _add_counts(aligned: DataFrame, tokenizers: Broadcast, same: np.ndarray | None, best: np.ndarray, block: tuple) -> DataFrame:
    """``aligned`` with the counts of one block of links added to ``n_best`` and ``count_sum``."""
    known = aligned.sparkSession.sparkContext.broadcast((same, best, *block))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _load_aligner(*tokenizers.value)
        same, best, keys, docs = known.value
        for batch in batches:
            lists = batch.column("links")
            links, times = (batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("links", "times"))
            a = links // len(aligner.b_widths)
            equal = aligner.same[a] == links % len(aligner.b_widths)
            counts = np.zeros(len(links), np.int64)
            if same is not None:
                counts[equal] = same[a[equal]]
            if len(keys):
                place = np.minimum(np.searchsorted(keys, links), len(keys) - 1)
                counts = np.where(~equal & (keys[place] == links), docs[place], counts)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            found = {"n_best": times * ((counts > 0) & (counts == best[a])), "count_sum": times * counts}
            for name, values in found.items():
                sums = np.concatenate([[0], np.cumsum(values)])
                total = batch.column(name).to_numpy() + sums[ends[1:]] - sums[ends[:-1]]
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(total, pa.int64()))
            yield batch

    return aligned.mapInArrow(add, aligned.schema)


def align_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    piece_path: str | None = None,
    block_links: int = 1 << 21,
) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs``.

    A link's count is the number of rows that hold it, repeated rows included.
    ``count_sum`` adds the counts of a row's links, and ``n_best`` says how
    many of them are the most frequent link of their A id, ties included.
    ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2,b3``.
    Null and empty texts, and texts that an encoder does not give back
    unchanged, have no tokens. Other columns are ignored.

    The counts reach the tasks in blocks of about ``block_links`` pairs, so
    memory does not grow with the corpus. Two fixed vocabularies can only form
    so many overlapping pairs, so neither does the number of blocks for long.
    """
    tokenizers = docs.sparkSession.sparkContext.broadcast((tokenizer_spec(tokenizer_path), piece_model(piece_path)))
    aligner = _load_aligner(*tokenizers.value)
    aligned = materialize(align_documents(docs, tokenizers, id_col, text_col), "aligned")
    counts = materialize(count_links(aligned, tokenizers), "links")
    best, same = np.zeros((2, len(aligner.same)), np.int64)
    most = counts.groupBy("a").agg(F.max("docs").alias("best"), F.max(F.when(F.col("b").isNull(), F.col("docs"))).alias("same"))
    for row in most.collect():  # at most one row for each id of the vocabulary
        best[row["a"]], same[row["a"]] = row["best"], row["same"] or 0

    pairs = counts.where("b is not null").withColumn("link", F.col("a") * len(aligner.b_widths) + F.col("b"))
    blocks = max(1, -(-pairs.count() // block_links))
    totals = aligned.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for number in range(blocks):
        rows = pairs.where(F.pmod(F.xxhash64("link"), F.lit(blocks)) == number).select("link", "docs").toPandas().sort_values("link")
        totals = totals if number == 0 else materialize(totals, "aligned")
        totals = _add_counts(totals, tokenizers, None if number else same, best, (rows["link"].to_numpy(), rows["docs"].to_numpy()))
    return totals.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
