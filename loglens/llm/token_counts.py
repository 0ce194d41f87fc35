"""Token counts of whole texts, huge ones included.

A long text is encoded in chunks that overlap. Both encodings of an overlap
give token offsets, and the chunks are spliced at the last offset that is a
token boundary in both and stable in any context: a white-space character
after another character. No pre-token of byte-level BPE reaches across such a
place, so what stands before it has the same ids whatever follows, and the
other way round. An overlap without such a place is widened, at last to the
whole chunk before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.byte_bpe import ByteBpe, load_bpe, tokenizer_spec

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0D]] = True


def _splice_point(left: np.ndarray, right: np.ndarray, lap: bytes, widths: np.ndarray) -> tuple[int, int] | None:
    """How many ids of ``left`` stay and how many of ``right`` go, for texts that share the bytes ``lap``."""
    size = len(lap)
    ends = size - (np.cumsum(widths[left[::-1]]) - widths[left[::-1]])  # from the last token backwards
    ends = ends[ends > 0]
    begins = np.cumsum(widths[right]) - widths[right]
    shared = np.intersect1d(ends, begins[(begins > 0) & (begins < size)])
    for at in shared[_SPACE[np.frombuffer(lap, np.uint8)[shared]]][::-1].tolist():
        if not lap[max(0, at - 4) : at].decode(errors="ignore")[-1:].isspace():
            return len(left) - int((ends > at).sum()), int(np.searchsorted(begins, at))
    return None


def encode_spliced(text: str, bpe: ByteBpe, chunk_chars: int = 1 << 16, overlap_chars: int = 256) -> np.ndarray:
    """The ids of a text of any length, encoded in overlapping chunks."""
    done: list[np.ndarray] = []
    start, end = 0, min(len(text), chunk_chars)
    left = bpe.encode(text[:end])
    while end < len(text):
        lap = overlap_chars
        while True:
            lap = min(lap, end - start)
            to = min(len(text), end + max(chunk_chars, lap))
            right = bpe.encode(text[end - lap : to])
            if lap == end - start:
                break  # the chunk before is encoded anew as a part of this one
            cut = _splice_point(left, right, text[end - lap : end].encode(), bpe.widths)
            if cut:
                done.append(left[: cut[0]])
                skipped = int(bpe.widths[right[: cut[1]]].sum())
                start = end - lap + len(text[end - lap : end].encode()[:skipped].decode())
                right = right[cut[1] :]
                break
            lap *= 8
        left, end = right, to
    return np.concatenate([*done, left])


def count_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    chunk_chars: int = 1 << 16,
    overlap_chars: int = 256,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    A null text counts as an empty one, with no bytes and no tokens. Repeated
    rows and null ids are kept; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                    "n_tokens": pa.array(
                        [len(encode_spliced(text, bpe, chunk_chars, overlap_chars)) for text in texts], pa.int64()
                    ),
                }
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
