"""Vectorised hashes of words and word runs over Arrow text columns.

A word is a maximal run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return. Hashes are polynomials modulo
2**64 taken from prefix sums, so a run of any length costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_BASE, RUN_BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93


@lru_cache(maxsize=12)
def _powers(base: int, log2_size: int) -> np.ndarray:
    steps = np.full(1 << log2_size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _scale(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base modulo 2**64, and those of its inverse."""
    log2_size = max(16, int(size).bit_length())
    return _powers(base, log2_size), _powers(pow(base, -1, 1 << 64), log2_size)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the index of its text, for texts laid end to end in ``data``."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    solid = ~_SEPARATOR[data]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[first] = solid[first]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    last = first[first > 0] - 1
    ends[last] = solid[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _scale(BYTE_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * down[begins])
    return hashes, np.searchsorted(offsets, begins, side="right") - 1


def hash_runs(words: np.ndarray, length: int, base: int = RUN_BASE) -> np.ndarray:
    """The hash of every run of ``length`` consecutive entries of ``words``."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = _scale(base, len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * down[:count])


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 21
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their UTF-8 bytes and text offsets.

    A slice holds at most ``max_bytes`` of text, or a single longer text, so
    working memory follows the longest text and not the batch. A null text
    counts as an empty one.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_string())
        if not len(texts):
            continue
        _, places, values = texts.buffers()
        places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        values = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(places, places[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at), values[places[at] : places[to]], places[at : to + 1] - places[at]
            at = to
