"""Removal of passages that already stand earlier in the corpus.

A window is a number of consecutive words of one document. A word goes when
some window that covers it also starts earlier: in a document with a smaller
id, or at an earlier place of the same document.

1. Every partition sketches how often its windows occur. A window is counted
   through its anchor, the word run inside it with the smallest hash: equal
   windows have equal anchors, so an anchor's count is never below that of a
   window around it, and neighbouring windows share one count.
2. The partition sketches are merged by segment into one count-min sketch of
   fixed size, of which only the cells reached twice are kept and broadcast.
3. A second pass hashes the windows that the sketch estimates as repeated and
   groups them exactly; the earliest place of each is sent back to its
   document. A sketch that fills up lets more windows through to the exact
   grouping and never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.word_hashes import CHECK_BASE, hash_runs, hash_words, text_chunks

SKETCH_ROWS = 2
SEGMENT_CELLS = 1 << 20
NO_ID = 2**63 - 1


def _window_anchors(data, offsets, window: int, run: int):
    """Word hashes, text of each word, validity of each window, its anchor's hash, and the anchors themselves."""
    words, owner = hash_words(data, offsets)
    count = max(0, len(words) - window + 1)
    valid = owner[:count] == owner[window - 1 :][:count]
    runs = hash_runs(words, run) | np.uint64(1)
    span = window - run + 1
    least, width = runs, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    least = np.where(valid, least[:count], np.uint64(0))
    most, width = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)]), 1
    while width < span:
        step = min(width, span - width)
        most = np.maximum(most[:-step], most[step:])
        width += step
    anchors = runs[runs == most[: len(runs)]] if count else runs[:0]
    return words, owner, valid, least, anchors


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each anchor in every row of the sketch; rows follow one another."""
    return [
        ((anchors >> np.uint64(1 + 31 * row)) & np.uint64(cells - 1)).astype(np.int64) + row * cells
        for row in range(SKETCH_ROWS)
    ]


def _merged_sketch(texts: DataFrame, window: int, run: int, cells: int) -> np.ndarray:
    """One bit for each cell of the sketch: whether two or more anchors reached it."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit = [np.zeros(0, np.int64)]
        for _, data, offsets in text_chunks(batches):
            hit += _cells(_window_anchors(data, offsets, window, run)[4], cells)
        at, counts = np.unique(np.concatenate(hit), return_counts=True)
        cuts = np.searchsorted(at, np.arange(0, SKETCH_ROWS * cells + 1, SEGMENT_CELLS))
        for segment, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if low < high:
                # steps between cells, byte planes apart, so that the shuffle's compression removes the zeros
                steps = np.diff(at[low:high], prepend=segment * SEGMENT_CELLS).astype("<u4")
                planes = steps.view(np.uint8).reshape(-1, 4).T.tobytes()
                again = np.packbits(counts[low:high] > 1).tobytes()
                yield pa.RecordBatch.from_pydict(
                    {"segment": pa.array([segment], pa.int32()), "steps": [planes], "again": [again]}
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                planes = np.frombuffer(row["steps"], np.uint8).reshape(4, -1)
                at = np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)
                again = np.unpackbits(np.frombuffer(row["again"], np.uint8), count=len(at))
                counts = reached.setdefault(row["segment"], np.zeros(SEGMENT_CELLS, np.uint8))
                counts[at] = np.minimum(counts[at] + 1 + again, 2)
        for segment, counts in reached.items():
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array([segment], pa.int32()), "bits": [np.packbits(counts == 2).tobytes()]}
            )

    segments = SKETCH_ROWS * cells // SEGMENT_CELLS
    merged = (
        texts.select("text")
        .mapInArrow(sketch, "segment int, steps binary, again binary")
        .repartition(min(64, segments), "segment")
        .mapInArrow(merge, "segment int, bits binary")
    )
    bits = np.zeros((segments, SEGMENT_CELLS // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _repeated_windows(data, offsets, window: int, run: int, cells: int, bits: np.ndarray):
    """The windows estimated as repeated that stand first in their own text, and those that do not.

    Returns the text of every word, then for each estimated window its first
    word, its hash, and whether its text holds the same window earlier.
    """
    words, owner, valid, least, _ = _window_anchors(data, offsets, window, run)
    if len(least):
        for at in _cells(least, cells):
            valid = valid & ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool)
    starts = np.flatnonzero(valid)
    hashes = hash_runs(words, window)[starts]
    order = np.lexsort((starts, hashes, owner[starts]))
    again = np.zeros(len(starts), bool)
    if len(starts):
        a, b = order[:-1], order[1:]
        again[b] = (hashes[a] == hashes[b]) & (owner[starts[a]] == owner[starts[b]])
    return words, owner, starts, hashes, again


def _places(starts, owner, begins, hashes) -> np.ndarray:
    """A window's first word within its text, with 32 bits of its hash, in one number."""
    within = (starts - begins[owner[starts]]).astype(np.int64)
    return (within << 32) | (hashes >> np.uint64(32)).astype(np.int64)


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    anchor_words: int = 10,
    sketch_cells: int = 1 << 27,
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs``.

    ``kept_text`` holds the words that stay, joined by one blank. A null text
    counts as an empty one; a text of fewer than ``window`` words keeps them
    all. Rows with a null id stand behind all others. Rows that share an id
    count as one document that is listed more than once: equal texts among
    them all stay, or all go. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("place_id"),
        F.col(text_col).alias("text"),
    )
    cells, run = max(SEGMENT_CELLS, sketch_cells), min(anchor_words, window)
    bits = spark.sparkContext.broadcast(_merged_sketch(texts, window, run, cells))

    def first_words(owner: np.ndarray, texts_in_chunk: int) -> np.ndarray:
        return np.searchsorted(owner, np.arange(texts_in_chunk))

    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            words, owner, starts, hashes, again = _repeated_windows(data, offsets, window, run, cells, bits.value)
            checks = hash_runs(words, window, CHECK_BASE)[starts]
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            places = _places(starts, owner, first_words(owner, len(batch)), hashes)
            yield pa.RecordBatch.from_pydict(
                {
                    "hash": hashes[~again].view(np.int64),
                    "check": (checks[~again] >> np.uint64(33)).astype(np.int32),
                    "place_id": ids[owner[starts[~again]]].astype(np.int64),
                    "place": places[~again],
                }
            )

    earliest = (
        texts.select("place_id", "text")
        .mapInArrow(estimated, "hash long, check int, place_id long, place long")
        .groupBy("hash", "check")
        .agg(F.min("place_id").alias("first_id"), F.min_by("place", "place_id").alias("place"))
        .groupBy("first_id")
        .agg(F.collect_list("place").alias("places"))
    )

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            words, owner, starts, hashes, again = _repeated_windows(data, offsets, window, run, cells, bits.value)
            begins = np.append(first_words(owner, len(batch)), len(words))
            places = _places(starts, owner, begins, hashes)
            bounds = np.searchsorted(owner[starts], np.arange(len(batch) + 1))
            gone, kept = np.zeros(len(batch), np.int64), []
            firsts, raw = batch.column(2), data.tobytes()
            for i in range(len(batch)):
                text = raw[offsets[i] : offsets[i + 1]].split()
                low, high = bounds[i], bounds[i + 1]
                if low < high:
                    own = firsts[i].values
                    stays = ~again[low:high]
                    if own is None:
                        stays[:] = False
                    else:
                        stays &= np.isin(places[low:high], own.to_numpy(zero_copy_only=False))
                    at = starts[low:high][~stays] - begins[i]
                    cover = np.zeros(len(text) + 1, np.int32)
                    cover[at] += 1
                    np.subtract.at(cover, at + window, 1)
                    stay = np.cumsum(cover[:-1]) == 0
                    gone[i] = len(text) - int(stay.sum())
                    text = compress(text, stay.tolist())
                kept.append(b" ".join(text))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_words": np.diff(begins).astype(np.int64),
                    "n_removed": gone,
                    "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return (
        texts.join(earliest.hint("shuffle_hash"), F.col("place_id") == F.col("first_id"), "left")
        .select("doc_id", "text", "places")
        .mapInArrow(removed, "doc_id long, n_words long, n_removed long, kept_text string")
    )
