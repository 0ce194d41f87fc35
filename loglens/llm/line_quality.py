"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad. A line's evidence comes from its
own characters and words and from those of its neighbours, and neighbouring
labels are tied by a learned weight. Forward-backward passes give each line's
probability of being good; the mean over the lines, weighted by their lengths,
is the score of the document.

The field is fitted on a bounded sample of labelled documents, whose lines all
take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.word_hashes import hash_words, text_chunks

NEWLINE = 0x0A
_BYTES = np.arange(256)
_CLASSES = {
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, [*b".,;:'\"?-"]),
    "symbol": np.isin(_BYTES, [*b"!#$%&()*+/<=>@[\\]^_`{|}~"]) | (_BYTES < 9),
    "high": _BYTES >= 128,
}


# A text with very many lines, or very long ones, is measured in slices of about this size.
SLICE_LINES, SLICE_BYTES = 1 << 15, 1 << 21


def line_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line, and the first line of each text (and the number of lines).

    An empty text has one empty line.
    """
    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == NEWLINE)
    owner = np.concatenate([np.arange(texts), np.searchsorted(offsets, breaks, side="right") - 1])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, owner))
    owner, starts = owner[order], starts[order]
    firsts = np.searchsorted(owner, np.arange(texts + 1))
    ends = np.append(starts[1:] - 1, len(data))
    ends[firsts[1:] - 1] = offsets[1:]
    return starts, ends, firsts


def _measures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What each line shows by itself."""
    size = (ends - starts).astype(np.int64)
    counts = {}
    for name, members in _CLASSES.items():
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(members[data], out=sums[1:])
        counts[name] = (sums[ends] - sums[starts]).astype(float)
    words, line = hash_words(data, np.append(starts, len(data)))
    number = np.bincount(line, minlength=len(starts)).astype(float)
    repeated = np.zeros(len(starts))
    for back in (1, 2):
        same = (words[back:] == words[:-back]) & (line[back:] == line[:-back])
        repeated += np.bincount(line[back:][same], minlength=len(starts))

    length, letters, some = np.maximum(size, 1), np.maximum(counts["lower"] + counts["upper"] + counts["high"], 1), np.maximum(number, 1)
    return np.stack(
        [
            counts["lower"] / length,
            counts["upper"] / letters,
            counts["digit"] / length,
            counts["stop"] / some,
            np.minimum(counts["symbol"] / some, 3),
            counts["high"] / length,
            np.minimum(size / some, 40) / 10,
            repeated / some,
            np.log1p(size) / 10,
            np.log1p(number) / 10,
            size == 0,
        ],
        axis=1,
    )


def feature_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The first line of each slice and the features of its lines: their own and those of both neighbours in their text."""
    begins = np.zeros(len(starts) + 1, bool)
    begins[firsts] = True
    low = 0
    while low < len(starts):
        high = min(low + SLICE_LINES, max(low + 1, int(np.searchsorted(ends, starts[low] + SLICE_BYTES))), len(starts))
        a, b = max(0, low - 1), min(len(starts), high + 1)
        own = _measures(data[starts[a] : ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])
        before, after = np.zeros_like(own), np.zeros_like(own)
        joined = ~begins[a + 1 : b]
        before[1:][joined], after[:-1][joined] = own[:-1][joined], own[1:][joined]
        yield low, np.hstack([own, before, after])[low - a : high - a]
        low = high


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, the first line of each text (and the number of lines), and the lines' lengths in bytes."""
    starts, ends, firsts = line_places(data, offsets)
    return np.vstack([features for _, features in feature_slices(data, starts, ends, firsts)]), firsts, ends - starts


def _running(local: np.ndarray, step: np.ndarray, begins: np.ndarray, longest: int) -> np.ndarray:
    """What each line's two states weigh by the lines of its text up to it, their sum being 1.

    A line is a matrix from the states before it to its own, and the first line
    of a text is one that forgets the state before it. Products of neighbouring
    matrices double their reach in every round, so the number of rounds is the
    logarithm of the longest text's lines. Slices of lines take the weights of
    the line before them.
    """
    weights = np.empty_like(local)
    for low in range(0, local.shape[1], SLICE_LINES):
        part = local[:, low : low + SLICE_LINES]
        steps = step[:, :, None] * part[None]
        if low:
            steps[:, :, 0] = weights[:, low - 1] @ step * part[:, 0]
        inside = begins[(begins >= low) & (begins < low + SLICE_LINES)] - low
        steps[:, :, inside] = part[None, :, inside]
        reach = 1
        while reach < min(longest, part.shape[1]):
            left, right = steps[:, :, :-reach], steps[:, :, reach:]
            made = left[:, :1] * right[None, 0] + left[:, 1:] * right[None, 1]
            made /= made.sum(axis=(0, 1))
            steps = np.concatenate([steps[:, :, :reach], made], axis=2)
            reach *= 2
        weight = steps.sum(axis=0)
        weights[:, low : low + SLICE_LINES] = weight / weight.sum(axis=0)
    return weights


def _chain(evidence: np.ndarray, firsts: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's probability of being good, its probability of agreeing with the next line, and each text's log normaliser.

    ``evidence`` is the score of "good" over "bad".
    """
    longest = int(np.diff(firsts).max(initial=0))
    clipped = np.clip(evidence, -500, 500)
    local = np.stack([1 / (1 + np.exp(clipped)), 1 / (1 + np.exp(-clipped))])
    stay = 1 / (1 + np.exp(-tie))
    step = np.array([[stay, 1 - stay], [1 - stay, stay]])
    forward = _running(local, step, firsts[:-1], longest)
    # from the other end the same holds, as the tie works both ways
    backward = _running(local[:, ::-1], step, len(evidence) - firsts[1:], longest)[:, ::-1]
    before = np.ones_like(local)
    before[:, 1:] = step @ forward[:, :-1]
    before[:, firsts[:-1]] = 1
    good = before * backward
    good = good[1] / good.sum(axis=0)
    agree = np.zeros(len(evidence))
    inner = np.ones(len(evidence), bool)
    inner[firsts[1:] - 1] = False
    at = np.flatnonzero(inner)
    agree[at] = stay * (forward[:, at] * backward[:, at + 1]).sum(axis=0) / (before[:, at + 1] * backward[:, at + 1]).sum(axis=0)
    total = np.log((local * before).sum(axis=0)) + np.logaddexp(0, evidence)
    total[at] += np.logaddexp(0, tie)
    return good, agree, np.add.reduceat(total, firsts[:-1]) if len(firsts) > 1 else total


@dataclass
class LineField:
    """A fitted field: scaling of the features, their weights, and the tie of neighbouring labels."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    tie: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The score of each text: 0 for bad, 1 for good."""
        starts, ends, firsts = line_places(data, offsets)
        evidence = np.empty(len(starts))
        for low, features in feature_slices(data, starts, ends, firsts):
            evidence[low : low + len(features)] = (features - self.centre) / self.spread @ self.weights[1:] + self.weights[0]
        good = _chain(evidence, firsts, self.tie)[0]
        weight = ends - starts + 1.0
        return np.add.reduceat(good * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1])


def fit_field(features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, steps: int = 250, decay: float = 1e-3) -> LineField:
    """Fit a field to texts whose lines all have the text's label, by gradient ascent with adaptive steps."""
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    inputs = np.hstack([np.ones((len(features), 1)), (features - centre) / spread])
    counts = np.diff(firsts)
    target = np.repeat(labels.astype(float), counts)
    # every text counts once, however many lines it has
    share = np.repeat(1 / counts, counts) / len(counts)
    inner = np.ones(len(inputs), bool)
    inner[firsts[1:] - 1] = False
    values, first, second = np.zeros(inputs.shape[1] + 1), 0.0, 0.0
    for n in range(1, steps + 1):
        good, agree, _ = _chain(inputs @ values[:-1], firsts, values[-1])
        slope = np.append(inputs.T @ ((target - good) * share), ((inner - agree) * share).sum()) - decay * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values + 0.1 * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.99**n)) + 1e-8)
    return LineField(centre, spread, values[:-1], float(values[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the fit: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 6000, most_lines: int = 500, id_col: str = "doc_id", text_col: str = "text"
) -> LineField:
    """Fit a field on at most ``sample`` labelled documents (``labels``: ``doc_id, quality``), none of them held out.

    The sample is chosen by a hash of the ids. A document with more than
    ``most_lines`` lines is fitted on that many from its middle. Without labels of both kinds
    every text scores one half.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), "quality")
        .where(F.col("labelled").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("labelled")))
        .orderBy(F.xxhash64("labelled"), "labelled", "quality")
        .limit(sample)
        .groupBy("labelled")
        .agg(F.max("quality").cast("int").alias("quality"))
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            starts, ends, firsts = line_places(data, offsets)
            rows = []
            for first, last in zip(firsts, firsts[1:]):
                low = first + max(0, last - first - most_lines) // 2
                part = data[starts[low] : ends[min(last, low + most_lines) - 1]]
                rows.append(line_features(part, np.array([0, len(part)]))[0].astype("<f4").tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "quality": batch.column(1), "lines": rows})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = (
        texts.join(chosen, F.col("doc_id") == F.col("labelled"))
        .select("doc_id", "quality", "text")
        .mapInArrow(measure, "doc_id long, quality int, lines binary")
        .collect()
    )
    width = 3 * 11
    quality = np.array([row["quality"] for row in rows])
    if len(set(quality.tolist())) < 2:
        return LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.0)
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["doc_id"], bytes(rows[i]["lines"])))
    lines = [np.frombuffer(rows[i]["lines"], "<f4").reshape(-1, width).astype(float) for i in order]
    return fit_field(np.vstack(lines), np.cumsum([0, *map(len, lines)]), quality[order])


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; a null text counts as an empty one, other columns are ignored."""
    model = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": model.value.score(data, offsets)})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, score double"
    )


def keep_good_documents(docs: DataFrame, field: LineField, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    model = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches, text_col):
            yield batch.filter(pa.array(model.value.score(data, offsets) >= least))

    return docs.mapInArrow(run, docs.schema)
