"""Main text of web pages, by a recurrent network that labels every block.

A page is a sequence of blocks. Each one is described by its tag path and its
words, both hashed to rows of a table of learned vectors, and by a few plain
measures. Two LSTM passes, one from either end, carry what the page holds
before and after a block, and the block is kept or left out by both together.

The network is written in numpy and fitted on invented pages, so it needs no
labelled ones and is the same wherever it is fitted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.page_blocks import Block, page_blocks
from loglens.llm.page_layouts import MAIN, invented_page

ROWS, WIDTH, UNITS, MEASURES = 1 << 13, 12, 20, 6


@lru_cache(maxsize=1 << 16)
def _row(name: str) -> int:
    return zlib.crc32(name.encode(errors="replace")) % ROWS


def describe(blocks: list[Block]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each block the table rows of its path and of its words, one after the other, and its measures."""
    rows, measures = [], np.empty((len(blocks), MEASURES))
    for at, block in enumerate(blocks):
        words = block.text.lower().split()
        rows.append(np.array([_row(name) for name in block.path] or [0]))
        rows.append(np.array([_row(word) for word in words]))
        size = len(block.text)
        measures[at] = (
            np.log1p(size) / 5, np.log1p(len(words)) / 4, block.linked / size, block.text[-1] in ".!?:\"”»", at == 0, at == len(blocks) - 1
        )
    return rows, measures


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def run_lstm(inputs: np.ndarray, gates: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The outputs of an LSTM for ``inputs`` (steps, pages, columns); ``keep`` collects what its slopes need."""
    steps, pages, _ = inputs.shape
    state = output = np.zeros((pages, UNITS))
    outputs = np.empty((steps, pages, UNITS))
    one = np.ones((pages, 1))
    for t in range(steps):
        joined = np.hstack([inputs[t], output, one])
        raw = joined @ gates
        opened, new = _sigmoid(raw[:, : 3 * UNITS]), np.tanh(raw[:, 3 * UNITS :])
        before, state = state, opened[:, UNITS : 2 * UNITS] * state + opened[:, :UNITS] * new
        shown = np.tanh(state)
        output = outputs[t] = opened[:, 2 * UNITS :] * shown
        if keep is not None:
            keep.append((joined, opened, new, before, shown))
    return outputs


def lstm_slopes(slopes: np.ndarray, gates: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss by the inputs and by ``gates``, from those by the outputs."""
    by_gates = np.zeros_like(gates)
    by_inputs = np.empty((*slopes.shape[:2], len(gates) - UNITS - 1))
    by_output = by_state = np.zeros(slopes.shape[1:])
    for t in reversed(range(len(slopes))):
        joined, opened, new, before, shown = kept[t]
        enter, hold, show = np.split(opened, 3, axis=1)
        by_output = by_output + slopes[t]
        by_state = by_state + by_output * show * (1 - shown**2)
        by_opened = np.hstack([by_state * new, by_state * before, by_output * shown]) * opened * (1 - opened)
        by_raw = np.hstack([by_opened, by_state * enter * (1 - new**2)])
        by_gates += joined.T @ by_raw
        by_joined = by_raw @ gates.T
        by_inputs[t] = by_joined[:, : -UNITS - 1]
        by_output, by_state = by_joined[:, -UNITS - 1 : -1], by_state * hold
    return by_inputs, by_gates


@dataclass
class Pages:
    """Described pages side by side: a step is a block, and shorter pages have empty steps at their end."""

    counts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, described: list[tuple[list[np.ndarray], np.ndarray]]) -> Pages:
        rows = [part for parts, _ in described for part in parts]
        counts = np.array([len(measures) for _, measures in described])
        starts = np.cumsum([0, *map(len, rows)])
        return cls(counts, np.concatenate(rows), starts, np.concatenate([measures for _, measures in described]))

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Page, step, and step from the end, of each block."""
        page = np.repeat(np.arange(len(self.counts)), self.counts)
        step = np.arange(len(page)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        return page, step, self.counts[page] - 1 - step


@dataclass
class BlockLabeller:
    """The vectors of hashed names, the gates of both passes, and the weights that join them."""

    table: np.ndarray
    onward: np.ndarray
    backward: np.ndarray
    join: np.ndarray

    def _inputs(self, pages: Pages) -> np.ndarray:
        means = np.add.reduceat(self.table[pages.rows], pages.starts[:-1], axis=0) / np.diff(pages.starts)[:, None]
        return np.hstack([means.reshape(-1, 2 * WIDTH), pages.measures])

    def _passes(self, pages: Pages, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        page, step, back = pages.places()
        inputs, outputs = self._inputs(pages), []
        for side, (order, gates) in enumerate(((step, self.onward), (back, self.backward))):
            padded = np.zeros((pages.counts.max(), len(pages.counts), inputs.shape[1]))
            padded[order, page] = inputs
            outputs.append(run_lstm(padded, gates, keep and keep[side])[order, page])
        joined = np.hstack([*outputs, np.ones((len(page), 1))])
        return joined, _sigmoid(joined @ self.join)

    def score(self, pages: Pages) -> np.ndarray:
        """How likely each block belongs to the main text."""
        return self._passes(pages)[1]

    def slopes(self, pages: Pages, wanted: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss by the parameters."""
        keep: tuple[list, list] = ([], [])
        joined, score = self._passes(pages, keep)
        error = (score - wanted) / len(wanted)
        page, step, back = pages.places()
        by_inputs, by_gates = np.zeros((len(page), 2 * WIDTH + MEASURES)), []
        for side, (order, gates) in enumerate(((step, self.onward), (back, self.backward))):
            by_outputs = np.zeros((pages.counts.max(), len(pages.counts), UNITS))
            by_outputs[order, page] = error[:, None] * self.join[side * UNITS : (side + 1) * UNITS]
            by_padded, by_gate = lstm_slopes(by_outputs, gates, keep[side])
            by_inputs += by_padded[order, page]
            by_gates.append(by_gate)
        sizes = np.diff(pages.starts)
        by_rows = np.repeat(by_inputs[:, : 2 * WIDTH].reshape(-1, WIDTH) / sizes[:, None], sizes, axis=0)
        by_table = np.stack([np.bincount(pages.rows, column, ROWS) for column in by_rows.T], axis=1)
        return [by_table, *by_gates, joined.T @ error]


@lru_cache(maxsize=1)
def fit_labeller(pages: int = 2400, rounds: int = 6, batch: int = 40, rate: float = 0.015, decay: float = 1e-5, seed: int = 1) -> BlockLabeller:
    """A labeller fitted on ``pages`` invented pages, by ever smaller steps that adapt to each parameter."""
    rng = np.random.default_rng(seed)
    made = []
    for number in range(pages):
        blocks = page_blocks(invented_page(number))
        wanted = np.array([MAIN in block.text for block in blocks], float)
        made.append((describe([Block(block.text.replace(MAIN, ""), block.path, block.linked) for block in blocks]), wanted))
    columns = 2 * WIDTH + MEASURES + UNITS + 1
    values = [rng.normal(0, 0.1, (ROWS, WIDTH)), *rng.normal(0, 0.15, (2, columns, 4 * UNITS)), rng.normal(0, 0.1, 2 * UNITS + 1)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    steps, last = 0, rounds * -(-pages // batch)
    for _ in range(rounds):
        # pages of like length go together, so few steps are empty
        order = np.argsort([len(wanted) + rng.random() * 8 for _, wanted in made])
        for number in rng.permutation(-(-pages // batch)):
            chosen = [made[i] for i in order[number * batch : (number + 1) * batch]]
            steps += 1
            slopes = BlockLabeller(*values).slopes(Pages.of([d for d, _ in chosen]), np.concatenate([w for _, w in chosen]))
            slopes[0] += decay * values[0]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope**2
                values[i] = values[i] - rate * (1 - steps / (last + 1)) * (first[i] / (1 - 0.9**steps)) / (np.sqrt(second[i] / (1 - 0.99**steps)) + 1e-6)
    return BlockLabeller(*values)


def main_texts(pages: list[str], labeller: BlockLabeller, most_steps: int = 1 << 14) -> list[str]:
    """The main text of each page. Pages of like length are labelled together, ``most_steps`` blocks at a time or a single page."""
    parsed = [page_blocks(html) for html in pages]
    texts = [""] * len(pages)
    group: list[int] = []
    order = sorted((i for i, blocks in enumerate(parsed) if blocks), key=lambda i: len(parsed[i]))
    for place, i in enumerate(order):
        group.append(i)
        if place + 1 == len(order) or len(parsed[order[place + 1]]) * (len(group) + 1) > most_steps:
            scores = iter(labeller.score(Pages.of([describe(parsed[j]) for j in group])))
            for j in group:
                texts[j] = "\n\n".join([block.text for block in parsed[j] if next(scores) >= 0.5])
            group = []
    return texts


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    ``text`` has the blocks of the main text in page order, parted by an empty
    line, each with its white space as single blanks. It is empty for a null or
    empty page and for one without main text. Repeated rows and null ids are
    kept; other columns are ignored.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(fit_labeller())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = main_texts([html.as_py() or "" for html in part.column(2)], labeller.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string")
