"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and one shorter
first piece. Every round deals the open pieces out to tasks of bounded size,
each of which packs its share best-fit, longest first. Bins that are nearly full,
or that no open bin fits into, are done; the others return in the next round as items of their own, so that what
is left is merged by ever fewer tasks until one task has seen all that can
still be joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.byte_bpe import load_bpe, tokenizer_spec
from loglens.llm.token_counts import encode_spliced
from loglens.plans.workspace import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """The pieces of every document: its ids, then ``end_id``, cut to at most ``capacity``.

    A null text is an empty one and gives a piece of one id.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode_spliced(text.as_py() or "", bpe), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (low, high) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, low, high - low, zlib.crc32(ids[low:high].tobytes())))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each item, taken in the given order, and the fill of each bin.

    An item goes to the bin with the least room that still holds it.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r places left
    bins, offsets, fills = [], [], []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(fills)
            fills.append(0)
        bins.append(at)
        offsets.append(fills[at])
        fills[at] += length
        if room > length:
            open_bins[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins, offsets, fills


def pack_pieces(pieces: DataFrame, capacity: int = 1024, full: float = 0.995, items_per_task: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence is longer than ``capacity``.

    ``pieces`` needs ``length``, from 1 to ``capacity``; its other columns are
    kept. A bin is done once it is ``full`` or has no room for the smallest open
    one. The others go on to the next round, until one task has packed them all.
    """

    def pack(level: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items = pd.concat([pd.DataFrame({"unit": [], "length": []}, dtype="int64"), *batches])
            items = items.sort_values(["length", "unit"], ascending=[False, True])
            bins, offsets, fills = best_fit(items["length"].tolist(), capacity)
            first = (level << 56) | (TaskContext.get().partitionId() << 32)
            yield pd.DataFrame(
                {"unit": items["unit"], "next": np.array(bins, np.int64) + first, "shift": offsets, "fill": np.array(fills, np.int64)[bins]}
            )

        return run

    members = pieces.withColumn("unit", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    members = materialize(members, "pieces")
    is_full = F.col("length") >= capacity
    done = members.where(is_full).select(*pieces.columns, F.col("unit").alias("sequence_id"), "offset")
    members = members.where(~is_full)
    open_units, level, parts = members.select("unit", "length"), 1, 0
    left = open_units.count()
    while left:
        parts = -(-left // items_per_task)
        placed = materialize(
            open_units.repartition(parts, "unit").mapInPandas(pack(level), "unit long, next long, shift long, fill long"),
            "placed",
        )
        members = materialize(
            members.join(placed, "unit").select(
                *pieces.columns, F.col("next").alias("unit"), (F.col("offset") + F.col("shift")).alias("offset"), "fill"
            ),
            "pieces",
        )
        least = placed.agg(F.min("fill")).first()[0]
        finished = F.lit(parts == 1) | (F.col("fill") >= full * capacity) | (F.col("fill") > capacity - least)
        done = done.unionByName(members.where(finished).select(*pieces.columns, F.col("unit").alias("sequence_id"), "offset"))
        if parts == 1:
            break
        open_units = placed.where(~finished).select(F.col("next").alias("unit"), F.col("fill").alias("length")).distinct()
        members, left, level = members.where(~finished).drop("fill"), open_units.count(), level + 1
    return done


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place: :func:`cut_documents`, then :func:`pack_pieces`.

    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    return pack_pieces(cut_documents(docs, capacity, tokenizer_path=tokenizer_path), capacity)
