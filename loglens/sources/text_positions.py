"""Text logs with the byte position of every line."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize

BROADCAST_SPLITS = 1_000_000
# Bytes of text that are cut into lines at once.
_PIECE = 8 << 20
_MARK = b"\xef\xbb\xbf"
# Endings by which Spark's reader decompresses files.
_COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of ``path, file, start, value`` rows in file order, with their place after the split's first line.

    A value ends at a line feed. Carriage returns inside it end lines too; one
    at its end forms a single line end with the line feed.
    """
    current, at = None, 0
    for batch in batches:
        paths, starts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_numpy()
        same = (paths[1:] == paths[:-1]) & (starts[1:] == starts[:-1])
        for low, high in zip([0, *np.flatnonzero(~same) + 1], [*np.flatnonzero(~same) + 1, len(batch)]):
            if low == high:
                continue
            if (paths[low], starts[low]) != current:
                current, at = (paths[low], starts[low]), 0
            part = batch.slice(low, high - low)
            pieces = pc.split_pattern(part.column(3), "\r")
            counts = pc.list_value_length(pieces).to_numpy()
            lines = pieces.flatten()
            sizes = pc.binary_length(lines).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes + 1)  # every piece is followed by one byte that ends it
            last = np.zeros(len(lines), bool)
            last[np.cumsum(counts) - 1] = np.asarray(counts) > 1
            kept = pa.array(np.flatnonzero(~(last & (sizes == 0))))
            row = pa.array(np.repeat(np.arange(len(part)), counts)).take(kept)
            offsets = pa.array(at + ends - sizes - 1).take(kept)
            columns = [*(part.column(i).take(row) for i in range(3)), offsets, lines.take(kept)]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "file", "start", "place", "line"])
            at += int(ends[-1])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which gzipped files begin with a byte order mark."""
    for batch in batches:
        starts = [zlib.decompressobj(wbits=31).decompress(content.as_buffer(), 3) == _MARK for content in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.bool_())], names=["path", "marked"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bool, bytes]]:
    """``name, place, marked, text`` of ``name, content`` rows; a long text comes in several pieces, cut at line feeds."""
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = io.BytesIO(content.as_buffer())
            with gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw as file:
                text = file.read(_PIECE) + file.readline()
                marked, place = text.startswith(_MARK), 0
                text = text.removeprefix(_MARK)
                while text:
                    yield name, place, marked, text
                    place += len(text)
                    text = file.read(_PIECE) + file.readline()


def _cut(pieces: list[tuple[str, int, bool, bytes]]) -> pa.RecordBatch:
    """The lines of some pieces: ``file, byte_offset, line``."""
    names, places, marked, texts = zip(*pieces)
    text = b"".join(texts)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    code = np.frombuffer(text, np.uint8)
    first = np.empty(len(code), bool)
    first[1:] = (code[:-1] == ord("\n")) | ((code[:-1] == ord("\r")) & (code[1:] != ord("\n")))
    first[starts] = True
    begins = np.flatnonzero(first)
    ends = pa.py_buffer(np.append(begins, len(code)).astype(np.int32))
    lines = pc.ascii_rtrim(pa.StringArray.from_buffers(len(begins), ends, pa.py_buffer(text)), "\r\n")
    piece = np.searchsorted(starts, begins, "right") - 1
    place = begins - starts[piece] + np.array(places)[piece]
    offsets = place + np.where(place > 0, len(_MARK) * np.array(marked)[piece], 0)
    return pa.RecordBatch.from_arrays([pa.array(names).take(pa.array(piece)), pa.array(offsets), lines], names=["file", "byte_offset", "line"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line of ``name, content`` rows with its file and byte position."""
    held, size = [], 0
    for piece in _pieces(batches):
        held.append(piece)
        size += len(piece[-1])
        if size >= _PIECE:
            yield _cut(held)
            held, size = [], 0
    if held:
        yield _cut(held)


def _read_whole(contents: DataFrame) -> DataFrame:
    """The lines of small files, each opened once.

    Spark plans a small file as if it were 4 MB larger, which gives a task 32 files
    at most. Tasks that take 16 times as many cost far less to start.
    """
    files = contents.select(F.col("_metadata.file_name"), "content")
    planned = files.rdd.getNumPartitions()
    tasks = max(planned // 16, min(planned, contents.sparkSession.sparkContext.defaultParallelism), 1)
    return files.coalesce(tasks).mapInArrow(_whole, "file string, byte_offset long, line string")


def read_positioned_text(spark: SparkSession, path: str | list[str], whole_up_to: int = 0) -> DataFrame:
    """Every line of a log folder, file or glob: ``file, byte_offset, line``.

    ``file`` is the file's name and ``byte_offset`` the position of the line's
    first byte in the uncompressed file. A line ends at a line feed, a carriage
    return or both. Names that start with ``_`` or ``.`` and subfolders are
    skipped, and compressed files are read by their extension. A byte order
    mark at the start of a file is left out of the line but counts in positions.

    Spark reads a large file in splits, each by a task of its own. A first pass
    adds up the bytes of every split; the second one numbers the lines within
    their split and adds what the splits before it hold. The first pass runs at
    once, so that the number of splits is known: up to ``BROADCAST_SPLITS`` of them
    (128 TB in splits of 128 MB) go to every task, and no text is shuffled. Spark
    cuts inputs smaller than that for each core by the number of cores. If it
    changes between the passes, a split may be unknown, and the job fails rather
    than lose lines; read the folder again then.

    Spark's reader drops the mark unseen. A file that is longer than its lines
    had one; gzipped files do not tell their length, so their beginning is
    looked at, for which a task holds one compressed file (2 GB at most). Marks
    in files compressed in other ways are not counted.

    For folders of very many small files, opening them takes most of the time.
    Plain and gzipped files of up to ``whole_up_to`` bytes are therefore read whole
    and opened once, not once for each pass. Choose a few MB at most: a task
    holds such files in memory. No file may grow beyond that size meanwhile.
    """
    contents = spark.read.format("binaryFile").load(path)
    if not whole_up_to:
        return _read_in_splits(spark.read.option("lineSep", "\n").text(path), contents)
    name = F.col("_metadata.file_name")
    whole = (F.col("_metadata.file_size") <= whole_up_to) & (name.endswith(".gz") | ~name.rlike(_COMPRESSED))
    lines, rest = _read_whole(contents.where(whole)), contents.where(~whole)
    if rest.select("path").isEmpty():
        return lines
    return lines.unionByName(_read_in_splits(spark.read.option("lineSep", "\n").text(path).where(~whole), rest))


def _read_in_splits(rows: DataFrame, contents: DataFrame) -> DataFrame:
    """The lines of text files by two passes over their splits; ``contents`` are the same files as binary ones."""
    meta = [F.col(f"_metadata.{name}") for name in ("file_path", "file_name", "file_block_start", "file_size")]
    placed = rows.select(meta[0].alias("path"), meta[1].alias("file"), meta[2].alias("start"), "value")
    placed = placed.mapInArrow(_place, "path string, file string, start long, place long, line string")

    sizes = rows.groupBy(meta[0].alias("path"), meta[2].alias("start"), meta[3].alias("file_size"))
    sizes = sizes.agg(F.sum(F.octet_length("value") + 1).alias("size"))
    of_file = Window.partitionBy("path")
    before = F.sum("size").over(of_file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("path", "start", F.coalesce(before, F.lit(0)).alias("base"), (F.col("file_size") - F.sum("size").over(of_file)).alias("rest"))
    gzipped = contents.where(meta[1].endswith(".gz")).select(meta[0].alias("path"), "content")
    gzipped = gzipped.mapInArrow(_marked, "path string, marked boolean")
    # the last line may lack its line feed, so a rest of 2 also stands for the 3 bytes of a mark
    marked = F.when(~F.col("path").rlike(_COMPRESSED), F.col("rest") >= 2)
    splits = sizes.join(gzipped, "path", "left").select("path", "start", "base", F.coalesce("marked", marked, F.lit(False)).alias("marked"))
    splits = materialize(splits, "text-splits")
    if splits.count() <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)

    unknown = F.raise_error(F.concat(F.lit("file was split anew while it was read: "), F.col("path"))).cast("long")
    place = F.coalesce("base", unknown) + F.col("place")
    offset = F.when(F.col("marked") & (place > 0), place + len(_MARK)).otherwise(place)
    return placed.join(splits, ["path", "start"], "left").select("file", offset.alias("byte_offset"), "line")
