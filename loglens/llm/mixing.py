"""Mixing of sources to target weights by hash thresholds.

Every row has a fixed hash, and a source's budget is met by the rows whose
hash lies below a threshold. The threshold is found from sums of sizes by
source and hash bucket: the bucket in which the budget ends is divided into
finer buckets, and only its rows are summed again. The rows are then filtered
by comparison, without sorting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn, by the code points of ``source``, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``sources (source, source_size, weight)`` with ``target``.

    The targets share the sum of all sizes by weight. None is above
    ``max_repeats`` times its source's size; what a source can't take is
    shared among the others by weight. With the sources in the order in which
    they reach that limit, the common share per unit of weight is the largest
    that any prefix of limited sources leaves for the rest.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weighed = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    share = (F.sum("source_size").over(everything) - spent) / (F.sum("weight").over(everything) - weighed)
    shares = sources.withColumn("share", share)
    most = F.max("share").over(everything)
    return shares.withColumn("target", F.least(limit, F.col("weight") * most)).drop("share")


def hash_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the rule by which each source's rows are taken.

    ``rows`` has ``source, size, hash``. Every row is taken ``repeats`` times;
    rows whose hash prefix is below ``edge`` once more. The rows at the edge,
    as a rule a single one, hold ``held`` words and share the last ``need``.
    """
    bits = BUCKET_BITS * LEVELS
    whole = F.round("target").cast("long")
    repeats = F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(0).cast("long")
    goals = targets.withColumn("repeats", repeats).withColumn("need", whole - F.col("repeats") * F.col("source_size"))
    edge = goals.select(F.col("source").alias("of"), "need", F.lit(0).cast("long").alias("edge"))
    for level in range(1, LEVELS + 1):
        inside = F.shiftright(hash_prefix(), bits - BUCKET_BITS * (level - 1)) == F.col("edge")
        sums = (
            rows.select("source", "size", "hash")
            .join(edge, F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy("of", F.shiftright(hash_prefix(), bits - BUCKET_BITS * level).alias("bucket"))
            .agg(F.sum("size").alias("held"), F.first("need").alias("need"))
        )
        until = F.sum("held").over(Window.partitionBy("of").orderBy("bucket"))
        edge = (
            sums.withColumn("until", until)
            .where("until - held <= need and need < until")
            .select("of", F.expr("need - until + held").alias("need"), F.col("bucket").alias("edge"), "held")
        )
        edge = materialize(edge, "thresholds")
    goals = goals.drop("need").join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
    return goals.drop("of").withColumnRenamed("source", "of")


def hash_prefix() -> Column:
    """The leading bits of ``hash`` that thresholds are made of."""
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * LEVELS)


def take_by_hash(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's threshold and ``taken``, the words taken of each."""
    part = (
        F.when(hash_prefix() < F.col("edge"), F.col("size"))
        .when(hash_prefix() == F.col("edge"), F.floor(F.col("size") * F.col("need") / F.col("held")))
        .otherwise(0)
    )
    return rows.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "taken", (F.col("repeats") * F.col("size") + part).cast("long")
    )


def _mixed(rows: DataFrame, sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(repeating_weights(sources, weights), max_repeats), "targets")
    return take_by_hash(rows, materialize(hash_thresholds(sizes, targets), "thresholds"))


def _sized(docs: DataFrame, row: Column, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        row.alias("row"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"),
    )


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``doc_id, size, source, source_size, weight, target, taken`` for every row of ``docs``.

    ``size`` counts words, none for a null text; ``taken`` is how many words
    the mix takes of the row, repeats counted. A null source is a source of
    its own. The choice depends on ids and texts alone, so reruns agree;
    repeated rows are taken alike. Other columns are ignored.
    """
    rows = materialize(_sized(docs, F.col(id_col), id_col, text_col, source_col), "sizes")
    mixed = _mixed(rows, rows, weights, max_repeats).withColumnRenamed("row", "doc_id")
    return mixed.select("doc_id", "size", "source", "source_size", "weight", "target", "taken")


def resample_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    Documents occur as often as the mix takes them, and always whole: the one
    at its source's threshold stays if that comes nearer to the target than
    leaving it out. Rows with equal ids and texts are taken alike. Documents
    without words, or of which nothing is taken, are left out.
    """
    rows = _sized(docs, F.struct("*"), id_col, text_col, source_col)
    mixed = _mixed(rows, materialize(rows.drop("row"), "sizes"), weights, max_repeats).where("size > 0")
    once_more = (hash_prefix() < F.col("edge")) | ((hash_prefix() == F.col("edge")) & (2 * F.col("need") >= F.col("held")))
    times = F.col("repeats") + F.coalesce(once_more, F.lit(False)).cast("long")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")
