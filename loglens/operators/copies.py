"""Log files whose content also lies in another file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize


def copied_files(lines: DataFrame, least: float = 0.8) -> DataFrame:
    """``file, found_in, lines, shared`` for ``lines (file, line)``: files of which ``found_in`` holds at least ``least``.

    A file's content is the set of its lines; ``lines`` counts them, and
    ``shared`` those that ``found_in`` has too. Null lines are left out.

    Files are not compared with each other. If a file lies in another one, at
    most ``1 - least`` of its lines can be missing there, so among slightly
    more lines than that one must be shared. The rarest lines of the corpus are
    taken for this, which few other files hold; only files that meet there are
    compared line by line. Files of equal content are compared once. Lines are
    represented by 128-bit digests.

    Most log lines stand in one file alone. They count towards the size of their
    file but can't be shared, so only lines of several files are kept for the
    comparison. A file with too few of those lies in no other one.
    """
    content = materialize(lines.where("line is not null").select("file", F.unhex(F.md5("line")).alias("line")).distinct(), "file-lines")
    halves = [F.xxhash64("line"), F.xxhash64(F.lit(1), "line")]
    prints = content.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), *[F.bit_xor(h).alias(f"print_{i}") for i, h in enumerate(halves)])
    group = Window.partitionBy("lines", "print_0", "print_1")
    files = materialize(prints.withColumn("like", F.min("file").over(group)).select("file", "lines", "like"), "files")
    different = files.where("file = like").select("file", "lines")
    content = content.join(different.select("file"), "file", "left_semi")

    several = content.groupBy("line").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = materialize(content.join(several, "line"), "held-lines")
    commonest_first = Window.partitionBy("file").orderBy(F.desc("holders")).rowsBetween(Window.unboundedPreceding, 0)
    until = held.groupBy("file", "holders").agg(F.count(F.lit(1)).alias("n")).withColumn("until", F.sum("n").over(commonest_first))
    enough = F.col("until") >= F.ceil(F.col("lines") * least)
    telling = until.join(different, "file").where(enough).groupBy("file").agg(F.max("holders").alias("most"))
    telling = held.join(telling, "file").where("holders <= most").select("file", "line")
    held = held.select("file", "line")
    pairs = telling.join(held.withColumnRenamed("file", "other"), "line").where("file <> other").select("file", "other").distinct()

    shared = materialize(pairs, "file-pairs").join(held, "file").join(held.withColumnRenamed("file", "other"), ["other", "line"])
    shared = shared.groupBy("file", "other").agg(F.count(F.lit(1)).alias("shared")).join(different, "file")
    found = shared.where(F.col("shared") >= F.col("lines") * least).select("file", "other", "lines", "shared")
    alike = different.select("file", F.col("file").alias("other"), "lines", F.col("lines").alias("shared"))
    members = files.select(F.col("file").alias("member"), F.col("like").alias("file"))
    others = files.select(F.col("file").alias("found_in"), F.col("like").alias("other"))
    rows = found.unionByName(alike).join(members, "file").join(others, "other").where("member <> found_in")
    return rows.select(F.col("member").alias("file"), "found_in", "lines", "shared")
