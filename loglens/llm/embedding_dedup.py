"""Near-duplicate embeddings by a forest of random-projection trees.

Equal vectors are folded first. Every tree starts with one cell for each label
and splits its cells by the projection on a random direction, at the sparsest
of the inner quantiles; vectors close to the cut go to both sides. Cells small
enough, or too dense to be cut, are leaves. Within the leaves all vectors are
compared, in blocks of bounded size. Two vectors may share several leaves;
their link counts only in the first of them. What a leaf sends back are the
number of links of each vector and a tree that spans its links, which are then
united into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import smallest_reachable
from loglens.llm.vectors import to_matrix, usable
from loglens.plans.workspace import materialize

QUANTILES = [0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]


def _walks(points: DataFrame, trees: int, depth: int) -> DataFrame:
    """``node, cell, walk`` for each point and tree: its projections on the directions of the tree's levels."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = None
        for batch in batches:
            vectors = to_matrix(batch.column(2))
            if not len(vectors):
                continue
            if axes is None:
                axes = np.random.default_rng(5).standard_normal((vectors.shape[1], trees * depth))
                axes /= np.linalg.norm(axes, axis=0)
            walks = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes).astype(np.float32)
            for tree in range(trees):
                steps = np.ascontiguousarray(walks[:, tree * depth : (tree + 1) * depth])
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": batch.column(0),
                        "label": batch.column(1),
                        "tree": pa.array(np.full(len(steps), tree, np.int32)),
                        "walk": pa.ListArray.from_arrays(np.arange(len(steps) + 1, dtype=np.int32) * depth, steps.ravel()),
                    }
                )

    rows = points.select("node", F.col("label").cast("string").alias("label"), "vector")
    walks = rows.mapInArrow(project, "node long, label string, tree int, walk array<float>")
    return walks.select("node", F.xxhash64("tree", "label").alias("cell"), "walk")


def parted_share(most: int, leaf_rows: int, least_cosine: float) -> float:
    """The expected share of pairs at ``least_cosine`` that one tree parts, in a label of ``most`` vectors.

    A cut parts two vectors if their projections lie on either side of it and
    more than two margins, one usual distance, apart. For normal projections
    that has a chance of 0.067 times that distance over the spread of all
    vectors. Vectors near a cut go to both sides, which makes for more cuts.
    """
    apart = math.sqrt(2 - 2 * least_cosine)
    one_side = min(0.9, 0.5 + 0.2 * apart)
    cuts = max(0.0, math.log(max(1, most) / leaf_rows) / -math.log(one_side))
    return 1 - (1 - min(0.5, 0.067 * apart)) ** cuts


def trees_needed(most: int, leaf_rows: int, least_cosine: float, misses: float) -> int:
    """Trees, five at least, that together part a share of at most ``misses`` of the pairs at ``least_cosine``."""
    parted = parted_share(most, leaf_rows, least_cosine)
    return max(5, math.ceil(math.log(misses) / math.log(parted))) if parted else 5


def grow_leaves(points: DataFrame, most: int, trees: int, leaf_rows: int, margin: float) -> DataFrame:
    """``node, leaf, size`` for the leaves that each of ``points (node, label, vector)`` falls into.

    ``most`` is the size of the largest label.
    """
    depth = max(1, math.ceil(1.5 * math.log2(max(2, most / leaf_rows))) + 2)
    rows, leaves = materialize(_walks(points, trees, depth), "cells"), None
    for level in range(depth + 1):
        place = F.col("walk")[min(level, depth - 1)]
        cells = rows.groupBy("cell").agg(F.count("*").alias("size"), F.percentile_approx(place, QUANTILES, 1000).alias("q"))
        gaps = F.transform(F.sequence(F.lit(1), F.lit(len(QUANTILES) - 2)), lambda i: F.struct((F.col("q")[i + 1] - F.col("q")[i - 1]).alias("gap"), F.col("q")[i].alias("cut")))
        cells = cells.select(F.col("cell").alias("of"), "size", F.array_max(gaps).alias("best"))
        final = (F.col("size") <= leaf_rows) | (F.col("best.gap") < 2 * margin) | F.lit(level == depth)
        rows = rows.join(cells, F.col("cell") == F.col("of")).withColumn("final", final)
        sides = F.array(
            F.when(F.col("final"), F.col("cell")),
            F.when(~F.col("final") & (place <= F.col("best.cut") + margin), F.xxhash64("cell", F.lit(0))),
            F.when(~F.col("final") & (place > F.col("best.cut") - margin), F.xxhash64("cell", F.lit(1))),
        )
        rows = materialize(rows.select("node", F.explode(F.array_compact(sides)).alias("cell"), "walk", "size", "final"), "cells")
        ended = rows.where("final").select("node", F.col("cell").alias("leaf"), "size")
        leaves = ended if leaves is None else leaves.unionByName(ended)
        rows = rows.where("not final").select("node", "cell", "walk")
        if rows.isEmpty():
            break
    return leaves


def compare_block(table: pa.Table, leaf: int, first: int, second: int, least: float) -> pa.Table:
    """Links between block ``first`` and block ``second`` of a leaf that count in this leaf.

    Returns ``node, links, root``: the copies linked to each node, and a node
    that it is connected with.
    """
    vectors = to_matrix(table["vector"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nodes, block, copies = table["node"].to_numpy(), table["block"].to_numpy(), table["copies"].to_numpy().astype(float)
    others = table["leaves"].combine_chunks()
    owner = np.repeat(np.arange(len(nodes)), np.diff(others.offsets.to_numpy()))
    codes = others.values.to_numpy()[others.offsets[0].as_py() :]
    earlier = codes < leaf
    names, code = np.unique(codes[earlier], return_inverse=True)
    member = np.zeros((len(nodes), len(names)), np.float32)
    member[owner[earlier], code] = 1

    a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
    links, root = np.zeros(len(nodes)), np.arange(len(nodes))
    for at in range(0, len(a), 256):
        strip = a[at : at + 256]
        linked = vectors[strip] @ vectors[b].T >= least
        if first == second:
            linked &= strip[:, None] < b[None, :]
        if not linked.any():
            continue
        linked &= member[strip] @ member[b].T == 0
        links[strip] += linked @ copies[b]
        links[b] += copies[strip] @ linked
        for i in np.flatnonzero(linked.any(axis=1)):
            met = np.append(root[b[linked[i]]], root[strip[i]])
            if (met != met[0]).any():
                root[np.isin(root, met)] = met.min()
    some = np.flatnonzero(links)
    return pa.table({"node": nodes[some], "links": links[some].astype(np.int64), "root": nodes[root[some]]})


def group_near_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    trees: int | None = None,
    leaf_rows: int = 1500,
    block_rows: int = 3000,
    misses: float = 1e-6,
) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors``.

    Vectors link when their labels are equal and not null and their cosine is
    at least ``least_cosine``. ``n_links`` counts the other rows linked
    directly; ``component_id`` is the smallest id reachable by links. Vectors
    that are null, zero or not finite, and rows without a label, link with
    nothing. Repeated rows count as vectors of their own; other columns are
    ignored. The number of ``trees`` follows from the largest label unless given,
    so that the expected share of missed links stays below ``misses`` at any size.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")
    )
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull()
    folded = rows.where(takes_part).groupBy("label", "vector").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    points = materialize(folded.withColumn("node", F.monotonically_increasing_id()), "points")

    sample = points.select(F.size("vector").alias("n")).first()
    # the usual distance between the projections of two vectors that just link
    margin = 0.5 * math.sqrt(2 - 2 * least_cosine) / math.sqrt(sample["n"] if sample else 1)
    most = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    trees = trees or trees_needed(most, leaf_rows, least_cosine, misses)
    leaves = grow_leaves(points, most, trees, leaf_rows, margin)
    leaves = materialize(leaves, "leaves")
    per_node = leaves.groupBy("node").agg(F.collect_set("leaf").alias("leaves"))
    parts = F.ceil(F.col("size") / block_rows).cast("int")
    blocks = (
        leaves.join(per_node, "node")
        .join(points.select("node", "vector", "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return compare_block(table, *(k.as_py() for k in key), least_cosine)

    found = materialize(
        blocks.groupBy("leaf", "first", "second").applyInArrow(compare, "node long, links long, root long"), "near-vectors"
    )
    links = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    edges = found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    groups = smallest_reachable(points.select("node", "least_id"), edges)
    groups = groups.join(links, F.col("node") == F.col("linked"), "left").select("node", "component_id", "links")
    known = points.join(groups, "node").select(
        F.col("label").alias("known_label"), F.col("vector").alias("known"), "component_id", "copies", "links"
    )
    return rows.join(known, (F.col("label") == F.col("known_label")) & (F.col("vector") == F.col("known")), "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
