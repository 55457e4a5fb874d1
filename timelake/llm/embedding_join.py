"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart: epsilon.
Turning all vectors to their principal axes keeps distances and puts most of
them into the leading dimensions.  There, vectors are sorted by the cells of a
grid of width epsilon and cut into blocks.  Two blocks are compared only if the
boxes around them are within epsilon; they are then halved again and again, and
halves too far apart are skipped.  What remains is compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timelake.llm.components import connected_components, join_labels
from timelake.llm.vectors import all_finite, matrix
from timelake.workspace import scratch

#: Principal dimensions that the grid has.
LEADING = 6
#: How many of them have their cells in the key that blocks are joined on.
JOINED = 3
BLOCK = 512
#: Intervals up to this length are compared in full.
LEAF = 64


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; first by their largest component, so squares neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def second_moments(width: int):
    """Arrow batches of (vector) to the sums of products of the components of their unit vectors."""
    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = unit(matrix(batch.column("vector"), width))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "total"])
    return run


def grid_cells(axes: np.ndarray, epsilon: float):
    """Arrow batches of (label, vector, node, copies) with the grid cells of each unit vector added."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(unit(matrix(batch.column("vector"), len(axes))) @ axes / epsilon).astype(np.int32)
                columns = [batch.column(name) for name in ("label", "vector", "node", "copies")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cells.tolist(), pa.list_(pa.int32()))],
                                                 ["label", "vector", "node", "copies", "cells"])
    return run


def make_blocks(axes: np.ndarray, size: int):
    """Arrow batches sorted by label and cells to blocks of neighbours with the box around them."""
    def block(rows: list[tuple]) -> tuple:
        rows = sorted(rows, key=lambda row: row[4])
        units = unit(matrix([row[1] for row in rows], len(axes)))
        leading = units @ axes
        return (rows[0][0], rows[0][2], np.array([r[2] for r in rows]).tobytes(), np.array([r[3] for r in rows]).tobytes(),
                units.tobytes(), leading.min(axis=0).tolist(), leading.max(axis=0).tolist())

    def run(batches):
        held: list[tuple] = []
        for batch in batches:
            made = []
            for row in zip(*(batch.column(n).to_pylist() for n in ("label", "vector", "node", "copies", "cells"))):
                if held and (len(held) == size or held[-1][0] != row[0]):
                    made.append(block(held))
                    held = []
                held.append(row)
            if made:
                yield as_batch(made)
        if held:
            yield as_batch([block(held)])

    def as_batch(made: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        names = ["label", "block", "nodes", "copies", "units", "low", "high"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names)
    return run


def near_intervals(left: np.ndarray, right: np.ndarray, epsilon: float, same: bool):
    """Pairs of intervals (start, end, start, end) of two sorted sequences that may hold vectors within epsilon."""
    waiting = [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        if same and c > a:
            continue  # the mirrored pair covers it
        one, other = left[a:b], right[c:d]
        gap = np.maximum(0, np.maximum(one.min(axis=0) - other.max(axis=0), other.min(axis=0) - one.max(axis=0)))
        if (gap * gap).sum() > epsilon * epsilon * (1 + 1e-9):
            continue
        if b - a <= LEAF and d - c <= LEAF:
            yield a, b, c, d
            continue
        firsts = [(a, b)] if b - a <= LEAF else [(a, (a + b) // 2), ((a + b) // 2, b)]
        seconds = [(c, d)] if d - c <= LEAF else [(c, (c + d) // 2), ((c + d) // 2, d)]
        waiting += [(*x, *y) for x in firsts for y in seconds]


def join_blocks(axes: np.ndarray, min_cosine: float, epsilon: float):
    """Arrow batches of block pairs to (node, links, root): vectors linked to each node, and a node it connects to."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                same = row["left"]["block"] == row["right"]["block"]
                nodes, copies, units = zip(*((
                    np.frombuffer(side["nodes"], np.int64), np.frombuffer(side["copies"], np.int64),
                    np.frombuffer(side["units"]).reshape(-1, len(axes))) for side in (row["left"], row["right"])))
                size = len(nodes[0])
                links = [np.zeros(len(n), dtype=np.int64) for n in nodes]
                order = np.argsort(np.concatenate(nodes[: 2 - same]), kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                labels = np.arange(len(order))
                for a, b, c, d in near_intervals(units[0] @ axes, units[1] @ axes, epsilon, same):
                    near = units[0][a:b] @ units[1][c:d].T >= min_cosine
                    if same and a == c:
                        np.fill_diagonal(near, False)
                    first, second = np.nonzero(near)
                    links[0][a:b] += near @ copies[1][c:d]
                    if not same or a != c:
                        links[1][c:d] += copies[0][a:b] @ near
                    labels = join_labels(labels, place[first + a], place[second + c + (0 if same else size)])
                every = np.concatenate(nodes[: 2 - same])
                counts = links[0] + links[1] if same else np.concatenate(links)
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every[some]), pa.array(counts[some]), pa.array(every[order[labels[place[some]]]])],
                    ["node", "links", "root"])
    return run


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each vector: ``id``, ``n_links`` and ``component_id``.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``min_cosine`` (above 0).  Vectors that are NULL, empty, zero or hold NULL or
    non-finite components, and those without a label, link with nothing.
    ``component_id`` is the smallest id that links lead to, its own included.
    Shorter vectors count as filled up with zeros.  Ids are longs and unique.
    """
    spark = vectors.sparkSession
    epsilon = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    rows = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[label_column].cast("string").alias("label"),
                          vectors[vector_column].cast("array<double>").alias("vector"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & all_finite(F.col("vector"))
    usable = usable & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = rows.filter(usable).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    classes = classes.select("label", "vector", "node", "copies")
    stored = scratch(spark, "vectors")
    classes.write.parquet(stored)
    classes = spark.read.schema(classes.schema).parquet(stored)

    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    moments = classes.select("vector").mapInArrow(second_moments(width), "at long, total double")
    totals = np.zeros(width * width)
    for at, total in moments.groupBy("at").agg(F.sum("total")).collect():
        totals[at] = total
    axes = np.linalg.eigh(totals.reshape(width, width))[1][:, ::-1][:, :LEADING]

    cells = classes.mapInArrow(grid_cells(axes, epsilon), "label string, vector array<double>, node long, copies long, cells array<int>")
    blocks = cells.repartitionByRange("label", "cells", "node").sortWithinPartitions("label", "cells", "node").mapInArrow(
        make_blocks(axes, BLOCK), "label string, block long, nodes binary, copies binary, units binary, "
                                  "low array<double>, high array<double>")
    stored = scratch(spark, "blocks")
    blocks.write.parquet(stored)
    blocks = spark.read.schema(blocks.schema).parquet(stored)

    keys = [f"cell{d}" for d in range(min(JOINED, axes.shape[1]))]

    def placed(name: str, reach: float) -> DataFrame:
        """Each block in every cell that it covers, or comes within ``reach`` of, in the leading dimensions."""
        first, last = ([F.floor((F.col(side)[d] + margin) / epsilon) for d in range(len(keys))]
                       for side, margin in (("low", -reach), ("high", reach)))
        rows = blocks.select("label", F.col("block").alias(name), F.col("low").alias(f"{name}_low"), F.col("high").alias(f"{name}_high"),
                             F.array(*first).alias(f"{name}_first"), F.array(*last).alias("last"))
        for d, key in enumerate(keys):
            rows = rows.withColumn(key, F.explode(F.sequence(F.col(f"{name}_first")[d], F.col("last")[d])))
        return rows.drop("last")

    gaps = F.zip_with(F.zip_with("left_low", "right_high", lambda a, b: a - b),
                      F.zip_with("right_low", "left_high", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = placed("left", epsilon).join(placed("right", 0.0), ["label", *keys]).filter("left <= right")
    for d, key in enumerate(keys):  # two blocks may share many cells; the first of them counts
        pairs = pairs.filter(F.col(key) == F.greatest(F.col("left_first")[d], F.col("right_first")[d]))
    pairs = pairs.filter(apart <= epsilon * epsilon).select("left", "right")
    held = F.struct("block", "nodes", "copies", "units")
    sides = [blocks.select(F.col("block").alias(name), held.alias(f"{name}_block")) for name in ("left", "right")]
    tiles = pairs.join(sides[0], "left").join(sides[1], "right").select(
        F.col("left_block").alias("left"), F.col("right_block").alias("right"))
    links = tiles.mapInArrow(join_blocks(axes, min_cosine, epsilon), "node long, links long, root long")
    stored = scratch(spark, "near")
    links.write.parquet(stored)
    links = spark.read.schema(links.schema).parquet(stored)

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = rows.filter(usable).join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone)
