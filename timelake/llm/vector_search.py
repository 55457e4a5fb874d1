"""Exact top-k search by inner product, selected through score histograms.

Every query is scored against every candidate, block by block, in several passes.
A pass counts scores in bins and adds the counts up over all blocks, which tells
in which bin each query's k-th highest score lies.  The next pass divides that
bin, until bins are single scores.  A last pass keeps the scores above the k-th,
and of those equal to it the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timelake.llm.vectors import all_finite, matrix
from timelake.workspace import scratch

#: Bins that a pass divides a query's range into.
BINS = 1024
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 2048
#: Candidate blocks that meet a block of queries in one task at most; each strip of them gets a copy of the queries.
STRIP = 4


def quantized(vector: Column, scale: int) -> Column:
    """Each component as the integer ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))


def in_blocks(rows: DataFrame, block: str, size: int, fields: list[str]) -> tuple[DataFrame, int]:
    """Rows gathered into about ``size`` per block: (``block``, ``<block>_rows``), and the number of blocks."""
    blocks = max(1, -(-rows.count() // size))
    placed = rows.withColumn(block, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return placed.groupBy(block).agg(F.collect_list(F.struct(*fields)).alias(f"{block}_rows")), blocks


class Tile:
    """The scores of one block of queries against one block of candidates."""

    def __init__(self, queries: list[dict], candidates: list[dict]):
        self.queries = queries
        self.ids = np.array([c["id"] for c in candidates])
        rows = matrix([q["vector"] for q in queries] + [c["vector"] for c in candidates])
        self.scores = rows[: len(queries)] @ rows[len(queries):].T
        self.other = np.array([q["id"] for q in queries])[:, None] != self.ids
        self.low, self.need = (np.array([q[name] for q in queries])[:, None] for name in ("low", "need"))

    def histogram(self, width: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query position, bin, count) from each query's top bin down to where this tile alone has ``k`` scores."""
        bins = np.floor((self.scores - self.low) / width)
        inside = self.other & (bins >= 0) & (bins < BINS)
        cells = (np.arange(len(self.queries))[:, None] * BINS + bins.clip(0, BINS - 1)).astype(np.int64)
        counts = np.bincount(cells[inside], minlength=len(self.queries) * BINS).reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bin_ = np.nonzero((counts > 0) & (above < k))
        return query, bin_, counts[query, bin_]

    def selected(self) -> list[tuple[int, int, int]]:
        """(query id, candidate id, score) above each query's k-th score, and its smallest ids at that score."""
        out = []
        ties = self.other & (self.scores == self.low)
        for q, query in enumerate(self.queries):
            above = np.flatnonzero(self.other[q] & (self.scores[q] > self.low[q]))
            tied = np.flatnonzero(ties[q])
            tied = tied[np.argsort(self.ids[tied], kind="stable")[: query["need"]]]
            out += [(query["id"], int(self.ids[c]), int(self.scores[q, c])) for c in (*above, *tied)]
        return out


def tiles(batches):
    for batch in batches:
        for queries, candidates in zip(batch.column("query_rows"), batch.column("candidate_rows")):
            yield Tile(queries.as_py(), candidates.as_py())


def count_scores(width: int, k: int):
    def run(batches):
        for tile in tiles(batches):
            query, bin_, count = tile.histogram(width, k)
            ids = np.array([q["id"] for q in tile.queries], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(bin_), pa.array(count)], ["id", "bin", "n"])
    return run


def select_scores(batches):
    for tile in tiles(batches):
        columns = list(zip(*tile.selected())) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring other vectors of each query: (query_id, rank, id, score), ties to smaller ids.

    Components are made integers by ``floor(scale * x)``; the score is their
    inner product, exact up to 2 ** 53.  Queries with fewer candidates return them all.
    Vectors that are NULL, empty or hold NULL or non-finite components, and rows
    without an id, take no part.  Shorter vectors count as filled up with zeros.
    A query that several rows repeat is answered once, by its smallest vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[vector_column].alias("vector"),
                          is_query.alias("is_query"))
    rows = rows.filter(F.col("id").isNotNull() & all_finite(F.col("vector"))).withColumn(
        "vector", quantized(F.col("vector"), scale))
    stored = scratch(spark, "vectors")
    rows.write.parquet(stored)
    rows = spark.read.schema(rows.schema).parquet(stored)

    longest = F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    bound = int(rows.agg(longest).first()[0] or 0) + 1
    width = 1
    while width * BINS < 2 * bound + 1:
        width *= BINS
    queries = rows.filter("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = queries.withColumns({"low": F.lit(float(-bound)), "need": F.lit(k)})
    candidates, candidate_blocks = in_blocks(rows, "candidate", CANDIDATE_BLOCK, ["id", "vector"])
    candidates = candidates.withColumn("strip", F.floor(F.col("candidate") / STRIP).cast("int"))

    def against_all(queries: DataFrame) -> DataFrame:
        """Each block of queries beside each block of candidates.

        Always a merge join: Spark judges the copies by the size of what they are copied from, and would broadcast them all.
        """
        blocks, number = in_blocks(queries, "query", QUERY_BLOCK, ["id", "vector", "low", "need"])
        spread = candidates.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(number - 1))))
        copies = blocks.withColumn("strip", F.explode(F.sequence(F.lit(0), F.lit((candidate_blocks - 1) // STRIP))))
        return spread.join(copies.hint("merge"), ["query", "strip"]).select("query_rows", "candidate_rows")

    while True:
        counts = against_all(queries).mapInArrow(count_scores(width, k), "id long, bin long, n long")
        counts = counts.groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        counts = counts.withColumn("above", F.sum("n").over(down) - F.col("n"))
        # The bin of the k-th score is the lowest one with fewer than ``need`` scores above it.
        found = counts.join(queries.select("id", "need"), "id").filter("above < need")
        found = found.groupBy("id").agg(F.min_by(F.struct("bin", "above"), "bin").alias("at"))
        queries = queries.join(found, "id").select(
            "id", "vector", (F.col("low") + F.col("at.bin") * float(width)).alias("low"),
            (F.col("need") - F.col("at.above")).cast("int").alias("need"))
        stored = scratch(spark, "queries")
        queries.write.parquet(stored)
        queries = spark.read.schema(queries.schema).parquet(stored)
        if width == 1:
            break
        width //= BINS

    kept = against_all(queries).mapInArrow(select_scores, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
