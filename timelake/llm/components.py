"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timelake.workspace import scratch


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` (each the smallest member of its set, by position) after joining the sets of every pair."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, longs); component: its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  A node with
    many neighbours only ever takes part in aggregates and joins.  Every step's
    links are written to the shared folder, which also keeps the lineage short.
    """
    spark = links.sparkSession

    def store(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch(spark, "links")
        pairs.filter("high != low").distinct().write.parquet(path)
        stored = spark.read.schema("high long, low long").parquet(path)
        state = stored.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        return stored, tuple(state)

    pairs, state = store(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    while True:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.filter("other > node").join(smallest, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(root, "high")
        linked = smaller.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            root.select("high", F.col("least").alias("low")))
        pairs, new_state = store(linked)
        if new_state == state:
            break
        state = new_state
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct())
