"""A Merkle tree over the rows of a dataset, and inclusion proofs for every row.

Rows are hashed to leaves.  The leaves of each group, in order, form a tree: every
``FANOUT`` consecutive nodes become their common hash until one is left.  The
trees' roots, in the order of their groups, form a tree in the same way; its
root stands for the whole dataset.

The leaves of a group are dealt out in superblocks of ``FANOUT ** height``
consecutive ones.  A first pass reduces each superblock to its top node, and the
tops are the nodes of the next, much smaller, round.  On the way back the
superblocks of each round are cogrouped with the outer nodes that their proofs
need, and one task reduces a superblock, joins the proofs of its rows and folds
them.  No task holds more than one superblock, even if one group has all rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timelake.llm.ordering import group_key, number_rows
from timelake.workspace import scratch

FANOUT = 8
#: Levels that one task reduces at once: superblocks of 4096 nodes.
HEIGHT = 4

#: Where a node itself stands among its siblings in a step of its path.
HERE = "*"

NODES = "tree string, place long, digest string, size long"


def leaf(values: Iterable[Column]) -> Column:
    """SHA-256, in lower-case hex, of a row's values: each ``-`` if NULL, else its UTF-8 length, ``:`` and itself."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduced(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of a superblock of a tree of ``size`` nodes, from its ``nodes`` up to its top."""
    levels = [nodes]
    while len(levels) <= height and (len(levels[-1]) > 1 or size > FANOUT ** height):
        below = levels[-1]
        levels.append([hashed("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def local_path(levels: list[list[str]], place: int) -> list[str]:
    """For each level below the top, the siblings of the node above ``place``, with ``HERE`` where it stands."""
    path = []
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        path.append("".join(nodes[first:place]) + HERE + "".join(nodes[place + 1:first + FANOUT]))
        place //= FANOUT
    return path


def fold(digest: str, path: Iterable[str]) -> str:
    """The root that follows from a node and its path."""
    for step in path:
        digest = hashed(step.replace(HERE, digest))
    return digest


def with_block(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** height))


def tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every superblock of ``nodes``, as nodes of the next round; stored in the shared folder."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        digest = reduced(block["digest"].tolist(), size, height)[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[0], "digest": digest,
                             "size": -(-size // FANOUT ** height)})

    spark, path = nodes.sparkSession, scratch(nodes.sparkSession, "tree-tops")
    nodes = with_block(nodes.select("tree", "place", "digest", "size"), height)
    nodes.groupBy("tree", "block").applyInPandas(top, NODES).write.parquet(path)
    return spark.read.schema(NODES).parquet(path)


def with_outer(nodes: DataFrame, outer: DataFrame, height: int, finish, schema: str) -> DataFrame:
    """``finish`` applied to each superblock of ``nodes``, the paths of its nodes up to the root, and the roots above it.

    ``outer`` has the path, subroot and root of every superblock's top.
    """

    def finished(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        levels = reduced(block["digest"].tolist(), int(block["size"].iloc[0]), height)
        rest = list(above["path"])
        return finish(block, [local_path(levels, i) + rest for i in range(len(block))], above)

    outer = outer.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
    return with_block(nodes, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finished, schema)


def with_paths(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """``nodes`` with their ``path`` to the root, ``subroot`` (the root of their tree) and ``root``."""

    def finish(block: pd.DataFrame, paths: list[list[str]], above: pd.Series) -> pd.DataFrame:
        return block.drop(columns="block").assign(path=paths, subroot=above["subroot"], root=above["root"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return with_outer(nodes, outer, height, finish, f"{columns}, path array<string>, subroot string, root string")


def climb(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes``, the tops of a round's superblocks, with their paths to the root of all (see ``with_paths``)."""
    if not nodes.filter("size > 1").isEmpty():
        return with_paths(nodes, climb(tops(nodes, height), height), height)
    if nodes.filter("tree != ''").isEmpty() and nodes.count() <= 1:
        return nodes.withColumns({"path": F.array().cast("array<string>"), "subroot": F.col("digest"), "root": F.col("digest")})
    # Every tree is down to its root: join the roots, in the order of their groups, into the last tree.
    roots = number_rows(nodes.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "tree", ["group"])
    joined = with_paths(roots, climb(tops(roots, height), height), height)
    return joined.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                         F.col("digest").alias("subroot"), "root")


def manifest(rows: DataFrame, id_column: str, group_column: str, leaf_column: str, received_column: str,
             height: int = HEIGHT) -> DataFrame:
    """The Merkle manifest of ``rows``, and whether the leaves that were received still belong to it.

    ``leaf_column`` has each row's leaf, ``received_column`` the leaf worked out
    from the row as it was received (see ``leaf``).  One tree is built for each
    value of ``group_column``, NULL included, with its rows ascending by
    ``id_column`` (NULL first; rows with one id by their leaves).  Returns, for
    every row: ``id``, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (the hash of its proof: all siblings up to the root),
    ``folded_root`` (what the received leaf and the proof give) and ``verified``.
    An empty table has no root and gives no rows.
    """
    leaves = rows.select(F.col(id_column).alias("id"), group_key(F.col(group_column)).alias("tree"),
                         F.col(leaf_column).alias("digest"), F.col(received_column).alias("received"))
    numbered = number_rows(leaves, "tree", ["id", "digest", "received"]).withColumn("id", F.col("id").cast("string"))

    def prove(block: pd.DataFrame, paths: list[list[str]], above: pd.Series) -> pd.DataFrame:
        folded = [fold(digest, path) for digest, path in zip(block["received"], paths)]
        return pd.DataFrame({
            "id": block["id"].array, "leaf": block["digest"].array, "subroot": above["subroot"], "root": above["root"],
            "proof_sha256": [hashed("".join(path).replace(HERE, "")) for path in paths],
            "folded_root": folded, "verified": [root == above["root"] for root in folded]})

    proven = with_outer(numbered, climb(tops(numbered, height), height), height, prove,
                        "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proven.withColumn("id", F.col("id").cast(leaves.schema["id"].dataType))
