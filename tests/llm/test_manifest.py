"""The Merkle manifest against a plain recursive tree.  All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from timelake.llm.merkle_manifest import leaf, manifest
from timelake.llm.ordering import number_rows


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for every node its siblings before and after, level by level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, above):
            first = at - at % 8
            path.append((nodes[first:at], nodes[at + 1:first + 8]))
        above = [at // 8 for at in above]
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """rows: (id, group, text, received text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row[:3]), plain_leaf((*row[:2], row[3])), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    out = []
    for g, top in zip(order, tops):
        for (*_, own, received, row), path in zip(sorted(groups[g]), trees[g][1]):
            digest, proof = received, ""
            for before, after in path + top:
                digest = h(*before, digest, *after)
                proof += "".join(before + after)
            out.append((row[0], own, trees[g][0], root, h(proof), digest, digest == root))
    return out


def made_rows(sizes: dict) -> list[tuple]:
    rows = [(i, group, f"Text {i}", f"text {i}" if i % 3 == 0 else f"Text {i}") for group, n in sizes.items() for i in range(n)]
    return rows + [(None, "b", None, None), (None, "b", "", ""), (5, "b", "again", "again"), (5, "b", "again", "again")]


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_equals_a_plain_tree(spark, height):
    rows = made_rows({None: 1, "b": 150, "é": 65, "z": 8, "": 9, **{f"g{i}": 2 for i in range(7)}})
    table = spark.createDataFrame(rows, "id long, lang string, text string, got string").withColumn("path", F.lit(1))
    table = table.withColumns({"own": leaf([F.col("id"), F.col("lang"), F.col("text")]), "new": leaf([F.col("id"), F.col("lang"), F.col("got")])})
    found = manifest(table, "id", "lang", "own", "new", height)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_manifest(rows), key=repr)


def test_manifest_of_one_row_and_of_none(spark):
    rows = spark.createDataFrame([(1, None, "a" * 64, "b" * 64)], "id long, lang string, own string, new string")
    (only,) = manifest(rows, "id", "lang", "own", "new").collect()
    assert tuple(only) == (1, "a" * 64, "a" * 64, "a" * 64, h(""), "b" * 64, False)
    assert manifest(rows.limit(0), "id", "lang", "own", "new").collect() == []


def test_rows_are_numbered_within_groups(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 == 0, "x").otherwise("hot").alias("group"), (F.col("id") * 7 % 1000).alias("v"))
    found = number_rows(rows, "group", ["v"]).collect()
    for group in ("x", "hot"):
        mine = sorted((r for r in found if r["group"] == group), key=lambda r: r.place)
        assert [r.place for r in mine] == list(range(len(mine))) and {r["size"] for r in mine} == {len(mine)}
        assert [r.v for r in mine] == sorted(r.v for r in mine)
