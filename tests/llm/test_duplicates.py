"""Duplicate, passage and vector operators against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from timelake.llm import embedding_join, repeated_passages, vector_search
from timelake.llm import simhash as fingerprints
from timelake.llm.components import connected_components
from timelake.llm.embedding_join import near_vectors
from timelake.llm.fm_index import WordIndex
from timelake.llm.simhash import GrayIndex, close_links, near_duplicates, simhash
from timelake.llm.vector_search import top_k

RANDOM = random.Random(7)


def groups_of(nodes, linked) -> dict:
    """Smallest reachable node of every node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_connected_components(spark):
    links = [(RANDOM.randint(0, 60), RANDOM.randint(0, 60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups_of({n for pair in links for n in pair}, links)
    assert found == {n: c for n, c in expected.items() if any(a != b and n in (a, b) for a, b in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_index_finds_repeated_windows():
    for _ in range(150):
        window, letters = RANDOM.choice([1, 2, 3, 5]), RANDOM.choice([2, 4, 9])
        texts = [np.array([RANDOM.randrange(letters) for _ in range(RANDOM.randint(1, 14))], dtype=np.uint64) for _ in range(6)]
        index = WordIndex(texts)
        found = index.repeated_windows(window)
        counts = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
        for text, start in zip(texts, index.starts):
            for i in range(len(text)):
                assert found[start + i] == (counts[tuple(text[i:i + window])] > 1 and i + window <= len(text))


def without_repeats(texts: list[str | None], window: int) -> list[tuple]:
    words = [(text or "").split() for text in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    rows = []
    for text, w in zip(texts, words):
        covered = [False] * len(w)
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i:i + window])] > 1:
                covered[i:i + window] = [True] * window
        kept = text if not any(covered) else " ".join(x for x, c in zip(w, covered) if not c)
        rows.append((len(w), sum(covered), kept))
    return rows


def test_repeated_passages_go(spark, monkeypatch):
    shared = " ".join(f"w{i}" for i in range(20))
    texts = [None, None, "", "same same same same same same same same same same same same same", shared, f"new {shared} end",
             *(" ".join(RANDOM.choices("ab", k=RANDOM.randint(1, 60))) for _ in range(40))]
    rows = [(RANDOM.choice([i, 1, None]), text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    for crowded in (50_000, 2):
        monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
        found = repeated_passages.remove_repeated_passages(docs, window=9)
        assert found.columns == ["doc_id", "text", "digest", "n_words", "n_removed"]
        actual = sorted([(r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()], key=repr)
        assert actual == sorted([(r[0], *e) for r, e in zip(rows, without_repeats(texts, 9))], key=repr)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_gray_index_finds_all_close_pairs():
    base = [RANDOM.getrandbits(64) for _ in range(40)]
    codes = np.unique(np.array([b ^ (1 << RANDOM.randrange(64)) ^ (1 << RANDOM.randrange(64)) for b in base * 5], dtype=np.uint64))
    found = {tuple(sorted(p)) for a, b in GrayIndex(codes).close_pairs(3) for p in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
                     if int(codes[i] ^ codes[j]).bit_count() <= 3}


def test_crowded_places_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "GATHERED", 40)
    base = RANDOM.getrandbits(63)
    codes = sorted({base ^ RANDOM.getrandbits(14) << 20 for _ in range(600)} | {RANDOM.getrandbits(63) for _ in range(50)})
    links = close_links(spark.createDataFrame([(code, node) for node, code in enumerate(codes)], "code long, node long"), 2)
    expected = [(a, b) for a in range(len(codes)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 2]
    found = [tuple(r) for r in links.collect()]
    assert groups_of(range(len(codes)), found) == groups_of(range(len(codes)), expected)


def test_near_duplicate_groups(spark):
    texts = [None, "", "one two", "One  two", *(" ".join(RANDOM.choices(["a", "b", "c", "D"], k=150)) for _ in range(12))]
    texts += [f"{text} e" for text in texts[4:]]
    docs = spark.createDataFrame([(i + 5, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, id int")
    found = {r.id: r for r in near_duplicates(docs, max_bits=2).collect()}
    codes = {i + 5: simhash((text or "").encode(), 3) for i, text in enumerate(texts)}
    expected = groups_of(codes, [(a, b) for a in codes for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2])
    assert {i: r.component_id for i, r in found.items()} == expected
    assert found[5].fingerprint == 0 and found[7].component_id == 7 == found[8].component_id
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = (" ".join(RANDOM.choices(["a", "b", "c", "D"], k=150)) for _ in range(3))
    rows = [(1, one), (1, one), (1, two), (2, two), (None, three), (None, three), (7, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(one, 1), (two, 1), (three, None)])


def made_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] * (1 + i % 3) + rng.normal(size=8) * 0.05).tolist(), i % 2) for i in range(150)]
    rows += [(200 + i, rows[0][1], 0) for i in range(20)]
    return rows + [(300, None, 0), (301, [0.0] * 8, 0), (302, [None] * 8, 0), (303, [float("nan")] * 8, 0), (304, rows[0][1], None)]


VECTORS = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("block", [512, 4])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_join, "BLOCK", block)
    rows = made_vectors()
    found = {r.id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 300]
    linked = [(a[0], b[0]) for a in usable for b in usable if a[0] != b[0] and a[2] == b[2] and a[1] @ b[1] >= 0.98]
    counts = Counter(a for a, _ in linked)
    assert found == {i: (counts[i], c) for i, c in groups_of([r[0] for r in rows], linked).items()}
    assert near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_top_k(spark):
    rows = made_vectors()
    vectors = spark.createDataFrame(rows, VECTORS)
    found = top_k(vectors, F.col("vec_id") % 10 == 0, k=4, scale=16).collect()
    whole = {i: np.floor(np.array(v) * 16).astype(int) for i, v, _ in rows if i < 302 and i != 300 or i == 304}
    expected = set()
    for query in (i for i in whole if i % 10 == 0):
        ranked = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:4]
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(ranked)}
    assert {tuple(r) for r in found} == expected
    assert top_k(vectors.limit(0), F.lit(True)).count() == 0
    assert [(r.query_id, r.id) for r in top_k(vectors.filter("vec_id < 2"), F.lit(True)).collect()] == [(0, 1), (1, 0)]


def test_top_k_is_the_same_over_many_blocks(spark, monkeypatch):
    vectors = spark.createDataFrame(made_vectors(), VECTORS)
    expected = {tuple(r) for r in top_k(vectors, F.col("vec_id") % 3 == 0).collect()}
    for name, size in (("QUERY_BLOCK", 10), ("CANDIDATE_BLOCK", 10), ("STRIP", 3)):
        monkeypatch.setattr(vector_search, name, size)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {tuple(r) for r in top_k(vectors, F.col("vec_id") % 3 == 0).collect()} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_top_k_broadcasts_no_copies_of_blocks(spark):
    vectors = spark.createDataFrame([(i, [i / 40, 1 - i / 40]) for i in range(40)], "vec_id long, embedding array<double>")
    found = top_k(vectors, F.col("vec_id") % 10 == 0)
    assert found.count() == 20
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
