"""The language model against plain counts and on held-out texts.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from timelake.llm import interpolated_model
from timelake.llm.interpolated_model import item_totals, score_texts, store

RANDOM = random.Random(3)
NEXT = {w: RANDOM.choices("the cat dog sat ran on mat É x1".split(), k=3) for w in "the cat dog sat ran on mat É x1".split()}


def made_text(n: int) -> str:
    words = ["the"]
    while len(words) < n:
        words.append(RANDOM.choice(NEXT[words[-1]]))
    return " ".join(words)


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b" "]


def made_rows(n: int) -> list[tuple]:
    return [(i, made_text(RANDOM.randint(1, 30)), i % 4 != 0) for i in range(n)] + [
        (2 ** 60 + 1, "The\tthe\x0bTHE cat", False), (n, None, True), (n + 1, "", False), (n + 2, "new words only", False),
        (None, "the cat", None), (n + 3, "the cat " * 5000, True), (n + 3, "the cat " * 5000, True)]


def test_base_scores_equal_plain_counts(spark):
    rows = made_rows(300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").withColumn("id", F.lit("x")).repartition(3)
    counts = Counter(t for _, text, train in rows if train for t in tokens_of(text))
    total = sum(counts.values())
    expected = sorted(((i, len(tokens_of(text)), sum(counts[t] > 0 for t in tokens_of(text)), total,
                        round(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens_of(text)), 6))
                       for i, text, _ in rows), key=repr)
    found = score_texts(docs, F.col("train")).collect()
    assert sorted(((r.id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found), key=repr) == expected
    unseen = [r for r in found if r.id is not None and r.id < 300 and r.id % 4 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 100


def plain_model(counted: list[str], weighed: list[str]):
    """The probability of a token after another, by dictionaries and a loop over all held-out pairs."""

    def pairs_of(texts):
        return [pair for text in texts for pair in zip([b" ", *tokens_of(text)], tokens_of(text))]

    def estimates(texts):
        pairs = Counter(pairs_of(texts))
        words = Counter(token for _, token in pairs_of(texts))
        total = sum(words.values())
        return lambda a, b: (words[a].bit_length(), [pairs[a, b] / max(words[a], 1), words[b] / total, 1 / (len(words) + 1)])

    weights, of = {n: [1 / 3] * 3 if n else [0, 0.5, 0.5] for n in range(64)}, estimates(counted)
    for _ in range(interpolated_model.ROUNDS):
        sums = {n: [1 / 3 if w else 0 for w in row] for n, row in weights.items()}
        for n, parts in (of(a, b) for a, b in pairs_of(weighed)):
            p = sum(w * part for w, part in zip(weights[n], parts))
            sums[n] = [s + w * part / p for s, w, part in zip(sums[n], weights[n], parts)]
        new = {n: [s / sum(row) for s in row] for n, row in sums.items()}
        moved = max(abs(a - b) for n in new for a, b in zip(new[n], weights[n]))
        weights = new
        if moved < interpolated_model.SETTLED:
            break
    of = estimates(counted + weighed)
    return lambda a, b: sum(w * part for w, part in zip(weights[of(a, b)[0]], of(a, b)[1]))


def test_scores_equal_a_plain_model(spark):
    docs = spark.createDataFrame(made_rows(200), "doc_id long, text string, train boolean").repartition(3)
    docs = docs.withColumn("fifth", F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(5)))
    rows = docs.collect()
    chance = plain_model(*[[r.text for r in rows if r.train and (r.fifth == 0) == held] for held in (False, True)])
    found = Counter((r.id, round(r.score, 5)) for r in score_texts(docs, F.col("train")).collect())
    assert found == Counter((r.doc_id, round(sum(math.log10(chance(a, b)) for a, b in zip(
        [b" ", *tokens_of(r.text)], tokens_of(r.text))), 5)) for r in rows)
    known = {token for r in rows if r.train for token in tokens_of(r.text)}
    assert abs(sum(chance(b"cat", token) for token in [*known, b"unseen"]) - 1) < 1e-9


def test_range_and_block_sizes_change_nothing(spark):
    docs = spark.createDataFrame(made_rows(80), "doc_id long, text string, train boolean").repartition(4)
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.when(F.col("train"), F.col("doc_id") % 2).otherwise(2).cast("int").alias("part"))
    blocks = store(spark, rows.mapInPandas(interpolated_model.blocks_of, interpolated_model.BLOCKS), "made-blocks")
    joined = []
    for ranges in (1, 7):
        totals = item_totals(blocks, ranges).toPandas().sort_values(["block", "first"])
        joined.append((totals.groupby("block")["counted"].apply(b"".join).to_dict(), int(totals["words_known"].sum())))
    assert joined[0] == joined[1]


def test_no_texts_and_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
    (row,) = score_texts(docs, F.lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)


def test_closing_a_block_takes_little_memory():
    block = interpolated_model.OpenBlock(interpolated_model.COUNTED)
    for i in range(100):
        block.add(str(i), " ".join(f"w{RANDOM.randrange(50_000)}" for _ in range(2_000)))
    tracemalloc.start()
    row = block.row(0).iloc[0]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 80 * row.n_tokens
    assert row.n_items == len(interpolated_model.Block.packed(row).items()[0])


def peak_memory(work, *args):
    tracemalloc.start()
    result = work(*args)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return result, peak


def test_counting_a_block_takes_little_memory():
    numbers = np.random.default_rng(5)
    hashes = numbers.integers(0, 60_000, 200_000).astype(np.uint64)
    found, peak = peak_memory(interpolated_model.ranked, hashes)
    expected = np.unique(hashes, return_inverse=True, return_counts=True)
    assert all((a == b).all() for a, b in zip(found, [expected[0], expected[2], expected[1]]))
    assert peak < 32 * len(hashes)

    columns = {"bucket": numbers.integers(0, 9, 200_000), "pair": numbers.integers(0, 90, 200_000) / 7, "word": numbers.integers(0, 9, 200_000) * 1.0}
    rows, peak = peak_memory(interpolated_model.grouped, columns)
    assert peak < 40 * 200_000
    assert {tuple(r[:3]): r[3] for r in rows.itertuples(index=False)} == Counter(zip(*[c.tolist() for c in columns.values()]))


def test_totals_are_packed_and_read_without_copies():
    numbers = np.arange(10, dtype=np.uint64)
    packed = interpolated_model.packed_numbers(numbers, np.array([3, 3, 10]))
    rows = interpolated_model.numbers_in(pa.chunked_array([packed]), np.uint64)
    assert [row.tolist() for row in rows] == [[0, 1, 2], [], [3, 4, 5, 6, 7, 8, 9]]
    assert all(np.shares_memory(row, numbers) for row in rows if len(row))
