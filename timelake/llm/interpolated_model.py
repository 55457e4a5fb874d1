"""A word-pair language model with deleted interpolation, and the scores of texts under it.

The probability of a word after another mixes three estimates: how often the
word follows the other one, how often it occurs at all, and an equal share for
every word.  How far the first can be trusted depends on how often the other
word was seen, so the weights of the mixture are learned for each bucket of
that count, by expectation-maximisation on pairs counted in texts held out from
the estimates.

Counting works on blocks of texts.  A block lists the hashes of its distinct
words and pairs, sorted and packed, and sends each range of hashes to the task that adds
them up over all blocks.  The totals come back in the block's own order.  So
what crosses the network is 8 bytes for each distinct pair of a block, a
frequent word counts once per block, and no task holds a whole vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timelake.workspace import scratch

#: What a text serves for: counting, learning the mixture weights, or only being scored.
COUNTED, WEIGHED, SCORED = 0, 1, 2

#: Tokens in a block, unless one text has more, and distinct words and pairs that one task adds up.
BLOCK_TOKENS = 1_000_000
RANGE_ITEMS = 2_000_000

BUCKETS = 64
ROUNDS = 40
SETTLED = 1e-4

#: Rows that a task hands back to Spark at once.
BATCH_ROWS = 50_000

BLOCKS = "block long, part int, ids array<string>, sizes binary, tokens binary, words binary, n_tokens long, n_items long"
TOTALS = "block long, part int, first long, counted binary, weighed binary, words_counted long, words_known long"


class Weights(NamedTuple):
    """Mixture weights by bucket: of the pair estimate, the word estimate and the equal shares."""

    pair: list[float]
    word: list[float]
    equal: list[float]


def hashed_word(word: bytes) -> int:
    """A word's hash; odd, while those of pairs are even."""
    return xxhash.xxh64_intdigest(word) | 1


#: The end of a text is a token too, and stands before its first word.
END = hashed_word(b" ")


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Even hashes of pairs of word hashes."""
    with np.errstate(over="ignore"):
        mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + (left >> np.uint64(29)))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) & ~np.uint64(1)


def ranked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``np.unique`` gives with counts and with the place of each hash, in about half its memory; the places are 32 bits wide."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=first[1:])
    items, counts = hashes[first], np.diff(np.flatnonzero(first), append=len(hashes))
    del hashes
    places = np.empty(len(order), np.int32)
    places[order] = np.cumsum(first, dtype=np.int32) - 1
    return items, counts, places


def grouped(columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """The distinct rows of ``columns`` and how often each occurs (``n``); pandas takes twice the memory for it."""
    order = np.lexsort(list(columns.values()))
    first = np.zeros(len(order), bool)
    first[:1] = True
    for column in columns.values():
        column = column[order]
        first[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(first)
    return pd.DataFrame({name: column[order[starts]] for name, column in columns.items()} | {"n": np.diff(starts, append=len(order))}, copy=False)


def rows_in(column: pa.ChunkedArray) -> list[pa.Buffer]:
    """The rows of a binary column without NULLs, without a copy."""
    rows = []
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        edges = np.frombuffer(offsets, np.int32)[chunk.offset:chunk.offset + len(chunk) + 1].tolist()
        rows += [data.slice(start, end - start) for start, end in zip(edges, edges[1:])]
    return rows


def numbers_in(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The packed numbers of each row of a binary column, without a copy."""
    return [np.frombuffer(row, kind) for row in rows_in(column)]


def packed_numbers(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the ``numbers`` up to each of ``ends``, without a copy."""
    offsets = pa.array(np.concatenate([[0], ends * numbers.itemsize]), pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(numbers)])


class Block:
    """Texts as numbers: each token's place among the distinct words, whose hashes are in ``words``."""

    def __init__(self, sizes: np.ndarray, tokens: np.ndarray, words: np.ndarray):
        self.sizes, self.tokens, self.words = sizes, tokens, words
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)

    @classmethod
    def packed(cls, row) -> Block:
        return cls(np.frombuffer(row.sizes, np.int64), np.frombuffer(row.tokens, np.int32), np.frombuffer(row.words, np.uint64))

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each token's word, and that of its pair with the word before."""
        words = self.words[self.tokens]
        before = np.empty_like(words)
        before[1:] = words[:-1]
        before[self.starts] = END
        return words, pair_hashes(before, words)

    def n_items(self) -> int:
        """The number of distinct words and pairs, counted in place: much less memory than ``items`` takes."""
        total = 0
        for hashes in self.hashes():
            hashes.sort()
            total += 1 + int(np.count_nonzero(hashes[1:] != hashes[:-1]))
        return total

    def items(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The sorted hashes of all distinct words and pairs, their counts, and the place of each token's word and pair there."""
        items, counts, places = ranked(np.concatenate(self.hashes()))
        return items, counts, places[:len(self.tokens)], places[len(self.tokens):]

    def contexts(self, word_at: np.ndarray, counts: np.ndarray, ends: int) -> np.ndarray:
        """For each token, how often the word before it was counted; at the start of a text, the number of texts."""
        seen = counts[word_at]
        before = np.empty_like(seen)
        before[1:] = seen[:-1]
        before[self.starts] = ends
        return before


class OpenBlock:
    """A block that still takes texts."""

    def __init__(self, part: int):
        self.part, self.ids, self.sizes, self.tokens, self.n_tokens = part, [], [], [], 0
        self.places: defaultdict[bytes, int] = defaultdict()
        self.places.default_factory = self.places.__len__
        self.places[b" "] = 0  # the end of a text

    def add(self, id_: str | None, text: str) -> None:
        words = text.encode().lower().split()
        words.append(b" ")
        self.ids.append(id_)
        self.sizes.append(len(words))
        self.tokens.append(np.fromiter(map(self.places.__getitem__, words), np.int32, len(words)))
        self.n_tokens += len(words)

    def row(self, number: int) -> pd.DataFrame:
        """The closed block as a row.  It takes no more texts: its words and token lists are freed on the way."""
        words = np.fromiter(map(hashed_word, self.places), np.uint64, len(self.places))
        self.places.clear()
        tokens = np.concatenate(self.tokens)
        self.tokens.clear()
        block = Block(np.array(self.sizes, np.int64), tokens, words)
        row = (number, self.part, self.ids, block.sizes.tobytes(), tokens.tobytes(), words.tobytes(), self.n_tokens, block.n_items())
        return pd.DataFrame([row], columns=["block", "part", "ids", "sizes", "tokens", "words", "n_tokens", "n_items"])


def blocks_of(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts (columns ``id``, ``text`` and ``part``) in blocks that hold texts of one part."""
    number = TaskContext.get().partitionId() << 33
    growing: dict[int, OpenBlock] = {}
    for batch in batches:
        for id_, text, part in zip(batch["id"], batch["text"], batch["part"]):
            block = growing.setdefault(part, OpenBlock(part))
            block.add(id_, text)
            if block.n_tokens >= BLOCK_TOKENS:
                yield growing.pop(part).row(number)
                number += 1
    for block in growing.values():
        yield block.row(number)
        number += 1


def store(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    path = scratch(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def item_totals(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block, how often its items occur in all counted and weighed texts, range of hashes by range."""

    def slices(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
        for batch in batches:
            for row in batch.itertuples():
                items, counts, *_ = Block.packed(row).items()
                cuts = np.searchsorted(items, edges)
                yield pd.DataFrame(
                    [(i, row.block, row.part, first, part.tobytes(), own.astype(np.uint32).tobytes()) for i, (first, part, own) in enumerate(zip(
                        [0, *cuts.tolist()], np.split(items, cuts), np.split(counts, cuts))) if len(part)],
                    columns=["range", "block", "part", "first", "items", "counts"])

    def totals(found: pa.Table) -> pa.Table:
        hashes = numbers_in(found["items"], np.uint64)
        ends = np.cumsum([len(own) for own in hashes])
        items, _, places = ranked(np.concatenate(hashes))
        total = {part: np.zeros(len(items), np.uint64) for part in (COUNTED, WEIGHED)}
        for part, own, at in zip(found["part"].to_pylist(), numbers_in(found["counts"], np.uint32), np.split(places, ends[:-1])):
            if part in total:
                total[part][at] += own  # a block lists each item once
        counted, weighed = total.values()
        is_word = items % 2 == 1
        known = np.zeros((2, len(ends)), np.int64)
        known[:, 0] = (is_word & (counted > 0)).sum(), (is_word & (counted + weighed > 0)).sum()
        return pa.table({
            "block": found["block"], "part": found["part"], "first": found["first"], "counted": packed_numbers(counted[places], ends),
            "weighed": packed_numbers(weighed[places], ends), "words_counted": known[0], "words_known": known[1]})

    sliced = blocks.mapInPandas(slices, "range int, block long, part int, first long, items binary, counts binary")
    return sliced.groupBy("range").applyInArrow(totals, TOTALS)


def with_totals(blocks: DataFrame, totals: DataFrame, names: list[str], work, schema: str) -> DataFrame:
    """``work`` applied to each block's row and the totals ``names`` of its items, each in the order of ``Block.items``.

    Blocks and totals stay in the buffers they arrive in, and results leave in small batches: several
    copies of a block would fill an executor's memory.
    """

    def worked(block: pa.Table, found: pa.Table) -> pa.Table:
        row = SimpleNamespace(ids=block["ids"][0].values, **{c: rows_in(block[c])[0] for c in ("sizes", "tokens", "words")})
        result = work(row, *[in_order(found["first"].to_pylist(), numbers_in(found[name], np.uint64)) for name in names])
        return pa.Table.from_batches(result.to_batches(max_chunksize=BATCH_ROWS), result.schema)

    def in_order(starts: list[int], parts: list[np.ndarray]) -> np.ndarray:
        numbers = np.empty(sum(map(len, parts)))
        for start, part in zip(starts, parts):
            numbers[start:start + len(part)] = part
        return numbers

    return blocks.groupBy("block").cogroup(totals.select("block", "first", *names).groupBy("block")).applyInArrow(worked, schema)


def bucket(contexts: np.ndarray) -> np.ndarray:
    """0 for contexts never counted, else the binary digits of their count."""
    return np.frexp(contexts)[1]


def share(counts: np.ndarray, of: np.ndarray) -> np.ndarray:
    return np.divide(counts, of, out=np.zeros(len(counts)), where=of > 0)


def learn_weights(blocks: DataFrame, totals: DataFrame, texts: int, tokens: int, words: int) -> Weights:
    """The mixture weights under which the held-out pairs are most likely.

    ``texts``, ``tokens`` and ``words`` say how many were counted.  Held-out pairs with the same
    estimates are added up first; every round is then one aggregation, from which the driver gets a few
    sums per bucket.  Each sum starts from one made-up pair, so no weight is zero.
    """

    def estimates(row, counted: np.ndarray) -> pa.Table:
        block = Block.packed(row)
        word_at, pair_at = block.items()[2:]
        context = block.contexts(word_at, counted, texts)
        found = grouped({"bucket": bucket(context), "pair": share(counted[pair_at], context), "word": counted[word_at]})
        return pa.table({name: found[name].to_numpy() for name in found})

    pairs = with_totals(blocks.filter(F.col("part") == WEIGHED), totals.filter(F.col("part") == WEIGHED), ["counted"], estimates,
                        "bucket int, pair double, word double, n long")
    pairs = store(blocks.sparkSession, pairs.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")), "held-out-pairs")
    weights = np.full((3, BUCKETS), 1 / 3)
    weights[:, 0] = 0, 0.5, 0.5
    for _ in range(ROUNDS):
        by_bucket = [F.get(F.array(*map(F.lit, row.tolist())), F.col("bucket")) for row in weights]
        parts = [by_bucket[0] * F.col("pair"), by_bucket[1] * F.col("word") / max(tokens, 1), by_bucket[2] / (words + 1)]
        expected = pairs.withColumn("p", F.array(*parts)).withColumn("all", F.get("p", 0) + F.get("p", 1) + F.get("p", 2)).groupBy(
            "bucket").agg(*[F.sum(F.col("n") * F.get("p", i) / F.col("all")) for i in range(3)])
        sums = np.where(weights > 0, 1 / 3, 0)
        for row in expected.collect():
            sums[:, row[0]] += row[1:]
        weights, before = sums / sums.sum(axis=0), weights
        if np.abs(weights - before).max() < SETTLED:
            break
    return Weights(*weights)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text's log10 probability under a model of the texts where ``training`` holds.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a text ends with a token of its own (a NULL text has only that).  One
    training text in five, chosen by its content so that copies stay together,
    is held out to learn the mixture weights; all training texts count for the
    final estimates.  Without training texts, every token has probability 1.

    Returns ``id``, ``n_tokens``, ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (single words only, half a count added to each) and ``score``.
    """
    spark, text = docs.sparkSession, F.coalesce(text_column, F.lit(""))
    held_out = F.pmod(F.xxhash64(text), F.lit(5)) == 0
    part = F.when(~F.coalesce(training, F.lit(False)), SCORED).when(held_out, WEIGHED).otherwise(COUNTED)
    rows = docs.select(F.col(id_column).cast("string").alias("id"), text.alias("text"), part.alias("part"))
    blocks = store(spark, rows.mapInPandas(blocks_of, BLOCKS), "text-blocks")
    sums = {r["part"]: r for r in blocks.groupBy("part").agg(
        F.sum(F.size("ids")).alias("texts"), F.sum("n_tokens").alias("tokens"), F.sum("n_items").alias("items")).collect()}
    texts, tokens, items = ([sums[p][name] if p in sums else 0 for p in (COUNTED, WEIGHED, SCORED)] for name in ("texts", "tokens", "items"))
    totals = store(spark, item_totals(blocks, ranges=1 + sum(items) // RANGE_ITEMS), "item-totals")
    words_counted, words = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("words_counted", "words_known")]).first()
    weights = learn_weights(blocks, totals, texts[COUNTED], tokens[COUNTED], words_counted)
    train_texts, train_tokens = (n[COUNTED] + n[WEIGHED] for n in (texts, tokens))

    def scores(row, counted: np.ndarray, weighed: np.ndarray) -> pa.Table:
        block, counts = Block.packed(row), counted + weighed
        word_at, pair_at = block.items()[2:]
        context, word = block.contexts(word_at, counts, train_texts), counts[word_at]
        pair_weight, word_weight, equal_weight = (np.array(w)[bucket(context)] for w in weights)
        p = pair_weight * share(counts[pair_at], context) + word_weight * word / max(train_tokens, 1) + equal_weight / (words + 1)
        base = np.log10((word + 0.5) / (train_tokens + 0.5 * (words + 1)))
        return pa.table({
            "id": row.ids, "n_tokens": block.sizes, "n_known": np.add.reduceat((word > 0).astype(np.int64), block.starts),
            "train_tokens": np.full(len(block.sizes), train_tokens, np.int64), "base_score": np.add.reduceat(base, block.starts),
            "score": np.add.reduceat(np.log10(p), block.starts)})

    scored = with_totals(blocks, totals, ["counted", "weighed"], scores,
                         "id string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("id", F.col("id").cast(docs.schema[id_column].dataType))
