"""Near-duplicate texts by SimHash fingerprints and a hierarchical index in Gray-code order.

Equal fingerprints are joined first.  Two different ones with at most d differing
bits agree in at least two of d + 2 blocks of bits, so each is sent once per pair
of blocks to where its bits in that pair are filed.  A crowded place is divided by further
bits until none is left.  There, fingerprints are
sorted by their rank in the Gray code, which puts those with few differing bits
close together.  Neighbours form nodes that hold the bits all members share.
Comparing two nodes by these bits rules out whole groups at once.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timelake.llm.components import connected_components, join_labels
from timelake.workspace import scratch

SEED = 42
#: Members of a node of the index.
FAN = 8
#: Fingerprints that a task gathers, in whole groups, before it indexes them.
GATHERED = 200_000


def simhash(text: bytes | None, words: int) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is in over half of the hashes of its shingles.

    Shingles are ``words`` neighbouring words, A-Z in lower case; a shorter text
    is one shingle, and a text without words has fingerprint 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 100_000):
        chunk = hashes[start:start + 100_000]
        ones += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Codes in Gray order under nodes that hold the bits their members share."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        pattern = codes[self.order]
        shared = np.full_like(pattern, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.levels = [(shared, pattern)]
        while len(pattern) > FAN:
            first = np.arange(0, len(pattern), FAN)
            every, some = np.bitwise_and.reduceat(pattern, first), np.bitwise_or.reduceat(pattern, first)
            shared = np.bitwise_and.reduceat(shared, first) & ~(every ^ some)
            pattern = every & shared
            self.levels.append((shared, pattern))

    def close_pairs(self, max_bits: int, chunk: int = 4096):
        """Arrays of positions (in the given codes) of pairs that differ in ``max_bits`` bits at most."""
        top = len(self.levels) - 1
        left, right = np.triu_indices(len(self.levels[top][0]))
        waiting = [(top, left, right)]
        while waiting:
            level, left, right = waiting.pop()
            if len(left) > chunk:
                waiting += [(level, left[chunk:], right[chunk:])]
                left, right = left[:chunk], right[:chunk]
            shared, pattern = self.levels[level]
            differing = np.bitwise_count((pattern[left] ^ pattern[right]) & shared[left] & shared[right])
            left, right = left[differing <= max_bits], right[differing <= max_bits]
            if level == 0:
                apart = left != right
                yield self.order[left[apart]], self.order[right[apart]]
            elif len(left):
                below = np.arange(FAN)
                left = np.repeat(left * FAN, FAN * FAN) + np.tile(np.repeat(below, FAN), len(left))
                right = np.repeat(right * FAN, FAN * FAN) + np.tile(np.tile(below, FAN), len(right))
                size = len(self.levels[level - 1][0])
                real = (left <= right) & (right < size)
                waiting.append((level - 1, left[real], right[real]))


def link_groups(max_bits: int):
    """Arrow batches of (filed, code, node), sorted by ``filed``, to links that join all close codes of a group."""
    def links(codes: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        codes, first = np.unique(codes, return_index=True)
        nodes = nodes[first]
        labels = np.arange(len(codes))
        for left, right in GrayIndex(codes).close_pairs(max_bits):
            labels = join_labels(labels, left, right)
        linked = np.flatnonzero(labels != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[labels[linked]])], ["a", "b"])

    def run(batches):
        held: list[np.ndarray] = []
        for batch in batches:
            filed, code, node = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("filed", "code", "node"))
            held.append(np.stack([filed, code, node]))
            if sum(part.shape[1] for part in held) >= GATHERED:
                rows = np.concatenate(held, axis=1)
                whole = int(np.searchsorted(rows[0], rows[0, -1]))
                if whole:
                    yield links(rows[1, :whole].view(np.uint64), rows[2, :whole])
                held = [rows[:, whole:]]
        if held:
            rows = np.concatenate(held, axis=1)
            yield links(np.ascontiguousarray(rows[1]).view(np.uint64), rows[2])
    return run


def bits_to_mask(bits: list[int]) -> int:
    """The signed 64-bit integer with these bits set."""
    mask = sum(1 << bit for bit in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def parts_of(bits: list[int], parts: int) -> list[list[int]]:
    """``bits`` cut into ``parts`` runs of about equal length."""
    edges = [len(bits) * i // parts for i in range(parts + 1)]
    return [bits[start:end] for start, end in zip(edges, edges[1:])]


def filed_by(codes: DataFrame, masks: Column) -> DataFrame:
    """Each code once per mask in the array ``masks``, under the hash ``filed`` of the mask and its bits there."""
    routed = codes.select("code", "node", F.explode(masks).alias("mask"))
    return routed.withColumn("filed", F.xxhash64("mask", F.col("code").bitwiseAND(F.col("mask"))))


def close_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between nodes whose codes differ in ``max_bits`` bits at most, enough to join all of them.

    ``codes`` has one row per distinct ``code`` with its ``node``.  Where more than ``GATHERED`` codes are filed
    together, the bits that they may still differ in are cut into ``max_bits + 1`` parts.  Close codes agree in
    one of these, so filing the codes again by each part loses no link.  As codes are distinct, few bits left mean few codes.
    """
    spark = codes.sparkSession
    fixed = [one + other for one, other in combinations(parts_of(list(range(64)), max_bits + 2), 2)]
    routed = filed_by(codes, F.array(*[F.lit(bits_to_mask(bits)) for bits in fixed]))
    settled = []
    while True:
        path = scratch(spark, "crowded")
        routed.groupBy("filed").agg(F.count("*").alias("n")).filter(F.col("n") > GATHERED).select("filed").write.parquet(path)
        crowded = spark.read.schema("filed long").parquet(path)
        # Codes that can differ in no more than max_bits bits are all close to each other.
        if crowded.isEmpty() or min(64 - len(bits) for bits in fixed) <= max_bits:
            settled.append(routed)
            break
        settled.append(routed.join(crowded, "filed", "left_anti").select(routed.columns))
        finer = {bits_to_mask(bits): [bits + part for part in parts_of([b for b in range(64) if b not in bits], max_bits + 1)]
                 for bits in fixed}
        choices = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*[F.lit(bits_to_mask(bits)) for bits in x])
                                 for item in finer.items() for x in item])
        again = routed.join(crowded, "filed", "left_semi").withColumnRenamed("mask", "wider")
        routed = filed_by(again, choices[F.col("wider")]).distinct()
        fixed = [bits for every in finer.values() for bits in every]
    routed = reduce(DataFrame.union, [rows.select("filed", "code", "node") for rows in settled])
    return routed.repartition("filed").sortWithinPartitions("filed").mapInArrow(link_groups(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """For each text: its id as ``id``, its ``fingerprint`` (long) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, its own included.
    NULL and empty texts have fingerprint 0 and are linked like any others.
    Ids are longs; rows with a NULL id get a component but aren't one's smallest.
    """
    spark = docs.sparkSession

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, words) for text in texts], dtype=np.uint64).view(np.int64))

    fingerprint = F.pandas_udf(fingerprints, "long")
    stored = scratch(spark, "fingerprints")
    docs.select(docs[id_column].cast("long").alias("id"),
                fingerprint(docs[text_column].cast("binary")).alias("fingerprint")).write.parquet(stored)
    marked = spark.read.schema("id long, fingerprint long").parquet(stored)

    path = scratch(spark, "codes")
    marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("id").alias("node")).write.parquet(path)
    codes = spark.read.schema("code long, node long").parquet(path)
    groups = connected_components(close_links(codes.filter("node IS NOT NULL"), max_bits))
    named = codes.join(groups, "node", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")
