"""Choosing documents that read like good ones: importance resampling with hashed n-grams.

Two bags of hashed word and word-pair counts are gathered, one over the target
texts and one over all texts.  The log-ratio of their frequencies, summed over a
text, is its importance weight.  Texts are then drawn without replacement in
proportion to their weights: adding Gumbel noise to the log-weights and keeping
the k greatest does just that.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timelake.llm.text_parts import Remembered
from timelake.workspace import scratch

TOKENS = re.compile(r"[^\s\w]+|\w+")
PAIR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class NgramHasher:
    """Buckets of the words, runs of signs and neighbouring pairs of a text, in lower case."""

    def __init__(self, buckets: int):
        self.buckets = np.uint64(buckets)
        self.token_hash = Remembered(xxhash.xxh64_intdigest)

    def __call__(self, text: str | None) -> np.ndarray:
        tokens = TOKENS.findall((text or "").lower())
        hashes = np.fromiter(map(self.token_hash.__getitem__, tokens), np.uint64, len(tokens))
        grams = np.concatenate([hashes, hashes[:-1] * PAIR + hashes[1:]])
        grams = (grams ^ (grams >> np.uint64(31))) * MIX
        return ((grams ^ (grams >> np.uint64(29))) % self.buckets).astype(np.int64)


def count_buckets(buckets: int):
    """Arrow batches of (text, is_target) to the partition's counts: (bucket, all, target), and a last row of texts."""
    def run(batches):
        hasher = NgramHasher(buckets)
        counts = np.zeros((2, buckets + 1), dtype=np.int64)
        for batch in batches:
            for text, target in zip(batch.column("text").to_pylist(), batch.column("is_target").to_pylist()):
                found = np.append(np.bincount(hasher(text), minlength=buckets), 1)
                counts[0] += found
                if target:
                    counts[1] += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets + 1)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "every", "target"])
    return run


class Weights(NamedTuple):
    """Fitted log-ratios by bucket, and the number of texts and target texts they come from."""

    log_ratio: np.ndarray
    texts: int
    target_texts: int


def fit_weights(docs: DataFrame, is_target: Column, text_column: str = "text", buckets: int = 10_000) -> Weights:
    """Both models over every row of ``docs``; the driver gets one count per bucket, whatever the size."""
    counted = docs.select(docs[text_column].alias("text"), F.coalesce(is_target, F.lit(False)).alias("is_target"))
    counted = counted.mapInArrow(count_buckets(buckets), "bucket long, every long, target long")
    totals = np.zeros((2, buckets + 1))
    for bucket, every, target in counted.groupBy("bucket").agg(F.sum("every"), F.sum("target")).collect():
        totals[:, bucket] = every, target
    smoothed = totals[:, :-1] + 1
    log_every, log_target = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return Weights(log_target - log_every, int(totals[0, -1]), int(totals[1, -1]))


def log_weight(text: Column, weights: Weights) -> Column:
    """The importance weight of a text column, as a logarithm; 0 for NULL and empty texts."""
    def weigh(texts: pd.Series) -> pd.Series:
        hasher = NgramHasher(len(weights.log_ratio))
        return pd.Series([weights.log_ratio[hasher(text)].sum() for text in texts], dtype="float64")

    return F.pandas_udf(weigh, "double")(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone, so a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_greatest(scores: DataFrame, value: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th greatest of a double column, found through ever finer histograms of all rows."""
    low, high = scores.agg(F.min(value), F.max(value)).first()
    while low < high:
        width = (high - low) / bins
        if low + width == low or high - width == high:
            break
        inside = scores.filter(F.col(value).between(low, high))
        bin_ = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1))
        counts = inside.groupBy(bin_.alias("bin")).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, count, least, greatest in sorted(counts, reverse=True):
            if count >= k:
                low, high = least, greatest
                break
            k -= count
    return high


def draw(scored: DataFrame, weights: Weights, lowest_share: float = 0.005) -> float:
    """The noisy log-weight from which texts are drawn.

    ``scored`` has ``log_weight``, ``noisy`` and ``is_target``.  As many texts are
    drawn as weigh at least what all but ``lowest_share`` of the target texts
    weigh.  Without target texts all are drawn.
    """
    if not weights.target_texts:
        return float("-inf")
    floor = scored.filter("is_target").agg(F.percentile_approx("log_weight", lowest_share, 100_000)).first()[0]
    return kth_greatest(scored, "noisy", scored.filter(F.col("log_weight") >= floor).count())


def resample(docs: DataFrame, targets: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             max_targets: int = 20_000, seed: int = 17) -> tuple[DataFrame, Column]:
    """Scores of all documents, and the condition under which a row of ``docs`` is drawn.

    ``targets`` holds the ids of known good documents under ``id_column``; at
    most ``max_targets`` of them, evenly spread, are used.  The scores are ``id``,
    ``log_weight``, ``noisy``, ``is_target`` and ``drawn``, one row per document.
    Applying the condition weighs the texts again instead of moving them.
    Documents with equal noisy weights are drawn together.
    """
    spark = docs.sparkSession
    good = targets.select(targets[id_column].alias("__good")).dropna().distinct()
    good = F.broadcast(good.orderBy(F.xxhash64("__good"), "__good").limit(max_targets))
    marked = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    marked = marked.join(good, F.col("id") == F.col("__good"), "left").select(
        "id", "text", F.col("__good").isNotNull().alias("is_target"))
    weights = fit_weights(marked, F.col("is_target"))

    stored = scratch(spark, "weights")
    scored = marked.select("id", "is_target", log_weight(F.col("text"), weights).alias("log_weight"))
    scored.withColumn("noisy", F.col("log_weight") + gumbel_noise(F.col("id"), seed)).write.parquet(stored)
    scored = spark.read.schema("id long, is_target boolean, log_weight double, noisy double").parquet(stored)
    least = draw(scored, weights)
    drawn = log_weight(docs[text_column], weights) + gumbel_noise(docs[id_column], seed) >= F.lit(least)
    return scored.withColumn("drawn", F.col("noisy") >= F.lit(least)), drawn
