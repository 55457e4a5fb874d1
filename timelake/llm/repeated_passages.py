"""Removing passages that stand elsewhere in a corpus too, word for word.

A passage counts as repeated if a window of ``window`` consecutive words also
starts at another place, in the same text or another one.  Equal windows must
meet in one task without comparing every text with every other:

1. Each window is filed under its anchor, the smallest hash among its short
   word groups.  Neighbouring windows mostly share one, so a text gives few
   anchors.  Anchors that occur once can't belong to a repeated window.
2. The stretches of text under anchors that occur more than once are dealt out
   by anchor.  Each task indexes its stretches, shard by shard, in a compressed
   FM-index (``fm_index``), and searches them backwards for windows that occur twice.
3. The places found go back to the texts, which lose every covered word.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timelake.llm.fm_index import WordIndex
from timelake.llm.text_parts import Remembered
from timelake.workspace import scratch

#: Words in the groups that anchors are chosen from (fewer if the window is shorter).
GROUP = 8
#: Windows in one stretch at most; bounds the length of a search.
STRETCH_WINDOWS = 64
#: Bytes kept of each word's hash in the stretches.
WORD_BYTES = 6
#: Words in one index at least, if a task has that many.
SHARD_WORDS = 600_000
#: An anchor with more occurrences is split: its windows are then dealt out by their own hash.
CROWDED = 50_000

MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class TextWindows:
    """Word hashes and anchors of texts."""

    def __init__(self, window: int):
        self.window = window
        self.word_hash = Remembered(xxhash.xxh64_intdigest)

    def hashes(self, text: bytes | None) -> np.ndarray:
        """One hash for each word: runs of anything but the six ASCII white-space characters."""
        words = (text or b"").split()
        return np.fromiter(map(self.word_hash.__getitem__, words), np.uint64, len(words))

    def stretches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with one anchor: (first window, window after the last, anchor)."""
        if len(hashes) < self.window:
            empty = np.zeros(0, dtype=np.int64)
            return empty, empty, empty
        groups = rolling_hash(hashes, min(GROUP, self.window))
        smallest = sliding_minimum(groups, self.window - min(GROUP, self.window) + 1)
        changes = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
        regular = np.arange(0, len(smallest), STRETCH_WINDOWS)
        if len(changes) and np.diff(changes, prepend=0, append=len(smallest)).max() <= STRETCH_WINDOWS:
            starts = np.concatenate([[0], changes])
        else:
            starts = np.union1d(regular, changes)
        return starts, np.append(starts[1:], len(smallest)), smallest[starts].view(np.int64)


    def anchors(self, hashes: np.ndarray) -> np.ndarray:
        """The anchor of every stretch, once more if its word group stands in the text twice.

        A text that repeats itself can hold equal windows within one stretch.
        """
        anchors = self.stretches(hashes)[2]
        if len(anchors):
            groups = np.sort(rolling_hash(hashes, min(GROUP, self.window)).view(np.int64))
            twice = groups[1:][groups[1:] == groups[:-1]]
            if len(twice):
                anchors = np.concatenate([anchors, anchors[np.isin(anchors, twice)]])
        return anchors


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring values, well mixed so that the smallest are spread evenly."""
    power, spans, out, covered = values, 1, None, 0
    while spans <= width:
        if width & spans:
            if out is None:
                out = power
            else:
                size = min(len(out), len(power) - covered)
                out = out[:size] * MIX[1] + power[covered:covered + size]
            covered += spans
        if 2 * spans <= width:
            power = power[:-spans] * MIX[0] + power[spans:]
        spans *= 2
    out = out[: len(values) - width + 1].copy()
    out ^= out >> np.uint64(29)
    out *= MIX[2]
    out ^= out >> np.uint64(32)
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span:]) if width > span else values


def anchors_of(window: int):
    """Arrow batches of (id, digest, text) to one row for each text with its anchors."""
    def run(batches):
        windows = TextWindows(window)
        for batch in batches:
            found = [windows.anchors(windows.hashes(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array(found, pa.list_(pa.int64()))],
                ["id", "digest", "anchors"])
    return run


def pack_words(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]).tobytes()


def unpack_words(packed: bytes) -> np.ndarray:
    words = np.zeros((len(packed) // WORD_BYTES, 8), dtype=np.uint8)
    words[:, :WORD_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, WORD_BYTES)
    return words.view("<u8").ravel()


def stretches_of(window: int):
    """Arrow batches of (id, digest, text, kept, crowded) to the stretches under the anchors in ``kept``.

    ``words`` comes with the first two copies of a stretch in a batch only, as
    two prove a repetition.  Under a crowded anchor each window is a stretch.
    """
    schema = pa.schema([("id", pa.string()), ("digest", pa.int64()), ("first", pa.int32()), ("content", pa.binary()),
                        ("shard", pa.int64()), ("words", pa.binary())])
    columns = ("id", "digest", "text", "kept", "crowded")

    def run(batches):
        windows = TextWindows(window)
        for batch in batches:
            copies: Counter = Counter()
            rows = []
            for name, digest, text, kept, crowded in zip(*(batch.column(n).to_pylist() for n in columns)):
                hashes = windows.hashes(text)
                splits = dict(zip(kept, crowded))
                for start, end, anchor in zip(*(x.tolist() for x in windows.stretches(hashes))):
                    if anchor not in splits:
                        continue
                    step = 1 if splits[anchor] else end - start
                    for first in range(start, end, step):
                        words = pack_words(hashes[first:first + step + window - 1])
                        content = xxhash.xxh128_digest(words)
                        shard = int.from_bytes(content[:8], "little", signed=True) if splits[anchor] else anchor
                        copies[content] += 1
                        rows.append((name, digest, first, content, shard, words if copies[content] <= 2 else None))
                if len(rows) >= 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    return run


def search_shards(window: int):
    """Arrow batches of (shard, content, words), sorted by shard, to the repeated spans of each stretch.

    Shards are gathered until they hold ``SHARD_WORDS`` words, and indexed together.
    """
    def search(held: dict[bytes, list[bytes]]) -> pa.RecordBatch:
        index = WordIndex([unpack_words(words) for copies in held.values() for words in copies])
        # Both copies of a stretch are indexed and so counted; what holds for one holds for the other.
        firsts = np.cumsum([0, *map(len, held.values())])[:-1]
        repeated = index.repeated_windows(window, firsts)
        found = {}
        for content, start, end in zip(held, index.starts[firsts].tolist(), index.ends[firsts].tolist()):
            edges = np.flatnonzero(np.diff(repeated[start:end], prepend=False, append=False))
            if len(edges):
                edges[1::2] += window - 1
                found[content] = edges.tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.list_(pa.int32()))], ["content", "spans"])

    def run(batches):
        held: dict[bytes, list[bytes]] = {}
        size, last = 0, None
        for batch in batches:
            for shard, content, words in zip(*(batch.column(n).to_pylist() for n in ("shard", "content", "words"))):
                if shard != last and size >= SHARD_WORDS * WORD_BYTES:
                    yield search(held)
                    held, size = {}, 0
                last = shard
                copies = held.setdefault(content, [])
                if len(copies) < 2:
                    copies.append(words)
                    size += len(words)
        if held:
            yield search(held)
    return run


def without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Texts without the words that their spans (start, end, start, end, ...) cover."""
    rows = []
    for text, edges in zip(texts, spans):
        words = (text or b"").split()
        total = len(words)
        if edges is not None and len(edges):
            edges = np.asarray(edges, dtype=np.int64).reshape(-1, 2)
            change = np.zeros(total + 1, dtype=np.int64)
            np.add.at(change, edges[:, 0], 1)
            np.add.at(change, edges[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        rows.append((total, total - len(words), text if len(words) == total else b" ".join(words)))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """The repeated spans of each text: (id, digest, spans), for texts that have any.

    ``texts`` has ``text`` (binary) and the columns ``id`` and ``digest`` that tell its
    rows apart; rows that agree in both must have equal texts.
    """
    spark, key = texts.sparkSession, ["id", "digest"]
    anchors = texts.mapInArrow(anchors_of(window), "id string, digest long, anchors array<long>")
    stored = scratch(spark, "anchors")
    anchors.write.parquet(stored)
    anchors = spark.read.schema(anchors.schema).parquet(stored).select(*key, F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    shared = shared.select("anchor", (F.col("n") > CROWDED).alias("crowded"))
    kept = anchors.join(shared, "anchor").groupBy(*key).agg(F.collect_set(F.struct("anchor", "crowded")).alias("found"))
    kept = kept.select(*key, F.col("found.anchor").alias("kept"), F.col("found.crowded").alias("crowded"))

    stretches = texts.join(kept, key).mapInArrow(
        stretches_of(window), "id string, digest long, first int, content binary, shard long, words binary")
    stored = scratch(spark, "stretches")
    stretches.write.parquet(stored)
    stretches = spark.read.schema(stretches.schema).parquet(stored)

    spans = (stretches.filter("words IS NOT NULL").select("shard", "content", "words")
             .repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(search_shards(window), "content binary, spans array<int>"))
    places = stretches.select(*key, "first", "content").join(spans, "content")
    places = places.select(*key, F.transform("spans", lambda edge: edge + F.col("first")).alias("spans"))
    return places.groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 35) -> DataFrame:
    """``docs`` with repeated passages taken out of their texts; adds ``n_words`` and ``n_removed``.

    A text that loses words keeps the others, joined by single spaces; any other
    text stays as it is, NULL included.  Every row is a text of its own, so all
    copies of a repeated passage go.  Ids may be NULL or repeated.  Columns
    named ``n_words`` or ``n_removed`` are replaced.
    """
    columns = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    text = docs[text_column].cast("binary")
    named = docs.select(F.struct(*[docs[name] for name in columns if name != text_column]).alias("row"), text.alias("text"),
                        F.coalesce(docs[id_column].cast("string"), F.lit("")).alias("id"))
    named = named.withColumn("digest", F.xxhash64("text"))
    spans = repeated_spans(named.select("id", "digest", "text"), window)
    cut_spans = F.pandas_udf(without_spans, "struct<n_words long, n_removed long, kept binary>")
    cut = named.join(spans, ["id", "digest"], "left").select("row", cut_spans("text", "spans").alias("cut"))
    return cut.select(
        *[(F.col("cut.kept").cast("string") if name == text_column else F.col("row")[name]).alias(name) for name in columns],
        "cut.n_words", "cut.n_removed")
