"""Packing token pieces into as few fixed-length sequences as possible.

Which pieces share a sequence depends only on their lengths, and there are at
most ``capacity`` different lengths.  So the packing is planned on the counts
per length: first Martello and Toth's reduction fixes small sets that are at
least as good as any other set with the same longest piece, then best fit
places the remainder, longest first.  The plan says where the n-th piece of each
length goes; the pieces are numbered in parallel and look their places up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timelake.workspace import scratch

#: Sequences filled alike: how many, and the (length, count) of the pieces in each, in order.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


class Lengths:
    """Counts of the pieces not yet placed, by length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] = count

    def longest(self, room: int) -> int:
        """The greatest length up to ``room`` that is left; 0 if none."""
        found = np.flatnonzero(self.left[: max(room, 0) + 1])
        return int(found[-1]) if found.size else 0

    def shortest(self, n: int) -> list[int]:
        """The ``n`` shortest pieces left (fewer if there are fewer)."""
        out: list[int] = []
        for length in np.flatnonzero(self.left)[:n]:
            out += [int(length)] * int(min(self.left[length], n - len(out)))
        return out

    def best_pair(self, room: int) -> int:
        """The greatest sum of two pieces left that fits into ``room``; 0 if none does."""
        best = 0
        for length in np.flatnonzero(self.left[: room // 2 + 1]):
            self.left[length] -= 1
            partner = self.longest(room - int(length))
            self.left[length] += 1
            if partner:
                best = max(best, int(length) + partner)
        return best

    def greatest_smaller(self, room: int) -> int:
        """The greatest length that is the smaller one of two pieces left that fit into ``room``; 0 if none."""
        for length in np.flatnonzero(self.left[: room // 2 + 1])[::-1]:
            rest = self.left[length : room - int(length) + 1].sum()
            if rest >= 2:
                return int(length)
        return 0


def dominating_set(lengths: Lengths, longest: int, capacity: int) -> tuple[int, ...] | None:
    """What to put beside a piece of length ``longest`` without losing optimality; None if that isn't proven.

    A set dominates if the pieces of any other set that fits can be swapped,
    one by one or together, into the places of its pieces.  ``lengths`` no
    longer counts the piece itself.
    """
    room = capacity - longest
    partner = lengths.longest(room)
    if not partner:
        return ()
    shortest = lengths.shortest(3)
    if partner == room or sum(shortest[:2]) > room or len(shortest) < 2:
        return (partner,)
    if len(shortest) == 3 and sum(shortest) <= room:
        return None
    if lengths.best_pair(room) <= partner:
        return (partner,)
    lengths.left[partner] -= 1
    third = lengths.longest(room - partner)
    lengths.left[partner] += 1
    if third and third >= lengths.greatest_smaller(room):
        return (partner, third)
    return None


def fix_dominating(lengths: Lengths, capacity: int) -> list[Pattern]:
    """Fix every set proven to dominate, from the longest piece down, and take its pieces away."""
    fixed: list[Pattern] = []
    for length in range(capacity, 0, -1):
        while lengths.left[length]:
            lengths.left[length] -= 1
            others = dominating_set(lengths, length, capacity)
            lengths.left[length] += 1
            if others is None:
                break
            members = {x: (length, *others).count(x) for x in (length, *others)}
            times = min(int(lengths.left[x]) // n for x, n in members.items())
            for x, n in members.items():
                lengths.left[x] -= times * n
            fixed.append((times, tuple(members.items())))
    return fixed


def best_fit(lengths: Lengths, capacity: int) -> list[Pattern]:
    """Place the pieces left, longest first, each into the fullest sequence that has room for it."""
    started: dict[int, list[Pattern]] = {}
    rooms = np.zeros(capacity + 1, dtype=bool)

    def put(room: int, pattern: Pattern) -> None:
        started.setdefault(room, []).append(pattern)
        rooms[room] = True

    for length in np.flatnonzero(lengths.left)[::-1].tolist():
        count = int(lengths.left[length])
        while count:
            fitting = np.flatnonzero(rooms[length:])
            if fitting.size:
                room = length + int(fitting[0])
                number, held = started[room].pop()
                rooms[room] = bool(started[room])
            else:
                room, number, held = capacity, count, ()
            each = min(room // length, count)
            filled = min(number, count // each)
            put(room - each * length, (filled, (*held, (length, each))))
            if held and filled < number:
                put(room, (number - filled, held))
            count -= filled * each
        lengths.left[length] = 0
    return [pattern for patterns in started.values() for pattern in patterns]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place every piece; ``counts`` gives the number of pieces by length (1 to ``capacity``)."""
    lengths = Lengths(counts, capacity)
    return fix_dominating(lengths, capacity) + best_fit(lengths, capacity)


#: In a key, the place of a length above the number of a piece among those of its length.
LENGTH_UNIT = 1 << 44


def places(patterns: list[Pattern]) -> np.ndarray:
    """The plan as runs of pieces, sorted by key: (key of the first piece, pieces in each sequence,
    first sequence, offset of the first piece).
    """
    runs, placed, sequence = [], {}, 0
    for number, members in patterns:
        offset = 0
        for length, each in members:
            first = placed.get(length, 0)
            runs.append((length * LENGTH_UNIT + first, each, sequence, offset))
            placed[length] = first + number * each
            offset += length * each
        sequence += number
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, ids: str, capacity: int) -> DataFrame:
    """One row for each piece of at most ``capacity`` ids: ``piece``, ``start`` and ``length`` are added.

    ``ids`` names a binary column of packed 32-bit ids; it is cut along.  Rows without ids give no piece.
    """
    size = F.octet_length(ids) / F.lit(4)
    numbers = F.sequence(F.lit(0), F.greatest(F.ceil(size / capacity).cast("int") - 1, F.lit(0)))
    pieces = docs.withColumn("piece", F.explode(F.when(size > 0, numbers)))
    pieces = pieces.withColumn("start", F.col("piece").cast("long") * capacity)
    pieces = pieces.withColumn(ids, F.substring(F.col(ids), F.col("start").cast("int") * 4 + 1, F.lit(4 * capacity)))
    return pieces.withColumn("length", F.octet_length(ids).cast("long") / 4).withColumn(
        "length", F.col("length").cast("long"))


def pack(pieces: DataFrame, key: list[str], capacity: int, group_rows: int = 250_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Within a sequence the pieces lie without gaps from offset 0.  Equal inputs
    give equal packings if ``key`` is unique; repeated keys still get places of
    their own.  The pieces are stored once in the shared folder, then numbered
    within groups of one length and about ``group_rows`` rows at most, so a
    length that a large share of the pieces has is spread over many tasks.
    """
    spark = pieces.sparkSession
    stored = scratch(spark, "pieces")
    pieces.write.parquet(stored)
    pieces = spark.read.schema(pieces.schema).parquet(stored)

    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = spark.sparkContext.broadcast(places(plan_sequences(counts, capacity)))
    lots = max(16, -(-sum(counts.values()) // group_rows))

    pieces = pieces.withColumn("__lot", F.pmod(F.xxhash64(*key), F.lit(lots)))
    sizes = pieces.groupBy("length", "__lot").agg(F.count("*").alias("__size"))
    before = Window.partitionBy("length").orderBy("__lot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "__lot", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
    numbered = pieces.withColumn(
        "__number", F.row_number().over(Window.partitionBy("length", "__lot").orderBy(*key)) - 1)
    numbered = numbered.join(sizes, ["length", "__lot"])

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table, lengths = runs.value, length.to_numpy(np.int64)
        keys = lengths * LENGTH_UNIT + number.to_numpy(np.int64)
        run = table[np.searchsorted(table[:, 0], keys, side="right") - 1]
        nth = keys - run[:, 0]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 1],
                             "offset": run[:, 3] + nth % run[:, 1] * lengths})

    spot: Column = place("length", F.col("__before") + F.col("__number"))
    columns = [name for name in pieces.columns if name != "__lot"]
    return numbered.withColumn("__place", spot).select(*columns, "__place.sequence_id", "__place.offset")
