"""The least repair that makes each conversation a clean exchange of user and assistant.

A clean conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Blank turns and repeats must go.
Other turns may stay, change their role or go, and empty turns may be put in, each
at a price.  The cheapest edits follow from dynamic programming (Viterbi) over
the role that stands last.

Long conversations are cut into chunks, worked on in parallel from their ends to
their beginnings.  A chunk does not know yet what the turns behind it will cost, so it starts
from a speculative vector of costs, one for each role that may stand last.  Fix-up
passes then repeat the chunks whose successor came to another vector.  Vectors that differ only by a
constant lead to the same choices, and after a few turns nearly all do, so one pass
is mostly enough.  The costs, stitched together, then lead the way from the first turn on.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelake.llm.ordering import group_key, number_rows
from timelake.workspace import scratch

KEEP, DELETE, REROLE, INSERT, TRUNCATED = 0, 2, 1, 5, 5
CHUNK_TURNS = 8192

#: What stands last: nothing, a system, a user or an assistant turn.  The state that each role leads to, if it may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role of a turn that is put in, or given a new role, in each state.
DUE = ("u", "u", "a", "u")
#: The cost of ending in each state: what is missing is put in.
CLOSING = (0, 2 * INSERT, INSERT, 0)

VISIBLE = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

TRACE = T.StructType([
    T.StructField("audit", T.StringType()), T.StructField("cost", T.LongType()), T.StructField("fates", T.StringType()),
    T.StructField("put_in", T.ArrayType(T.StringType())), T.StructField("closing", T.StringType())])

Vector = tuple[int, int, int, int]


@lru_cache(maxsize=100_000)
def moves(after: Vector, letter: str) -> tuple[Vector, int, tuple]:
    """One turn, given the costs ``after`` it: the costs before it less their minimum, this minimum, and the way from each state.

    ``letter`` is the initial of the turn's role (``o`` for others), a capital if
    the turn is truncated, ``x`` if it is blank and ``y`` if it is a repeat.  A way is the initials of the edits,
    the next state, what becomes of the turn (``k`` kept, ``d`` deleted, else its new role), the roles put in
    before it, and the cost.
    """
    extra, ways = TRUNCATED if letter.isupper() else 0, []
    for state in range(4):
        options = {"D": (DELETE, state, "d")}
        if letter not in "xy":
            options["R"] = REROLE + extra, FOLLOWS[state][DUE[state]], DUE[state]
            if letter.lower() in FOLLOWS[state]:
                options["K"] = KEEP + extra, FOLLOWS[state][letter.lower()], "k"
        # The least total, then the edit that comes first in the alphabet.
        total, edit = min((cost + after[target], edit) for edit, (cost, target, _) in options.items())
        cost, target, fate = options[edit]
        ways.append((total, edit, target, fate, "", cost))
    for _ in range(2):
        for state in range(4):
            total, edits, target, fate, put_in, cost = ways[FOLLOWS[state][DUE[state]]]
            inserted = total + INSERT, "I" + edits, target, fate, DUE[state] + put_in, cost + INSERT
            ways[state] = min(ways[state], inserted)
    least = min(way[0] for way in ways)
    return tuple(way[0] - least for way in ways), least, tuple(way[1:] for way in ways)


def ways_through(letters: str, after: Vector) -> tuple[Vector, list[tuple]]:
    """The costs before a chunk (less their minimum), and the ways from each state at each of its turns."""
    ways = []
    for letter in reversed(letters):
        after, _, way = moves(after, letter)
        ways.append(way)
    return after, ways[::-1]


def as_vector(text: str) -> Vector:
    return tuple(map(int, text.split(",")))


def as_text(vector: Vector) -> str:
    return ",".join(map(str, vector))


@F.pandas_udf(T.StringType())
def costs_before(letters: pd.Series, after: pd.Series) -> pd.Series:
    """The costs before each chunk; NULL for NULL letters."""
    return pd.Series([None if text is None else as_text(ways_through(text, as_vector(costs))[0])
                      for text, costs in zip(letters, after)], dtype=object)


@F.pandas_udf(T.StringType())
def exits(letters: pd.Series, after: pd.Series) -> pd.Series:
    """The states in which the best ways through a chunk end, from each of the four states."""
    found = []
    for text, costs in zip(letters, after):
        states = [0, 1, 2, 3]
        for way in ways_through(text, as_vector(costs))[1]:
            states = [way[state][1] for state in states]
        found.append("".join(map(str, states)))
    return pd.Series(found, dtype=object)


@F.pandas_udf(TRACE)
def traced(letters: pd.Series, after: pd.Series, entry: pd.Series, last: pd.Series) -> pd.DataFrame:
    """The edits of each chunk from its ``entry`` state, and what they do to each turn; ``last`` chunks are closed."""
    rows = []
    for text, costs, state, is_last in zip(letters, after, entry, last):
        state, audit, total, fates, put_in = int(state), [], 0, [], []
        for way in ways_through(text, as_vector(costs))[1]:
            edits, state, fate, before, cost = way[state]
            audit.append(edits)
            fates.append(fate)
            put_in.append(before)
            total += cost
        closing = ""
        while is_last and CLOSING[state]:
            closing += DUE[state]
            state = FOLLOWS[state][DUE[state]]
        rows.append(("".join(audit) + "I" * len(closing), total + INSERT * len(closing), "".join(fates), put_in, closing))
    return pd.DataFrame(rows, columns=TRACE.names)


def with_costs_after(chunks: DataFrame) -> DataFrame:
    """Chunks of long conversations with the costs ``after`` them and their ``entry`` state."""
    spark = chunks.sparkSession
    following = Window.partitionBy("conversation").orderBy("chunk")
    closing = F.lit(as_text(CLOSING))
    state = chunks.withColumn("after", closing).withColumn("before", costs_before("letters", "after"))
    while True:
        path = scratch(spark, "turn-costs")
        state.write.parquet(path)
        known = spark.read.schema(state.schema).parquet(path).withColumn("known", F.coalesce(F.lead("before").over(following), closing))
        stale = F.col("known") != F.col("after")
        if known.filter(stale).isEmpty():
            break
        again = costs_before(F.when(stale, F.col("letters")), "known")
        state = known.withColumn("before", F.coalesce(again, "before")).withColumn("after", F.col("known")).drop("known")
    ends = known.select("conversation", "chunk", exits("letters", "after").alias("exits")).groupBy("conversation").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("chunk", "exits"))), lambda c: c["exits"]).alias("exits"))
    entries = F.aggregate("exits", F.lit("0"), lambda so_far, end: F.concat(
        so_far, F.substring(end, F.substring(so_far, -1, 1).cast("int") + 1, F.lit(1))))
    return known.join(ends.select("conversation", entries.alias("entries")), "conversation").withColumn(
        "entry", F.substring("entries", F.col("chunk").cast("int") + 1, F.lit(1))).select(*chunks.columns, "after", "entry")


def repair(turns: DataFrame, id_column: str = "conv_id", chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Audits, one row per conversation, and the repaired turns.

    ``turns`` has the columns ``turn``, ``role`` and ``text`` besides the id.  A
    conversation's turns are taken by ``turn``, NULL first, those with equal numbers by role and text.
    Rows with a NULL id form a conversation of their own; NULL texts are blank and
    NULL roles are neither system, user nor assistant.  Other columns are ignored.

    Audits: ``id``, ``gaps`` (numbers missing between the first and the last turn), ``blank``, ``duplicate`` and ``truncated`` turns (each
    counted once, as the first of these that fits), ``illegal`` pairs of neighbours, the
    ``cost`` of the repair, and ``audit``, the initials of its edits in order (Keep, Rerole, Delete, Insert).
    Repaired turns: ``id``, ``chunk`` and ``position`` (which order them), ``role`` and ``text``.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col(id_column).alias("id"), group_key(F.col(id_column)).alias("conversation"), "turn", "role", "text")
    numbered = number_rows(rows, "conversation", ["turn", "role", "text"])
    numbered = numbered.withColumn("chunk", F.floor(F.col("place") / chunk_turns))

    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = numbered.select("conversation", "place", F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).alias("said"))
    first = said.groupBy("conversation", "said").agg(F.min("place").alias("place")).select("conversation", "place", F.lit(True).alias("new"))
    initial = F.when(role.rlike("^[sua]"), F.substring(role, 1, 1)).otherwise("o")
    letter = F.when(~text.rlike(VISIBLE), "x").when(F.col("new").isNull(), "y").when(
        ~text.rlike(FINISHED), F.upper(initial)).otherwise(initial)
    marked = numbered.join(first, ["conversation", "place"], "left").select(
        "id", "conversation", "chunk", "size", F.struct("place", letter.alias("letter"), initial.alias("initial")).alias("mark"))
    marks = F.array_sort(F.collect_list("mark"))
    chunks = marked.groupBy("conversation", "chunk", "size").agg(F.first("id").alias("id"), marks.alias("marks")).select(
        "id", "conversation", "chunk", "size", F.array_join("marks.letter", "").alias("letters"),
        F.array_join("marks.initial", "").alias("initials"))
    path = scratch(spark, "turn-marks")
    chunks.write.parquet(path)
    chunks = spark.read.schema(chunks.schema).parquet(path)

    ready = chunks.filter(F.col("size") <= chunk_turns).withColumns({"after": F.lit(as_text(CLOSING)), "entry": F.lit("0")})
    long = chunks.filter(F.col("size") > chunk_turns)
    if not long.isEmpty():
        ready = ready.unionByName(with_costs_after(long))
    last = (F.col("chunk") + 1) * chunk_turns >= F.col("size")
    edited = ready.withColumn("edits", traced("letters", "after", "entry", last)).select("*", "edits.*").drop("edits")
    path = scratch(spark, "turn-edits")
    edited.write.parquet(path)
    edited = spark.read.schema(edited.schema).parquet(path)
    return audits(edited, numbered), repaired_turns(edited, numbered, chunk_turns)


def audits(edited: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row per conversation (see ``repair``)."""
    next_initial = F.lead(F.substring("initials", 1, 1), 1, "").over(Window.partitionBy("conversation").orderBy("chunk"))
    neighbours = F.concat("initials", next_initial)
    legal = F.regexp_count(neighbours, F.lit("(?=su|ua|au)"))
    counted = edited.select(
        "id", "conversation", "chunk", "cost", "audit", (F.length(neighbours) - 1 - legal).alias("illegal"),
        *[F.regexp_count("letters", F.lit(letters)).alias(name)
          for name, letters in (("blank", "x"), ("duplicate", "y"), ("truncated", "[A-Z]"))])
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "audit")))
    summed = counted.groupBy("conversation").agg(
        F.first("id").alias("id"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(F.transform(in_order, lambda c: c["audit"]), "").alias("audit"))
    spans = numbered.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return summed.join(spans, "conversation").select("id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(edited: DataFrame, numbered: DataFrame, chunk_turns: int) -> DataFrame:
    """The turns that the edits leave or put in (see ``repair``)."""
    at = (F.col("place") % chunk_turns + 1).cast("int")
    names = F.create_map(*map(F.lit, ("u", "user", "a", "assistant")))

    def empty_turns(roles: Column) -> Column:
        return F.transform(F.filter(F.split(roles, ""), lambda r: r != ""), lambda r: F.struct(names[r].alias("role"), F.lit("").alias("text")))

    fate = F.substring("fates", at, F.lit(1))
    own = F.struct(F.coalesce(names[fate], F.col("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    left = F.concat(
        empty_turns(F.get("put_in", at - 1)), F.when(fate == "d", F.array().cast("array<struct<role:string,text:string>>")).otherwise(F.array(own)),
        empty_turns(F.when(F.col("place") == F.col("size") - 1, F.col("closing")).otherwise("")))
    joined = numbered.join(edited.select("conversation", "chunk", "fates", "put_in", "closing"), ["conversation", "chunk"])
    turns = joined.select("id", "chunk", "place", F.posexplode(left).alias("k", "turn"))
    return turns.select("id", "chunk", F.struct("place", "k").alias("position"), "turn.role", "turn.text")


def turn_digests(turns: DataFrame) -> DataFrame:
    """(conversation, repaired_sha256): the hash of each repaired conversation, written ``role:text`` and one turn a line.

    ``conversation`` is the ``group_key`` of the id.  A chunk's lines are joined
    first.  A hash needs its text in order, so one task reads the chunks of a
    conversation, one after the other, and keeps none of them.
    """
    line = F.concat_ws(":", "role", "text")
    lines = F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
    texts = turns.groupBy(group_key(F.col("id")).alias("conversation"), "chunk").agg(
        F.array_join(F.transform(lines, lambda t: t["line"]), "\n").alias("lines"))

    def digests(batches):
        conversation, digest = None, sha256()
        for batch in batches:
            found = []
            for key, text in zip(batch["conversation"], batch["lines"]):
                if key == conversation:
                    digest.update(b"\n")
                else:
                    found.append((conversation, digest.hexdigest()))
                    conversation, digest = key, sha256()
                digest.update(text.encode())
            yield pd.DataFrame([f for f in found if f[0] is not None], columns=["conversation", "repaired_sha256"])
        if conversation is not None:
            yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["conversation", "repaired_sha256"])

    in_order = texts.repartition("conversation").sortWithinPartitions("conversation", "chunk")
    return in_order.mapInPandas(digests, "conversation string, repaired_sha256 string")
