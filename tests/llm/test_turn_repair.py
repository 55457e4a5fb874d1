"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from timelake.llm.ordering import group_key
from timelake.llm.turn_repair import repair, turn_digests

RANDOM = random.Random(5)
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows: list[tuple]) -> list[str]:
    found, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not visible:
            found.append("blank")
        elif (role or "", text) in seen:
            found.append("duplicate")
        else:
            found.append("" if visible[-1] in ".!?" else "truncated")
        seen.add((role or "", text))
    return found


def cheapest(rows: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """The first of all edit sequences by cost, then alphabetically, that leaves a clean conversation."""
    wrong, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("u", "a"):
            if role in MAY_FOLLOW[last]:
                heapq.heappush(queue, (cost + 5, audit + "I", at, role, (*out, (NAMES[role], ""))))
        if at == len(rows):
            continue
        _, own, text = rows[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, out))
        if wrong[at] in ("", "truncated"):
            extra = 5 * (wrong[at] == "truncated")
            if own and own[0] in MAY_FOLLOW[last]:
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, own[0], (*out, (own, text))))
            for role in ("u", "a"):
                if role in MAY_FOLLOW[last]:
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, role, (*out, (NAMES[role], text))))


def plain_repair(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: [(v is not None, v or 0) if i == 0 else (v is not None, v or "") for i, v in enumerate(r)])
    wrong, numbers = faults(rows), [r[0] for r in rows if r[0] is not None]
    pairs = [((a[1] or "")[:1], (b[1] or "")[:1]) for a, b in zip(rows, rows[1:])]
    cost, audit, out = cheapest(rows)
    text = "\n".join(f"{role}:{said}" for role, said in out)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[wrong.count(w) for w in ("blank", "duplicate", "truncated")],
            sum(p not in {("s", "u"), ("u", "a"), ("a", "u")} for p in pairs), cost, audit, sha256(text.encode()).hexdigest())


def made_conversation(n: int) -> list[tuple]:
    roles = RANDOM.choice([["user", "assistant"], ["user", "assistant", "system", "tool", None, ""]])
    texts = ["Yes.", "No!", "Why?\n", "cut off", "x. y", "", " \t", None, *[f"Line {i}." for i in range(12)]]
    rows = []
    for turn in range(n):
        role = roles[turn % 2] if RANDOM.random() < 0.6 else RANDOM.choice(roles)
        rows.append((RANDOM.choice([turn, turn, turn, None, turn + 3]), role, RANDOM.choice(texts)))
    return rows


@pytest.mark.parametrize("chunk_turns", [3, 1000])
def test_repair_equals_a_plain_search(spark, chunk_turns):
    talks = {i: made_conversation(RANDOM.randint(1, 14)) for i in range(120)}
    talks[None] = made_conversation(5)
    talks[2 ** 60 + 1] = [(i, "tool", f"Step {i}.") for i in range(40)]
    talks[2 ** 60] = [(1, "user", "again.")] * 30
    rows = [(i, *row, "kept out") for i, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size string")
    audits, turns = repair(table, chunk_turns=chunk_turns)
    joined = audits.withColumn("conversation", group_key(F.col("id"))).join(turn_digests(turns), "conversation", "left").drop("conversation")
    found = {r.id: tuple(r)[1:] for r in joined.collect()}
    for i, talk in talks.items():
        expected = plain_repair(talk)
        assert found[i][:-1] == expected[:-1], (talk, found[i], expected)
        assert (found[i][-1] or sha256(b"").hexdigest()) == expected[-1]
    assert len(found) == len(talks)


def test_no_conversations(spark):
    audits, turns = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.collect() == [] and turn_digests(turns).collect() == []
