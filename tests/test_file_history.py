"""The ledger of file versions, field kinds, missed documents and the table cleanup.  All files and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest

from timelake.jobs.landing import ingest_with_backfill
from timelake.plans.file_history import field_kind_history, ingest_ledger
from timelake.sources.json_values import later_pieces
from timelake.workspace import scratch


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, 6)


def landed(spark, *versions):
    """(path, body, day) of each version as a table of files."""
    rows = [(n, path, body, day(on)) for n, (path, body, on) in enumerate(versions, 1)]
    return spark.createDataFrame(rows, "file_id long, path string, body string, modified_at timestamp")


def test_ledger_follows_every_version(spark):
    files = landed(spark, ("a.json", '{"eventId": "1"}', 1), ("a.json", "[{}, {}]", 2), ("a.json", "{", 3), ("b/_x/c.json", "{}", 1),
                   ("d.json", "", 1), ("e.json", "{}", 9), ("f.json", "{}", 4), ("f.json", "[]", 4))
    runs = spark.createDataFrame([(1, day(1), "completed"), (2, day(2), "stopped"), (3, day(3), "completed"), (4, day(5), "completed")],
                                 "run_id long, started_at timestamp, outcome string")
    found = {r.file_id: tuple(r)[3:] for r in ingest_ledger(files, runs).collect()}
    nothing = (None, None, None)
    assert found == {
        1: ("ingested", 1, 1, False), 2: ("superseded", *nothing), 3: ("ingested", 3, 1, True), 4: ("hidden", *nothing),
        5: ("ingested", 1, 0, False), 6: ("pending", *nothing), 7: ("superseded", *nothing), 8: ("ingested", 4, 0, False)}
    idle = ingest_ledger(files, runs.filter("outcome = 'stopped'")).groupBy("status").count().collect()
    assert dict(map(tuple, idle)) == {"hidden": 1, "superseded": 3, "pending": 4}


def test_field_kinds_over_time(spark):
    files = landed(
        spark, ("a.json", '{"id": 1, "event": {"list": [1.0, "x", null, [true]]}}', 2), ("b.json", '[{"id": 2e0}, {"id": 3}]\n{"id": "later"}', 1),
        ("c.json", '{"id": 123456789012345678901234567890, "ID": {}}', 2), ("_d.json", '{"id": true}', 1), ("e.json", '{"id": [}', 1),
        ("f.json", '[{"id": []}, 1]', 1), ("g.json", " ", 1))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in field_kind_history(files).collect()}
    assert found == {
        ("id", "integer"): (3, 3, day(1), day(2), 3), ("id", "number"): (1, 1, day(1), day(1), 2), ("ID", "object"): (1, 1, day(2), day(2), 3),
        ("event", "object"): (1, 1, day(2), day(2), 1), ("event.list", "array"): (1, 1, day(2), day(2), 1),
        **{("event.list[]", kind): (1, 1, day(2), day(2), 1) for kind in ("number", "string", "null", "array")},
        ("event.list[][]", "boolean"): (1, 1, day(2), day(2), 1)}


@pytest.mark.parametrize("text,pieces", [
    ('{"a": 1}', []), ("{}\n \n", []), ('{}\n{"a": 1}\n{"b": "}"}', ['{"a": 1}', '{"b": "}"}']), ('{} {"a":\n1} [{},\n{}]', ['{"a":\n1}', "[{},\n{}]"]),
    ('[] oops {"a": 1}\r\n{"b": 2}', ['oops {"a": 1}', '{"b": 2}']), ('{}\n[1,\n{"a": 1}\n]', ["[1,", '{"a": 1}', "]"]),
    ('{}{"a": 1, "a": 2}\n7', ['{"a": 1, "a": 2}', "7"]), ('{}\n{"cut', ['{"cut']), ("{}\n" + "[" * 100_000, ["[" * 100_000])])
def test_pieces_after_the_first_value(text, pieces):
    assert later_pieces(text) == pieces


def test_backfill_recovers_what_the_ingest_lost(spark):
    root = tempfile.mkdtemp(prefix="timelake-test-")
    bodies = {"lines.json": '{"eventId": "1", "note": "n"}\n{"eventId": "2"}\n[{"eventId": "3"}, {"eventId": "3"}]\n cut {\n', "whole.json": '{"eventId": "4"}',
              "corrupt.json": 'text\n{"eventId": "5"}', "empty.json": " ", "_hidden.json": '{}\n{"eventId": "6"}'}
    for name, body in bodies.items():
        with open(os.path.join(root, name), "w") as handle:
            handle.write(body)
    table = f"raw_{uuid.uuid4().hex[:12]}"
    missed = ingest_with_backfill(spark, root, table, scratch(spark, "raw-table"))
    assert missed.columns == spark.table(table).columns
    expected = [("2", None), ("3", None), ("3", None), (None, "cut {")]
    assert sorted(((r.eventId, r._corrupt_record) for r in missed.collect()), key=repr) == sorted(expected, key=repr)
    assert spark.table(table).count() == 3 + len(expected)
