"""Flat layouts and reports on hand-built documents, including NULL, empty and odd lists."""

from __future__ import annotations

import copy

from tests.events import base_event, coded, frame
from timelake.operators import cross_explode, expansion_rows
from timelake.plans.flatten import enrich_events, flatten_records
from timelake.schema import RAW_EVENT_COLUMNS


def flat_one(spark, doc):
    return flatten_records(frame(spark, [doc])).first().asDict()


def test_flatten_full_document(spark):
    row = flat_one(spark, base_event())
    assert list(row) == RAW_EVENT_COLUMNS
    assert row["complaints_id"] == "7, 8" and row["complaints_name"] == "cough, fever"
    assert row["diagnosis_book"] == "ICD" and row["diagnosis_version"] == 10
    assert row["diagnosis_leaf_code"] == "L1, L2"
    assert row["diagnosticHypothesis_book"] == "" and row["diagnosticHypothesis_version"] is None
    assert row["diagnosticHypothesis_leaf_code"] == ""
    assert row["channel"] == "app"


def test_flatten_null_payload(spark):
    row = flat_one(spark, base_event(event=None))
    assert row["complaints_id"] == "" and row["complaints_name"] == ""
    others = [c for c in RAW_EVENT_COLUMNS[6:] if not c.startswith("complaints")]
    assert all(row[c] is None for c in others)


def test_flatten_null_book_and_leaf_skip(spark):
    doc = base_event()
    doc["event"]["diagnosis"][0]["book"] = None
    doc["event"]["diagnosis"][0]["leaf"] = None
    row = flat_one(spark, doc)
    assert row["diagnosis_book"] == "ALT"
    assert row["diagnosis_leaf_code"] == "L2"
    assert row["diagnosis_chapter_code"] == "C1, C2"


def test_flatten_two_book_delimiters(spark):
    doc = base_event()
    doc["event"]["diagnosis"][0]["book"] = "ICD,BR"
    doc["event"]["diagnosticHypothesis"] = [coded("ICD,BR", "11", 3)]
    row = flat_one(spark, doc)
    assert row["diagnosis_book"] == "ICD,BR"
    assert row["diagnosticHypothesis_book"] == "ICD"


def test_flatten_lenient_versions(spark):
    doc = base_event()
    doc["event"]["diagnosis"][0]["version"] = "10.5"
    assert flat_one(spark, doc)["diagnosis_version"] == 10
    doc["event"]["diagnosis"][0]["version"] = "x"
    assert flat_one(spark, doc)["diagnosis_version"] is None


def test_enrich_keeps_pairs_and_period(spark):
    doc = base_event()
    doc["event"]["diagnosis"].insert(1, None)
    row = enrich_events(frame(spark, [doc])).first()
    assert [tuple(e) for e in row["diagnosis_leaf"]] == [("L1", "Leaf 1"), (None, None), ("L2", "Leaf 2")]
    assert row["diagnosticHypothesis_leaf"] == []
    assert (row["ano"], row["mes"]) == (2024, 3)
    assert enrich_events(frame(spark, [base_event(event=None)])).first()["diagnosis_leaf"] is None


def test_cross_explode_size_matches_formula(spark):
    doc = base_event()
    doc["event"]["diagnosticHypothesis"] = [coded("ICD", "10", 5)] * 3
    events = frame(spark, [doc, base_event(eventId="e9", event=None)])
    from pyspark.sql import functions as F

    d = F.col("event").getField("diagnosis")
    h = F.col("event").getField("diagnosticHypothesis")
    arrays = {"a": d.getField("leaf").getField("code"), "b": d.getField("chapter").getField("code"),
              "c": h.getField("leaf").getField("code")}
    product = cross_explode(events, arrays).groupBy("eventId").count().collect()
    sizes = events.select("eventId", expansion_rows(d, d, h).alias("n")).collect()
    assert {r["eventId"]: r["count"] for r in product} == {r["eventId"]: r["n"] for r in sizes}
    assert {r["eventId"]: r["n"] for r in sizes} == {"e1": 12, "e9": 1}


def test_flatten_keeps_row_count(spark):
    docs = [copy.deepcopy(base_event(eventId=f"e{i}")) for i in range(10)] + [base_event(event=None)] * 3
    assert flatten_records(frame(spark, docs)).count() == 13
