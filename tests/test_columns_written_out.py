"""Lookup fields, list sizes and one row per key, with expected values written out.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.events import base_event, coded, frame
from timelake.functions import size_or_null, struct_fields


def test_struct_fields_are_null_wherever_the_struct_is_missing(spark):
    payload = base_event()["event"]
    events = frame(spark, [
        base_event(eventId="full"), base_event(eventId="no payload", event=None),
        base_event(eventId="no lookup", event={**payload, "severity": None}),
        base_event(eventId="half", event={**payload, "severity": {"id": None, "name": " Low "}})])
    rows = events.select("eventId", *struct_fields(F.col("event").getField("severity"), "severity", ("id", "name")))
    assert rows.columns == ["eventId", "severity_id", "severity_name"]
    assert {tuple(r) for r in rows.collect()} == {
        ("full", 3, "low"), ("no payload", None, None), ("no lookup", None, None), ("half", None, " Low ")}


def test_list_sizes_count_null_elements_and_tell_null_from_empty(spark):
    lists = {"two": [coded("ICD", "10", 1), None], "empty": [], "null": None}
    events = frame(spark, [base_event(eventId=name, event={"diagnosis": found}) for name, found in lists.items()]
                   + [base_event(eventId="no payload", event=None)])
    sizes = events.select("eventId", size_or_null(F.col("event").getField("diagnosis")).alias("n")).collect()
    assert {r.eventId: r.n for r in sizes} == {"two": 2, "empty": 0, "null": None, "no payload": None}
