"""Statistics over the event feed against reference SQL, and on small hand-built feeds.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, rows_of
from tests.events import base_event, coded, frame
from timelake.jobs import statistics
from timelake.jobs import statistics_sql as sql
from timelake.plans.diagnoses import code_catalog, hypothesis_outcomes, monthly_diagnosis_counts
from timelake.plans.history import event_changes, report_corrections

CASES = [
    (statistics.monthly_diagnosis_counts, sql.MONTHLY_DIAGNOSIS_COUNTS_SQL),
    (statistics.hypothesis_outcomes, sql.HYPOTHESIS_OUTCOMES_SQL),
    (statistics.code_catalog, sql.CODE_CATALOG_SQL),
    (statistics.report_corrections, sql.REPORT_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    found = job(spark, medium_dir)
    columns, expected = duck_rows(statement, medium_dir, ("timeline_events", "tenants", "ingest_runs"))
    assert found.columns == columns and expected
    assert rows_of(found.collect()) == expected


def lists(*leaves: int, hypotheses: tuple[int, ...] = ()) -> dict:
    return {"diagnosis": [coded("ICD", "10", n) for n in leaves], "diagnosticHypothesis": [coded("ICD", "10", n) for n in hypotheses]}


def test_all_newest_versions_count_together(spark):
    day = "2024-03-0"
    events = [base_event(updatedAt=day + "2", event=lists(1, 1)), base_event(updatedAt=day + "2", event=lists(2)),
              base_event(updatedAt=day + "1", event=lists(3)), base_event(eventId="e2", updatedAt=day + "1", event=lists(1)),
              base_event(eventId="e3", updatedAt=day + "1", event=None), base_event(eventId=None), base_event(updatedAt="n/a")]
    for feed in (events, events * 3):
        rows = monthly_diagnosis_counts(frame(spark, feed)).filter("level = 'leaf'").collect()
        assert {(r.code, r.events, r.month_events) for r in rows} == {("L1", 2, 3), ("L2", 1, 3)} and len(rows) == 2


def test_hypotheses_meet_diagnoses_of_any_version(spark):
    events = [base_event(event=lists(hypotheses=(1, 2))), base_event(updatedAt="2020-01-01", event=lists(2, 3)),
              base_event(eventId="e2", event=lists(hypotheses=(1,))), base_event(eventId=None, event=lists(1, hypotheses=(1,)))]
    for feed in (events, events * 2):
        found = {tuple(r) for r in hypothesis_outcomes(frame(spark, feed)).collect()}
        assert found == {("L1", "L2", 1, 2), ("L1", "L3", 1, 2), ("L2", "L2", 1, 1), ("L2", "L3", 1, 1), ("L1", None, 1, 2)}


def test_catalog_breaks_ties_by_code_point(spark):
    def titled(title, parent):
        return {"leaf": {"code": "L", "title": title}, "block": {"code": parent, "title": None}}

    events = [base_event(event={"diagnosis": [titled("a", "B2"), titled("Z", "B1"), titled(None, None), None]}), base_event(event=None)]
    found = {(r.level, r.code): tuple(r)[2:] for r in code_catalog(frame(spark, events)).collect()}
    assert found == {("leaf", "L"): ("Z", "B1", 3, 2, 2), ("block", "B1"): (None, None, 1, 0, 0), ("block", "B2"): (None, None, 1, 0, 0)}


def test_only_documents_that_change_a_report_correct_it(spark):
    delivered, late = dt.datetime(2024, 4, 1, 4), dt.datetime(2024, 4, 9)
    other = {**base_event()["event"], "severity": {"id": 9, "name": "high"}}

    def landed(event_id, day, when, event=None):
        return base_event(eventId=event_id, updatedAt=f"2024-03-{day}", receivedAt=when, event=event or base_event()["event"])

    events = [
        landed("same", "05", delivered), landed("same", "05", late), landed("older", "05", delivered), landed("older", "04", late, other),
        landed("newer", "05", delivered), landed("newer", "06", late, other), landed("newer-equal", "05", delivered), landed("newer-equal", "06", late),
        landed("added", "05", late), landed(None, "05", late), landed(None, "05", late)]
    tenants = spark.createDataFrame([(33,)], "tenantId long")
    deliveries = spark.createDataFrame([(2024, 3, delivered)], "ano int, mes int, delivered_at timestamp")
    found = report_corrections(frame(spark, events), tenants, deliveries).collect()
    assert sorted((r.eventId or "", r.change, r.severity_name) for r in found) == [
        ("", "added", "low"), ("added", "added", "low"), ("newer", "changed", "high")]
    assert report_corrections(frame(spark, events), tenants, deliveries.limit(0)).count() == 0


def test_changes_follow_the_versions_of_an_event(spark):
    other = {**base_event()["event"], "severity": {"id": 9, "name": None}}
    events = [base_event(updatedAt=None), base_event(updatedAt="2024-03-01", channel="web"), base_event(updatedAt="2024-03-02", channel="web", event=other)]
    expected = {("2024-03-01", "channel", None, "app", "web"), ("2024-03-02", "severity_id", "2024-03-01", "3", "9"),
                ("2024-03-02", "severity_name", "2024-03-01", "low", None)}
    for feed in (events, events * 2):
        found = event_changes(frame(spark, feed)).collect()
        assert {tuple(r)[1:] for r in found} == expected and len(found) == 3


def test_last_changes_lead_to_the_latest_versions(spark, small_dir):
    from timelake.jobs.timeline import latest_event_versions

    changes = statistics.event_change_log(spark, small_dir)
    last = changes.groupBy("eventId", "field").agg(F.max_by(F.struct("new_value"), "updatedAt").alias("v"))
    latest = {r.eventId: r for r in latest_event_versions(spark, small_dir).filter("eventId IS NOT NULL").collect()}
    rows = last.collect()
    assert rows
    for row in rows:
        value = latest[row.eventId][row.field]
        assert row.v.new_value == (None if value is None else str(value))


def test_file_conditions(spark):
    one, two = json.dumps({"a": 1}), json.dumps([{"a": "]"}, {}])
    # Deliberately broken and odd files.
    cases = {
        ("x/_a.json", one): "hidden", (".d/a.json", ""): "hidden", ("a.json", " \n"): "empty", ("a.log", "done: 3"): "corrupt",
        ("a.json", one[:-1]): "corrupt", ("a.json", "5"): "corrupt", ("a.json", "[1]"): "corrupt", ("a.json", "null"): "corrupt",
        ("a.json", one): None, ("a.json", two + "\n\t "): None, ("a.json", "[]"): None, ("a.json", f"{one}\n{one}"): "json_lines",
        ("a.json", f"{one},{one}"): "json_lines", ("a.json", f"{one}] x"): "json_lines", ("a.json", f"{two} {{"): "json_lines",
        ("a.json", f'{one},"x"]'): "json_lines"}
    rows = spark.createDataFrame([(*case, expected) for case, expected in cases.items()], "path string, body string, expected string")
    found = rows.select("*", statistics.file_condition(F.col("path"), F.col("body")).alias("found")).collect()
    assert [r for r in found if r.found != r.expected] == []


def test_quarantine_summary_counts_every_version_once(spark, small_dir):
    found = statistics.quarantine_summary(spark, small_dir).collect()
    assert sum(r.files for r in found) == spark.read.parquet(f"{small_dir}/timeline_files.parquet").count()
    assert all(r.hidden_files + r.empty_files + r.corrupt_files + r.json_lines_files <= r.files for r in found)
    assert sum(r.json_lines_files for r in found) > 0
