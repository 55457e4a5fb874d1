"""Physical plans, newest-version merges, sketch accuracy and streaming restarts."""

from __future__ import annotations

import random
import tempfile
import uuid
from datetime import datetime
from pyspark.sql import functions as F
from tests.events import base_event, frame
from timelake.jobs import timeline
from timelake.schema import EVENT_SCHEMA
from timelake.streaming import flatten_feed, keep_latest_versions, latest_versions_table
from timelake.streaming.feeds import STATE_STORE


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_is_one_projection(spark, small_dir):
    text = plan(timeline.flattened_events(spark, small_dir))
    assert "Exchange" not in text and "Python" not in text


def test_size_estimates_within_five_percent(spark, medium_dir):
    estimate = timeline.report_size_estimate(spark, medium_dir)
    events = timeline.timeline_events(spark, medium_dir).filter("tenantId IS NOT NULL AND eventId IS NOT NULL")
    from timelake.functions import with_period

    exact = (with_period(events).filter(F.col("ano").isNotNull()).groupBy("tenantId", "ano", "mes")
             .agg(F.count_distinct("eventId").alias("exact")))
    joined = estimate.join(exact, ["tenantId", "ano", "mes"], "full_outer").collect()
    assert joined and all(r["exact"] is not None and r["distinct_events"] is not None for r in joined)
    assert all(abs(r["distinct_events"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


VERSIONS = ["2024-03-01", "2024-03-02", "2024-03-02T10", None, " 2024-03-01", "2024-03-0"]
TYPES = ["a", "b", None, "revised"]


def test_state_is_kept_on_disk(spark):
    base = tempfile.mkdtemp(prefix="timelake-state-")
    frame(spark, [base_event(eventId="e1")]).write.parquet(f"{base}/feed")
    before = spark.conf.get(STATE_STORE)
    keep_latest_versions(spark, f"{base}/feed", f"{base}/latest", f"{base}/checkpoint")
    with open(f"{base}/checkpoint/offsets/0") as offsets:
        assert "RocksDB" in offsets.read()
    assert spark.conf.get(STATE_STORE) == before


def test_streams_resume_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="timelake-stream-")
    feed, sink, checkpoint = f"{base}/feed", f"{base}/sink", f"{base}/checkpoint"
    changelog, state = f"{base}/latest", f"{base}/state"
    older = [base_event(eventId=f"e{i}", updatedAt="2024-03-01", eventTypeName="old") for i in range(4)]
    newer = [base_event(eventId=f"e{i}", updatedAt="2024-03-05", eventTypeName="new") for i in range(2)]
    frame(spark, newer).write.mode("append").parquet(feed)
    flatten_feed(spark, feed, sink, checkpoint)
    keep_latest_versions(spark, feed, changelog, state)
    frame(spark, older).write.mode("append").parquet(feed)
    flatten_feed(spark, feed, sink, checkpoint)
    keep_latest_versions(spark, feed, changelog, state)
    keep_latest_versions(spark, feed, changelog, state)
    flatten_feed(spark, feed, sink, checkpoint)
    assert spark.read.parquet(sink).count() == 6
    kept = {r["eventId"]: r["eventTypeName"] for r in latest_versions_table(spark, changelog).collect()}
    assert kept == {"e0": "new", "e1": "new", "e2": "old", "e3": "old"}
    assert spark.createDataFrame([], EVENT_SCHEMA).count() == 0
