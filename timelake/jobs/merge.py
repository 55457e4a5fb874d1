"""Jobs that keep a current-events table: the newest version of every event.

The table is a changelog of upserts (see ``timelake.plans.merge``): each batch
appends the rows it changes, and the table is read as the latest row per
eventId.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelake.functions import utc_day
from timelake.jobs.timeline import timeline_events
from timelake.plans.flatten import flatten_records
from timelake.plans.merge import changelog_of_batches, current_rows, last_batch, merge_into_changelog
from timelake.schema import RAW_EVENT_COLUMNS
from timelake.workspace import scratch


def merge_arrival_batches(spark: SparkSession, arrivals: DataFrame, batch: F.Column, changelog: str,
                          staging: str | None = None) -> int:
    """Merge ``arrivals`` into the changelog table one batch at a time, in batch order.

    ``batch`` assigns each arrival its batch (for example its arrival day).
    The arrivals are first written once to ``staging`` (a new folder; one
    below the session's shared folder by default), partitioned by batch, so each
    merge reads only its own partition.  The list of batch values is collected
    to drive the loop: one entry per batch, not per row.  Each merge appends
    only the rows it changes and leaves the table readable.  Returns the number
    of batches.
    """
    staging = staging or scratch(spark, "arrivals")
    arrivals.withColumn("__batch", batch).write.partitionBy("__batch").parquet(staging)
    staged = spark.read.parquet(staging)
    batches = [r["__batch"] for r in staged.select("__batch").distinct().orderBy("__batch").collect()]
    first_id = last_batch(spark, changelog) + 1
    for offset, value in enumerate(batches):
        rows = staged.filter(F.col("__batch") == F.lit(value)).drop("__batch")
        merge_into_changelog(spark, rows, changelog, "eventId", "updatedAt", RAW_EVENT_COLUMNS,
                             later=["receivedAt"], batch_id=first_id + offset)
    return len(batches)


def arrival_day(received_at: str = "receivedAt") -> F.Column:
    """Number of the UTC day of arrival; rows without a time of arrival come first."""
    return F.coalesce(F.unix_date(utc_day(received_at)), F.lit(0))


def current_events_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-events table after merging the feed's arrivals day by day, in day order.

    The days since the feed began are a backlog, so their merges run as one job.
    It leaves the changelog that daily merges would: each UTC day's batch holds
    the events that day added or renewed.
    """
    changelog = scratch(spark, "current-events")
    arrivals = flatten_records(timeline_events(spark, tables_dir))
    merged = changelog_of_batches(arrivals, arrival_day(), "eventId", "updatedAt", RAW_EVENT_COLUMNS, later=["receivedAt"])
    merged.write.option("compression", "gzip").parquet(changelog)
    return current_rows(spark, changelog, "eventId", RAW_EVENT_COLUMNS)
