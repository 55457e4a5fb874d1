"""Structured Streaming jobs over the event feed.

The feed is a folder of Parquet files of event rows (the ``timeline_events``
shape) that grows as events arrive; it is read with a declared schema, a
bounded number of new files per micro-batch.  Every job keeps its progress in
a checkpoint folder, so a stopped job restarted on the same checkpoint
resumes where the last committed batch ended: nothing is lost or repeated.

* ``flatten_feed`` appends flattened rows to a Parquet sink.  The file sink
  records committed files in its own log, and readers of the sink folder see
  only those, so a batch that failed half-way leaves nothing visible.
* ``keep_latest_versions`` keeps the newest version of every event as
  streaming state (one row per eventId in the state store).  Each micro-batch
  appends the rows of the events it changed to a changelog folder, tagged with
  the batch id, so a batch costs in proportion to what it changed, not to the
  table.  ``current_rows`` reads the current table from the changelog: per
  key, the row of the latest batch.  A batch retried after a failure appends
  identical rows under the same id, which the read collapses.
* ``keep_monthly_report`` does the same for one tenant-month report.

Jobs run with ``availableNow``: they process what has arrived, in as many
batches as the per-batch limit gives, and stop.  Scheduled repeatedly, that is
an incremental job; started with another trigger it runs continuously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelake.operators import for_tenant, in_period
from timelake.plans.flatten import flatten_records, report_rows
from timelake.plans.merge import BATCH_COLUMN, current_rows, newest_per_key
from timelake.schema import EVENT_SCHEMA, RAW_EVENT_COLUMNS, REPORT_COLUMNS


def event_feed(spark: SparkSession, folder: str, files_per_batch: int = 1,
               schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """The feed folder as a stream of event rows, ``files_per_batch`` new files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer) -> None:
    _finish(writer.trigger(availableNow=True).start())


def _run_with_state(spark: SparkSession, writer) -> None:
    """``_run`` with the state on the executors' disks: a row per event would fill their memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    _finish(query)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def flatten_feed(spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Append the flattened rows of every feed file not yet processed to the Parquet ``sink``."""
    flat = flatten_records(event_feed(spark, folder, files_per_batch))
    _run(flat.writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", checkpoint).option("compression", "gzip"))


def _changelog_sink(changelog: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").option("compression", "gzip").parquet(changelog)

    return append


def keep_latest_versions(spark: SparkSession, folder: str, changelog: str, checkpoint: str,
                         files_per_batch: int = 1) -> None:
    """Keep the newest flattened version of every event seen in the feed.

    Streaming state holds one row per eventId (NULL eventIds as one); each
    micro-batch appends the current rows of the events it touched to
    ``changelog``.  A version that arrives after a newer one changes nothing.
    Read the table with ``latest_versions_table``.
    """
    flat = flatten_records(event_feed(spark, folder, files_per_batch))
    latest = newest_per_key(flat, "eventId", "updatedAt", RAW_EVENT_COLUMNS)
    _run_with_state(spark, latest.writeStream.outputMode("update").foreachBatch(_changelog_sink(changelog))
                    .option("checkpointLocation", checkpoint))


def latest_versions_table(spark: SparkSession, changelog: str) -> DataFrame:
    """The table kept by ``keep_latest_versions``."""
    return current_rows(spark, changelog, "eventId", RAW_EVENT_COLUMNS)


def keep_monthly_report(spark: SparkSession, folder: str, changelog: str, checkpoint: str,
                        tenant_id: int, month: int, year: int | None = None, files_per_batch: int = 1) -> None:
    """Keep a tenant's monthly report as the feed arrives; read it with ``report_table``.

    Rows of other tenants and months are dropped before the state, which holds
    one report row (plus its ``updatedAt``) per eventId.
    """
    feed = for_tenant(event_feed(spark, folder, files_per_batch), tenant_id)
    rows = in_period(report_rows(feed), month, year)
    columns = REPORT_COLUMNS + ["updatedAt"]
    kept = newest_per_key(rows, "eventId", "updatedAt", columns, ties=REPORT_COLUMNS)
    _run_with_state(spark, kept.writeStream.outputMode("update").foreachBatch(_changelog_sink(changelog))
                    .option("checkpointLocation", checkpoint))


def report_table(spark: SparkSession, changelog: str) -> DataFrame:
    """The report kept by ``keep_monthly_report``, in report layout (empty before any row arrived)."""
    try:
        return current_rows(spark, changelog, "eventId", REPORT_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], report_rows_schema(spark))


def report_rows_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    return report_rows(empty, keep=()).schema


__all__ = [
    "current_rows",
    "event_feed",
    "flatten_feed",
    "keep_latest_versions",
    "keep_monthly_report",
    "latest_versions_table",
    "report_table",
]
