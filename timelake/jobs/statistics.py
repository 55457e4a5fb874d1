"""Statistics and audits over the event feed and the landed files.

Each job takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timelake.functions import utc_day
from timelake.jobs.reports import active_tenants, csv_folder_counts, export_period_reports, report_folders
from timelake.jobs.timeline import read_table, report_size_estimate, timeline_events
from timelake.plans import diagnoses, file_history, history
from timelake.sources.json_tree import documents_of, is_hidden, stands_alone
from timelake.workspace import scratch


def monthly_diagnosis_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events of each tenant and month carry each chapter, block and leaf, as diagnosis or hypothesis."""
    return diagnoses.monthly_diagnosis_counts(timeline_events(spark, tables_dir))


def hypothesis_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What diagnostic hypotheses turn into: leaf codes hypothesised and diagnosed in the same events."""
    return diagnoses.hypothesis_outcomes(timeline_events(spark, tables_dir))


def code_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All codes with title and parent, to restore the pairs that the raw table's joined text loses."""
    return diagnoses.code_catalog(timeline_events(spark, tables_dir))


def event_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of revised events: every field that a new version changed."""
    return history.event_changes(timeline_events(spark, tables_dir))


def deliveries(runs: DataFrame) -> DataFrame:
    """When the reports of each month were delivered: at the first completed run that started after the month (UTC).

    ``runs`` is the run register, a fixed table of a few hundred rows.
    """
    months = F.explode(F.sequence(F.lit("2023-01-01").cast("date"), F.lit("2024-12-01").cast("date"), F.expr("INTERVAL 1 MONTH")))
    done = runs.filter("outcome = 'completed'").select("started_at", months.alias("month"))
    after = done.filter(F.unix_micros("started_at") >= F.unix_date(F.add_months("month", 1)).cast("long") * 86_400_000_000)
    return after.groupBy(F.year("month").alias("ano"), F.month("month").alias("mes")).agg(F.min("started_at").alias("delivered_at"))


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that documents landing after delivery added to, or changed in, the monthly reports already delivered."""
    return history.report_corrections(timeline_events(spark, tables_dir), active_tenants(spark, tables_dir),
                                      deliveries(read_table(spark, tables_dir, "ingest_runs")))


def report_folder_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct events in every written report folder, beside the estimate made before writing."""
    root, tenants = scratch(spark, "reports"), active_tenants(spark, tables_dir)
    reports = export_period_reports(spark, timeline_events(spark, tables_dir), tenants, root)
    folders = spark.createDataFrame([(f"{slug}/{month:02d}-{year}", tenant, year, month) for tenant, slug, year, month in report_folders(tenants)],
                                    "folder string, tenantId long, ano int, mes int")
    month = ["tenantId", "ano", "mes"]
    events = reports.groupBy(*month).agg(F.count_distinct("eventId").alias("distinct_events"))
    estimates = report_size_estimate(spark, tables_dir).withColumnRenamed("distinct_events", "estimated_events")
    sizes = folders.join(csv_folder_counts(spark, root), "folder").join(events, month, "left").join(estimates, month, "left")
    return sizes.select("folder", *month, "rows", F.coalesce("distinct_events", F.lit(0)).alias("distinct_events"),
                        F.coalesce("estimated_events", F.lit(0.0)).alias("estimated_events"))


def file_condition(path: Column, body: Column) -> Column:
    """What is wrong with a landed file, as far as an ingest is concerned: the first of hidden, empty, corrupt and json_lines that fits."""
    return (F.when(is_hidden(path), "hidden").when(~body.rlike(r"\S"), "empty")
            .when(documents_of(body).isNull(), "corrupt").when(~stands_alone(body), "json_lines"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder and UTC day, the file versions that landed and those an ingest skips, sets aside or reads in part."""
    files = read_table(spark, tables_dir, "timeline_files")
    files = files.select(F.regexp_extract("path", "^(.*)/", 1).alias("folder"), utc_day("modified_at").alias("day"),
                         file_condition(F.col("path"), F.col("body")).alias("condition"))
    return files.groupBy("folder", "day").agg(F.count("*").alias("files"), *[
        F.count_if(F.col("condition") == name).alias(f"{name}_files") for name in ("hidden", "empty", "corrupt", "json_lines")])


def ingest_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed file version: which run ingested it, and how many rows it gave.

    The entries are kept as a table with one partition per run, as each completed run would extend it.
    """
    entries = file_history.ingest_ledger(read_table(spark, tables_dir, "timeline_files"), read_table(spark, tables_dir, "ingest_runs"))
    path = scratch(spark, "ledger")
    entries.write.partitionBy("run_id").parquet(path)
    return spark.read.schema(entries.schema).parquet(path).select(*entries.columns)


def field_kind_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format drift: which kinds of JSON value each field of the landed documents has held, how often and when."""
    return file_history.field_kind_history(read_table(spark, tables_dir, "timeline_files"))
