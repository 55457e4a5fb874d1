"""Jobs over a landing tree of JSON event documents.

Each job takes the tree's root folder.  Reports additionally take the folder
holding the tenant register and an export root; table loads take a table name
and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timelake.jobs.reports import active_tenants, export_period_reports, tenant_slug
from timelake.plans.flatten import flatten_records
from timelake.plans.ingest import FILE_COLUMN, backfill_missed, ingest, ingest_with_quarantine, relative_path
from timelake.plans.report import as_event_rows, monthly_report
from timelake.sources import drop_repeated_rows, read_events, schema_table, union_schema, write_report
from timelake.workspace import scratch


def tree_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` as a row, with the file it came from relative to ``root``.

    Types are inferred over all files and completed with the landing layout.
    """
    rows = read_events(spark, root, with_file=True)
    return rows.withColumn(FILE_COLUMN, relative_path(FILE_COLUMN, root))


def tree_schema(spark: SparkSession, root: str) -> DataFrame:
    """The merged schema of every document under ``root``: one row per field path and type."""
    return schema_table(spark, union_schema(spark, root))


def quarantine_tree(spark: SparkSession, root: str, table: str, quarantine: str) -> DataFrame:
    """Ingest the tree into ``table``; files that are not JSON documents go to ``quarantine``.

    Both tables are created below the session's shared folder.  Returns the
    quarantine table: one row per bad file, with its path relative to ``root``
    and its body.
    """
    return ingest_with_quarantine(spark, root, table, scratch(spark, "raw-table"), quarantine,
                                  scratch(spark, "quarantine"))


def report_from_tree(spark: SparkSession, root: str, tables_dir: str, export_root: str, tenant_id: int,
                     month: int, year: int | None = None, folder_year: int = 2024) -> DataFrame:
    """A tenant's monthly report straight from the landing tree, exported as one CSV."""
    events = as_event_rows(read_events(spark, root))
    report = monthly_report(events, tenant_id, month, year)
    staged = scratch(spark, "report")
    report.write.parquet(staged)
    report = spark.read.parquet(staged)
    write_report(report, export_root, tenant_slug(spark, tables_dir, tenant_id), month,
                 year if year is not None else folder_year)
    return report


def period_reports_from_tree(spark: SparkSession, root: str, tables_dir: str, export_root: str) -> DataFrame:
    """Every active tenant's monthly reports for 2023-2024 from the landing tree, one CSV folder each."""
    events = as_event_rows(read_events(spark, root))
    return export_period_reports(spark, events, active_tenants(spark, tables_dir), export_root)


def ingest_tree(spark: SparkSession, root: str, table: str, location: str) -> DataFrame:
    """One full ingest run of the tree into ``table``; returns the table."""
    ingest(spark, root, table, location)
    return spark.table(table)


def flatten_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the tree in the raw layout, reading with a completed schema."""
    return flatten_records(read_events(spark, root))


def ingest_with_backfill(spark: SparkSession, root: str, table: str, location: str) -> DataFrame:
    """A full ingest of the tree into ``table``, then a backfill of the documents it loses; returns the recovered rows."""
    ingest(spark, root, table, location)
    return backfill_missed(spark, root, table)


def cleaned_table(spark: SparkSession, table: str) -> DataFrame:
    """``table`` after all but one copy of every row are gone from it."""
    drop_repeated_rows(spark, table, scratch(spark, "raw-table"))
    return spark.table(table)
