"""Jobs that load the flattened event feed into catalog tables and read them back.

Each job uses a new table name and a new location below the session's shared
folder, so it can run any number of times.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelake.jobs.timeline import timeline_events
from timelake.plans.flatten import flatten_records
from timelake.sources import append_table, create_table, write_table
from timelake.workspace import scratch

# First instant (UTC) of the second load in ``create_then_append_across_sessions``.
SECOND_LOAD_FROM = "2024-01-01T00:00:00Z"


def new_table_name(prefix: str = "raw_events") -> str:
    """A table name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the raw table from the flattened feed (gzip Parquet) and read it back."""
    table, location = new_table_name(), scratch(spark, "raw-table")
    create_table(flatten_records(timeline_events(spark, tables_dir)), table, location)
    return spark.table(table)


def append_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the raw table, append the same flattened rows again, and read it back."""
    table, location = new_table_name(), scratch(spark, "raw-table")
    flat = flatten_records(timeline_events(spark, tables_dir))
    create_table(flat, table, location)
    append_table(flat, table)
    return spark.table(table)


def create_then_append_across_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed in two runs, as two applications whose catalogs start empty.

    Run 1 writes the documents received before 2024 and creates the table.  Its
    catalog entry is then dropped (the table is external, so the files stay), as
    a new application would not know it.  Run 2 writes the rest: it finds the
    files at the location, registers them and appends.  Returns the table after
    run 2.
    """
    table, location = new_table_name(), scratch(spark, "raw-table")
    cutoff = F.lit(SECOND_LOAD_FROM).cast("timestamp")

    first = spark.newSession()
    flat = flatten_records(timeline_events(first, tables_dir))
    write_table(flat.filter(F.col("receivedAt") < cutoff), table, location)
    first.sql(f"DROP TABLE {table}")

    second = spark.newSession()
    flat = flatten_records(timeline_events(second, tables_dir))
    write_table(flat.filter(~(F.col("receivedAt") < cutoff)), table, location)
    return second.table(table)
