"""What became of landed file versions, and what their fields held over time.

``files`` has one row per file version: ``file_id``, ``path``, ``body`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timelake.sources.json_tree import documents_of, is_hidden
from timelake.sources.json_values import kinds_within


def ingest_ledger(files: DataFrame, runs: DataFrame) -> DataFrame:
    """What a scheduled incremental ingest does with every file version.

    ``status`` is ``hidden``, ``ingested`` (by run ``run_id``, which adds ``rows`` rows, ``corrupt`` or not),
    ``superseded`` (a later version landed before any run completed) or ``pending`` (left for the next run).

    A completed run sees the latest version of each path that had landed when it started; stopped runs leave no trace.
    Files are parsed where they are scanned, and only their counts are shuffled.  ``runs`` is the run
    register (``run_id``, ``started_at``, ``outcome``), a table of one row per scheduled run.
    """
    found = documents_of(F.col("body"))
    versions = files.select("file_id", "path", "modified_at", found.isNull().alias("corrupt"),
                            F.when(found.isNull(), 1).otherwise(F.size(found)).cast("long").alias("rows"))
    later = F.lead("modified_at").over(Window.partitionBy("path").orderBy("modified_at", "file_id"))
    completed = runs.filter("outcome = 'completed'").agg(F.collect_list(F.struct("started_at", "run_id"))).scalar()
    versions = versions.withColumn("later", later).withColumn("completed", completed)
    seen_by = F.filter("completed", lambda run: (run["started_at"] >= F.col("modified_at"))
                       & F.coalesce(run["started_at"] < F.col("later"), F.lit(True)))
    first_run = F.array_min(F.transform(seen_by, lambda run: run["run_id"]))
    versions = versions.withColumn("run_id", F.when(~is_hidden(F.col("path")), first_run))
    status = (F.when(is_hidden(F.col("path")), "hidden").when(F.col("run_id").isNotNull(), "ingested")
              .when(F.col("later").isNotNull(), "superseded").otherwise("pending"))
    ingested = F.col("run_id").isNotNull()
    return versions.select("file_id", "path", "modified_at", status.alias("status"), "run_id",
                           F.when(ingested, F.col("rows")).alias("rows"), F.when(ingested, F.col("corrupt")).alias("corrupt"))


def field_kind_history(files: DataFrame) -> DataFrame:
    """Which kinds of JSON value each field has held, how often, in how many file versions, and when.

    Counts the documents that an ingest reads, so hidden and corrupt files, and what follows the first value of a file,
    are left out.  Elements of an array stand under its path with ``[]`` added.
    """
    read = files.filter(~is_hidden(F.col("path")) & F.col("body").rlike(r"\S") & documents_of(F.col("body")).isNotNull())
    kinds = read.select("file_id", "modified_at", F.inline(kinds_within("body")))
    return kinds.groupBy("field_path", "kind").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("files"), F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"), F.max(F.struct("modified_at", "file_id"))["file_id"].alias("last_file_id"))
