"""Numbering rows within groups in parallel, however large one group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timelake.workspace import scratch


def group_key(column: Column) -> Column:
    """A text that is equal and ordered as the UTF-8 bytes of ``column``, with NULL as a value of its own before all others."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, 0, 1, 2 ... within each ``group`` (never NULL), and ``size``, the rows of the group.

    Places ascend by ``order``, with NULLs first.  The rows are sorted over all tasks by group and order, so a large group is
    spread over many, and stored in the shared folder.  A row's place is then
    its place in its task's file, behind the rows that earlier files have of its
    group.  Rows that are equal in ``order`` get places in any order.
    """
    spark, path = rows.sparkSession, scratch(rows.sparkSession, "numbered")
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    sorted_rows.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.schema(sorted_rows.withColumn("__row", F.lit(0).cast("long")).schema).parquet(path)
    stored = stored.withColumn("__part", F.shiftright("__row", 33))
    runs = stored.groupBy(group, "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__size"))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group, "__part", (F.coalesce(F.sum("__size").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__size").over(Window.partitionBy(group)).alias("size"))
    numbered = stored.join(runs, [group, "__part"]).withColumn("place", F.col("__row") + F.col("__shift"))
    return numbered.select(*rows.columns, "place", "size")
