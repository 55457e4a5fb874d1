"""Reading one large JSON array with many tasks.

A whole file is normally one record, so one task parses it.  A file with a long
array of objects can be cut into its elements first.  Spark reads it split by split, in pieces that end at
each ``}``.  Whether a piece starts inside a string follows from the quotes before it, and where an element ends
from the braces before it; both are running sums over the file, built from sums per split.
The pieces of each element are then put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timelake.workspace import scratch

FILE, SPLIT = "file", "split"


def with_running_sum(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """``pieces`` with the sum of ``value`` over all earlier pieces of the file.

    Sums within a split and sums of whole splits are built apart, so no task orders a whole file.
    """
    pieces = pieces.withColumn("__value", value)
    earlier = Window.partitionBy(FILE, SPLIT).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier_splits = Window.partitionBy(FILE).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    splits = pieces.groupBy(FILE, SPLIT).agg(F.sum("__value").alias("__sum"))
    splits = splits.select(FILE, SPLIT, F.coalesce(F.sum("__sum").over(earlier_splits), F.lit(0)).alias("__before"))
    within = pieces.withColumn("__within", F.coalesce(F.sum("__value").over(earlier), F.lit(0)))
    return within.join(splits, [FILE, SPLIT]).withColumn(name, F.col("__before") + F.col("__within")).drop(
        "__before", "__within", "__value")


def read_elements(spark: SparkSession, root: str, larger_than: int) -> DataFrame:
    """The documents of all files under ``root`` of more than ``larger_than`` bytes, as JSON text.

    One row per document: ``file`` (URI) and ``text``.  As with smaller files, only the first value of a
    file counts.  A file whose first value is cut off, or neither an object nor an
    array of objects, gives one row with NULL as its text.
    """
    path = scratch(spark, "pieces")
    reader = spark.read.options(recursiveFileLookup=True, lineSep="}")
    pieces = reader.text(root).filter(F.col("_metadata.file_size") > larger_than).select(
        F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias(SPLIT),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("piece"), F.col("_metadata.file_size").alias("size"))
    pieces.write.parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)

    plain = F.regexp_replace("piece", r'\\.', "")  # without escaped characters, every quote opens or closes a string
    pieces = with_running_sum(pieces.withColumn("plain", plain), F.length(F.regexp_replace("plain", '[^"]', "")), "quotes")
    opened = F.when(F.col("quotes") % 2 == 1, F.concat(F.lit('"'), "plain")).otherwise(F.col("plain"))
    bare = F.regexp_replace(opened, '"[^"]*"', "")
    ends_in_string = F.contains(bare, F.lit('"'))
    braces = F.length(F.regexp_replace(F.substring_index(bare, '"', 1), r"[^{]", ""))
    pieces = pieces.select(FILE, SPLIT, "at", "piece", "size", braces.alias("opened"), F.when(ends_in_string, 0).otherwise(1).alias("closed"))
    pieces = with_running_sum(pieces, F.col("opened") - F.col("closed"), "depth")
    ends = (F.col("closed") == 1) & (F.col("depth") + F.col("opened") - 1 == 0)
    pieces = with_running_sum(pieces, ends.cast("int"), "element")

    in_order = F.array_sort(F.collect_list(F.struct(SPLIT, "at", "piece")))
    elements = pieces.groupBy(FILE, "element").agg(
        F.array_join(F.transform(in_order, lambda p: p["piece"]), "}").alias("text"),
        F.sum(F.octet_length("piece") + 1).alias("bytes"), F.first("size").alias("size"))
    gap = F.regexp_extract("text", r"^\s*([^{\s]?)", 1)  # what stands between an element and the one before
    body = F.concat(F.regexp_replace("text", r"^\s*[\[,]?", ""), F.lit("}"))
    path = scratch(spark, "elements")
    elements = elements.select(FILE, "element", "bytes", "size", gap.alias("gap"), body.alias("text"), F.try_parse_json(body).isNotNull().alias("whole"))
    elements.write.parquet(path)
    elements = spark.read.schema(elements.schema).parquet(path)

    first = F.col("element") == 0
    expected = F.col("whole") & F.when(first, F.col("gap").isin("[", "")).otherwise(F.col("gap") == ",")
    files = elements.groupBy(FILE).agg(
        F.min(F.when(~expected, F.struct("element", "gap"))).alias("stop"), F.max(F.when(first, F.col("gap"))).alias("opening"),
        # Every piece counts the brace that ends it; a file that ends without one comes out longer than it is.
        ((F.max("element") > 0) | (F.sum("bytes") <= F.max("size"))).alias("first_ends"))
    # An array is whole if the first thing in it that is no further element closes it; an object is whole alone.
    is_array = F.col("opening") == "["
    whole = F.when(is_array, F.col("stop.gap") == "]").otherwise(
        F.col("first_ends") & F.coalesce(F.col("stop.element") > 0, F.lit(True)))
    end = F.when(is_array, F.col("stop.element")).otherwise(1)
    files = files.select(FILE, F.when(F.coalesce(whole, F.lit(False)), end).alias("end"))
    kept = elements.join(files, FILE).filter(F.col("element") < F.col("end")).select(FILE, "text")
    return kept.union(files.filter("end IS NULL").select(FILE, F.lit(None).cast("string").alias("text")))
