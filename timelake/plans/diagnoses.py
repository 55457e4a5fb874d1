"""Statistics over the chapter, block and leaf codes of diagnoses and diagnostic hypotheses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timelake.functions import pluck, with_period
from timelake.schema import CODED_LISTS, LEVELS


def found_codes(payload: str = "event") -> Column:
    """The distinct codes of a document: an array of ``{kind, level, code}``."""

    def codes(kind: str, level: str) -> Column:
        found = pluck(F.col(payload).getField(kind), level, "code")
        found = F.array_distinct(F.array_compact(F.coalesce(found, F.array().cast("array<string>"))))
        return F.transform(found, lambda code: F.struct(F.lit(kind).alias("kind"), F.lit(level).alias("level"), code.alias("code")))

    return F.concat(*[codes(kind, level) for kind in CODED_LISTS for level in LEVELS])


def monthly_diagnosis_counts(events: DataFrame) -> DataFrame:
    """Events per tenant and month that carry each code, by list and level, beside all events of that month.

    An event counts with its rows of the greatest ``updatedAt`` in the month, all
    of them if several tie.  Repeated rows are dropped before the choice, and each task then passes on
    only the newest rows it has of an event, so neither repeats nor a busy event pile up in one task.
    """
    month = ["tenantId", "ano", "mes"]
    rows = with_period(events.filter("eventId IS NOT NULL AND tenantId IS NOT NULL")).filter(F.col("ano").isNotNull())
    rows = rows.select(*month, "eventId", "updatedAt", found_codes().alias("found")).distinct()
    newest = Window.partitionBy(*month, "eventId").orderBy(F.col("updatedAt").desc())
    newest_rows = rows.withColumn("rank", F.rank().over(newest)).filter("rank = 1")
    # One more element, without a code, counts the events of the month in the same pass.
    nothing = F.array(F.lit(None).cast("struct<kind:string,level:string,code:string>"))
    codes = newest_rows.select(*month, "eventId", F.explode(F.concat("found", nothing)).alias("found"))
    counts = codes.groupBy(*month, "found").agg(F.count_distinct("eventId").alias("events"))
    month_events = F.max(F.when(F.col("found").isNull(), F.col("events"))).over(Window.partitionBy(*month))
    counts = counts.withColumn("month_events", month_events).filter("found IS NOT NULL")
    return counts.select("found.kind", *month, "found.level", "found.code", "events", "month_events")


def hypothesis_outcomes(events: DataFrame) -> DataFrame:
    """How often each hypothesised leaf code and each diagnosed one occur in the same event, over all its versions.

    Hypotheses of events without a diagnosis are paired with NULL.  An event's codes are made distinct before they
    are paired, so an event gives each pair once however many rows it has.
    """
    def codes(kind: str, name: str) -> DataFrame:
        leaves = F.array_distinct(pluck(F.col("event").getField(kind), "leaf", "code"))
        rows = events.filter("eventId IS NOT NULL").select("eventId", F.explode(leaves).alias(name))
        return rows.filter(F.col(name).isNotNull()).distinct()

    hypotheses, diagnoses = codes("diagnosticHypothesis", "hypothesis_code"), codes("diagnosis", "diagnosis_code")
    pairs = hypotheses.join(diagnoses, "eventId", "left").groupBy("hypothesis_code", "diagnosis_code").agg(F.count("*").alias("events"))
    totals = hypotheses.groupBy("hypothesis_code").agg(F.count("*").alias("hypothesis_events"))
    return pairs.join(totals, "hypothesis_code").select("hypothesis_code", "diagnosis_code", "events", "hypothesis_events")


def code_catalog(events: DataFrame) -> DataFrame:
    """Every chapter, block and leaf code with its most frequent title and parent code.

    Ties go to the smallest text by code point.  Equal elements are counted first, so a very common
    code reaches the later steps as one row per title and parent.
    """
    elements = F.concat(*[F.coalesce(F.col("event").getField(kind), F.array()) for kind in CODED_LISTS])
    uses = events.select(F.explode(elements).alias("element"))
    parents = dict(zip(LEVELS, [F.lit(None).cast("string"), *[F.col("element").getField(level).getField("code") for level in LEVELS]]))
    uses = uses.select(F.explode(F.array(*[F.struct(
        F.lit(level).alias("level"), F.col("element").getField(level).getField("code").alias("code"),
        F.col("element").getField(level).getField("title").alias("title"), parents[level].alias("parent")) for level in LEVELS])).alias("use"))
    counted = uses.select("use.*").filter("code IS NOT NULL").groupBy("level", "code", "title", "parent").agg(F.count("*").alias("n"))

    def most_frequent(column: str, name: str, number: str) -> DataFrame:
        values = counted.groupBy("level", "code", column).agg(F.sum("n").alias("n"))
        first = F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col("n"), F.col(column).alias("value"))))
        return values.groupBy("level", "code").agg(
            first["value"].alias(name), F.sum("n").alias(f"{column}_uses"), F.count(column).alias(number))

    found = most_frequent("title", "best_title", "titles").join(most_frequent("parent", "parent_code", "parents"), ["level", "code"])
    return found.select("level", "code", F.col("best_title").alias("title"), "parent_code", F.col("title_uses").alias("uses"),
                        "titles", "parents")
