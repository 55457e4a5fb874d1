"""Jobs over the parsed event feed (``timeline_events``).

Each job takes a session and the folder holding the tables, reads
``timeline_events.parquet`` (and ``tenants.parquet`` where tenants matter) and
returns a DataFrame.  Jobs that export files write them below the session's
shared checkpoint folder (see ``timelake.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelake.functions import (
    first_int,
    first_token,
    join_or_empty,
    join_or_null,
    leading_date,
    pluck,
    size_or_null,
    struct_fields,
    utc_day,
    with_period,
    zip_level,
)
from timelake.operators import (
    cross_explode,
    expansion_rows,
    explode_keep,
    for_tenant,
    in_period,
    latest_per_key,
    one_per_key,
    replace_payload,
)
from timelake.plans.flatten import enrich_events, flatten_records, report_rows
from timelake.schema import BOOK_DELIMITERS, CODED_LISTS, EVENT_ENVELOPE, LEVELS, LOOKUPS, RAW_EVENT_COLUMNS

REPORT_TENANT = 33
REPORT_MONTH = 3
REPORT_YEAR = 2024


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as stored (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def timeline_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed event feed: one row per delivered event document."""
    return read_table(spark, tables_dir, "timeline_events")


def lookup_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three payload lookups of every document as id and name columns."""
    events = timeline_events(spark, tables_dir)
    columns = [F.col("eventId")]
    for lookup in LOOKUPS:
        columns += struct_fields(F.col("event").getField(lookup), lookup, ("id", "name"))
    return events.select(*columns)


def plucked_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf codes of the diagnoses and names of the complaints, as arrays in list order."""
    events = timeline_events(spark, tables_dir)
    event = F.col("event")
    return events.select(
        "eventId",
        pluck(event.getField("diagnosis"), "leaf", "code").alias("diagnosis_leaf_code"),
        pluck(event.getField("complaints"), "name").alias("complaints_name"),
    )


def list_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element counts of both coded lists; NULL where the list itself is NULL."""
    events = timeline_events(spark, tables_dir)
    event = F.col("event")
    return events.select(
        "eventId",
        size_or_null(event.getField("diagnosis")).alias("diagnosis_count"),
        size_or_null(event.getField("diagnosticHypothesis")).alias("hypothesis_count"),
    )


def envelope_with_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The envelope of every document with the year and month of ``updatedAt``; payload dropped."""
    events = timeline_events(spark, tables_dir)
    date = leading_date("updatedAt")
    return replace_payload(events, "event", {"ano": F.year(date), "mes": F.month(date)})


def report_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in the 19-column report layout, with no filter or version choice."""
    return report_rows(timeline_events(spark, tables_dir), keep=())


def _period_rows(events: DataFrame) -> DataFrame:
    return with_period(events.select("eventId", "tenantId", "updatedAt", "receivedAt"))


def march_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose ``updatedAt`` falls in March of any year."""
    return in_period(_period_rows(timeline_events(spark, tables_dir)), REPORT_MONTH)


def tenant_march_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the report tenant whose ``updatedAt`` falls in March of any year."""
    events = for_tenant(timeline_events(spark, tables_dir), REPORT_TENANT)
    return in_period(_period_rows(events), REPORT_MONTH)


def joined_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint ids and names joined as text; ``''`` when there are none."""
    complaints = F.col("event").getField("complaints")
    return timeline_events(spark, tables_dir).select(
        "eventId",
        join_or_empty(pluck(complaints, "id")).alias("complaints_id"),
        join_or_empty(pluck(complaints, "name")).alias("complaints_name"),
    )


def joined_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and titles of every level of both coded lists joined as text."""
    columns = [F.col("eventId")]
    for coded in CODED_LISTS:
        coded_list = F.col("event").getField(coded)
        for level in LEVELS:
            for part in ("code", "title"):
                columns.append(join_or_null(pluck(coded_list, level, part)).alias(f"{coded}_{level}_{part}"))
    return timeline_events(spark, tables_dir).select(*columns)


def first_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First book of each coded list."""
    columns = [F.col("eventId")]
    for coded in CODED_LISTS:
        books = pluck(F.col("event").getField(coded), "book")
        columns.append(first_token(books, BOOK_DELIMITERS[coded]).alias(f"{coded}_book"))
    return timeline_events(spark, tables_dir).select(*columns)


def first_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First version of each coded list as a leniently cast integer."""
    columns = [F.col("eventId")]
    for coded in CODED_LISTS:
        versions = pluck(F.col("event").getField(coded), "version")
        columns.append(first_int(versions).alias(f"{coded}_version"))
    return timeline_events(spark, tables_dir).select(*columns)


def zipped_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code/title pairs of the diagnoses' leaves and the hypotheses' chapters."""
    event = F.col("event")
    return timeline_events(spark, tables_dir).select(
        "eventId",
        zip_level(event.getField("diagnosis"), "diagnosis", "leaf").alias("diagnosis_leaf"),
        zip_level(event.getField("diagnosticHypothesis"), "diagnosticHypothesis", "chapter")
        .alias("diagnosticHypothesis_chapter"),
    )


def updated_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading calendar date of each distinct ``updatedAt`` text."""
    texts = timeline_events(spark, tables_dir).select("updatedAt").distinct()
    return texts.select("updatedAt", leading_date("updatedAt").alias("updated_date"))


def updated_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of each distinct ``updatedAt`` text."""
    texts = timeline_events(spark, tables_dir).select("updatedAt").distinct()
    return with_period(texts)


def diagnosis_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per diagnosis with its position and leaf; one NULL row for a NULL or empty list."""
    events = timeline_events(spark, tables_dir).select("eventId", F.col("event").getField("diagnosis").alias("d"))
    exploded = explode_keep(events, "d", "element", pos="pos")
    leaf = F.col("element").getField("leaf")
    return exploded.select(
        "eventId",
        "pos",
        leaf.getField("code").alias("diagnosis_leaf_code"),
        leaf.getField("title").alias("diagnosis_leaf_title"),
    )


def chapter_leaf_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (chapter code, leaf code) pair of a document's diagnoses, exploded independently."""
    diagnosis = F.col("event").getField("diagnosis")
    events = timeline_events(spark, tables_dir).select(
        "eventId",
        pluck(diagnosis, "chapter", "code").alias("a"),
        pluck(diagnosis, "leaf", "code").alias("b"),
    )
    pairs = cross_explode(events, {"diagnosis_chapter_code": F.col("a"), "diagnosis_leaf_code": F.col("b")})
    return pairs.select("eventId", "diagnosis_chapter_code", "diagnosis_leaf_code")


def expansion_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a twelve-way independent explode of a March document would make, without exploding.

    Six of the explodes run over the diagnosis list and six over the hypothesis
    list, so a document with d diagnoses and h hypotheses gives
    ``max(d,1)^6 * max(h,1)^6`` rows.
    """
    events = with_period(timeline_events(spark, tables_dir))
    events = in_period(events, REPORT_MONTH)
    event = F.col("event")
    arrays = [event.getField("diagnosis")] * 6 + [event.getField("diagnosticHypothesis")] * 6
    return events.select("eventId", "tenantId", expansion_rows(*arrays).alias("expansion_rows"))


def unparseable_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant: documents, and documents whose ``updatedAt`` has no usable leading date.

    These documents belong to no month and so vanish from every report.  A plain
    aggregate: each map task pre-counts its rows per tenant before the shuffle,
    so a tenant with a large share of the feed costs no more than a small one.
    """
    events = timeline_events(spark, tables_dir)
    return events.groupBy("tenantId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(leading_date("updatedAt").isNull()).alias("bad_dates"),
    )


# Days between the leading date and the UTC arrival day beyond which a document counts as late:
# producers write local times at -03:00, so a same-day document can land on the next UTC day.
LATE_AFTER_DAYS = 1


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and month of the leading date: documents, late documents and the longest delay.

    A document is late when it lands (UTC day of ``receivedAt``) more than
    ``LATE_AFTER_DAYS`` days after the date written in ``updatedAt``: it changes
    a monthly report that may already have been delivered.  Documents without a
    leading date are left out (they belong to no report; see
    ``unparseable_date_audit``).  A plain aggregate, combined map-side.
    """
    events = timeline_events(spark, tables_dir).select("tenantId", "updatedAt", "receivedAt")
    date = leading_date("updatedAt")
    lag = F.datediff(utc_day("receivedAt"), date)
    rows = events.select("tenantId", F.year(date).alias("ano"), F.month(date).alias("mes"), lag.alias("lag"))
    return rows.filter(F.col("ano").isNotNull()).groupBy("tenantId", "ano", "mes").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("lag") > LATE_AFTER_DAYS).alias("late_documents"),
        F.max("lag").alias("max_lag_days"),
    )


# Size of the distinct-count sketch: 2^14 buckets, about 0.8% relative standard error once a
# group is large, so a 5% bound is six standard errors.  Small groups are held as exact lists of
# hashed ids, so they are not rounded off by bucket collisions.
SKETCH_LG_K = 14


def report_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct events per tenant and month, to size reports before running them.

    A mergeable HyperLogLog sketch per group, built map-side: only sketches
    cross the shuffle, never event ids, so a tenant holding a large share of
    the feed costs one sketch per task.
    """
    events = timeline_events(spark, tables_dir).filter(F.col("tenantId").isNotNull() & F.col("eventId").isNotNull())
    events = with_period(events.select("tenantId", "eventId", "updatedAt")).filter(F.col("ano").isNotNull())
    sketches = events.groupBy("tenantId", "ano", "mes").agg(F.hll_sketch_agg("eventId", SKETCH_LG_K).alias("sketch"))
    return sketches.select("tenantId", "ano", "mes",
                           F.hll_sketch_estimate("sketch").cast("double").alias("distinct_events"))


def flattened_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in the raw-table layout."""
    return flatten_records(timeline_events(spark, tables_dir))


def enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with scalars, code/title pair arrays and its period."""
    return enrich_events(timeline_events(spark, tables_dir))


def first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of every event: one envelope row per eventId, earliest ``receivedAt``.

    NULL eventIds form one group; ties go to the envelope smallest in column
    order (NULLs last), so the choice is repeatable.
    """
    envelope = timeline_events(spark, tables_dir).select(*EVENT_ENVELOPE)
    order = [F.col("receivedAt").asc()] + [F.col(c).asc_nulls_last() for c in EVENT_ENVELOPE]
    return one_per_key(envelope, ["eventId"], order)


def latest_event_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every event: its latest version, flattened."""
    flat = flatten_records(timeline_events(spark, tables_dir))
    return latest_per_key(flat, ["eventId"], "updatedAt", RAW_EVENT_COLUMNS)


__all__ = [
    "EVENT_ENVELOPE",
    "chapter_leaf_pairs",
    "diagnosis_rows",
    "enriched_events",
    "envelope_with_period",
    "expansion_sizes",
    "first_books",
    "first_versions",
    "first_arrivals",
    "flattened_events",
    "joined_complaints",
    "joined_levels",
    "late_arrival_audit",
    "latest_event_versions",
    "list_sizes",
    "lookup_fields",
    "march_documents",
    "plucked_lists",
    "read_table",
    "report_layout",
    "report_size_estimate",
    "tenant_march_documents",
    "timeline_events",
    "unparseable_date_audit",
    "updated_dates",
    "updated_periods",
    "zipped_levels",
]
