"""Shapes of clinical event documents and of the tables built from them.

An event document is an envelope (``eventId``, ``tenantId``, ``eventTypeName``,
``updatedAt`` and any extra top-level fields) around a nested ``event``
payload.  The payload holds three lookups (``{id, name}``), a list of
complaints (lookups) and two coded lists whose elements carry a book, a
version and a chapter -> block -> leaf hierarchy of ``{code, title}`` levels.

The field specification below (lookups, coded lists, levels, delimiters)
drives every projection in the package, so the raw layout, the enriched
layout and the report layout are all derived from one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Lookup fields of the payload, each a struct<id, name>.
LOOKUPS = ("recordAppointmentType", "resolution", "severity")

# Coded lists of the payload, each an array<struct<book, version, chapter, block, leaf>>.
CODED_LISTS = ("diagnosis", "diagnosticHypothesis")

# Hierarchy levels of a coded element, outermost first.
LEVELS = ("chapter", "block", "leaf")

# Separator used when a list's values are joined into one text column.
JOIN_SEPARATOR = ", "

# Delimiter at which the joined books of each coded list are cut to give its first
# book: the diagnosis list is cut at comma-space, the hypothesis list at a bare comma.
BOOK_DELIMITERS = {"diagnosis": ", ", "diagnosticHypothesis": ","}

# Delimiter at which the joined versions are cut before the integer cast.
VERSION_DELIMITER = ","

LOOKUP = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

LEVEL = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("title", T.StringType()),
])

CODED = T.StructType([
    T.StructField("book", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("chapter", LEVEL),
    T.StructField("block", LEVEL),
    T.StructField("leaf", LEVEL),
])

PAYLOAD = T.StructType([
    T.StructField("recordAppointmentType", LOOKUP),
    T.StructField("resolution", LOOKUP),
    T.StructField("severity", LOOKUP),
    T.StructField("complaints", T.ArrayType(LOOKUP)),
    T.StructField("diagnosis", T.ArrayType(CODED)),
    T.StructField("diagnosticHypothesis", T.ArrayType(CODED)),
])

# Envelope of a delivered event document (a row of the parsed event feed).
EVENT_ENVELOPE = ("eventId", "tenantId", "eventTypeName", "updatedAt", "channel", "receivedAt")

EVENT_SCHEMA = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("tenantId", T.LongType()),
    T.StructField("eventTypeName", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("receivedAt", T.TimestampType()),
    T.StructField("event", PAYLOAD),
])

CORRUPT_RECORD = "_corrupt_record"

# Declared shape of a JSON document in the landing tree.  Field order is the order
# JSON schema inference produces (by name), so a declared read and an inferred read
# give the same columns.  tenantId and version are declared as text: producers write
# them as numbers or as quoted strings, and text keeps both (numbers as their digits).
LANDING_SCHEMA = T.StructType([
    T.StructField(CORRUPT_RECORD, T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("event", PAYLOAD),
    T.StructField("eventId", T.StringType()),
    T.StructField("eventTypeName", T.StringType()),
    T.StructField("priority", T.LongType()),
    T.StructField("tenantId", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
])


def lookup_columns() -> list[str]:
    """``<lookup>_id`` and ``<lookup>_name`` for each lookup, in order."""
    return [f"{lookup}_{part}" for lookup in LOOKUPS for part in ("id", "name")]


def level_columns(coded: str) -> list[str]:
    """``<coded>_<level>_code`` and ``_title`` for each level, in order."""
    return [f"{coded}_{level}_{part}" for level in LEVELS for part in ("code", "title")]


def raw_payload_columns() -> list[str]:
    """The 24 columns a payload flattens into, in raw-table order."""
    cols = lookup_columns() + ["complaints_id", "complaints_name"]
    for coded in CODED_LISTS:
        cols += [f"{coded}_book", f"{coded}_version"] + level_columns(coded)
    return cols


RAW_PAYLOAD_COLUMNS = raw_payload_columns()

# Raw layout of the parsed event feed: the envelope, then the flattened payload.
RAW_EVENT_COLUMNS = list(EVENT_ENVELOPE) + RAW_PAYLOAD_COLUMNS

# Raw layout of documents read from the landing tree.
LANDING_ENVELOPE = tuple(f.name for f in LANDING_SCHEMA.fields if f.name != "event")
RAW_LANDING_COLUMNS = list(LANDING_ENVELOPE) + RAW_PAYLOAD_COLUMNS

# Monthly report layout: one row per event with its first diagnosis and hypothesis.
REPORT_COLUMNS = (
    ["eventId", "tenantId", "ano", "mes", "eventTypeName", "resolution_name", "severity_name"]
    + level_columns("diagnosis")
    + level_columns("diagnosticHypothesis")
)
