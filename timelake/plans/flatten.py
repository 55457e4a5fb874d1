"""Flat layouts of event documents.

``flatten_records`` gives the raw-table layout: the envelope plus 24 text and
number columns.  ``enrich_events`` keeps the coded lists as arrays of
code/title pairs (lossless, for reports) and adds the year and month of
``updatedAt``.  Both are a single projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timelake.functions import (
    built_once,
    first_element,
    first_int,
    first_token,
    join_or_empty,
    join_or_null,
    leading_date,
    pluck,
    zip_level,
)
from timelake.operators import replace_payload
from timelake.schema import BOOK_DELIMITERS, CODED_LISTS, LEVELS, LOOKUPS, REPORT_COLUMNS


def lookup_columns(payload: str = "event") -> dict[str, Column]:
    """``<lookup>_id`` / ``<lookup>_name`` for each lookup; NULL when it is missing."""
    event = F.col(payload)
    return {
        f"{lookup}_{part}": event.getField(lookup).getField(part)
        for lookup in LOOKUPS
        for part in ("id", "name")
    }


def complaint_columns(payload: str = "event") -> dict[str, Column]:
    """Complaint ids and names joined as text; ``''`` when there are none."""
    complaints = F.col(payload).getField("complaints")
    return {
        "complaints_id": join_or_empty(pluck(complaints, "id")),
        "complaints_name": join_or_empty(pluck(complaints, "name")),
    }


def book_version_columns(coded: str, payload: str = "event") -> dict[str, Column]:
    """First book and first integer version of a coded list."""
    coded_list = F.col(payload).getField(coded)
    return {
        f"{coded}_book": first_token(pluck(coded_list, "book"), BOOK_DELIMITERS[coded]),
        f"{coded}_version": first_int(pluck(coded_list, "version")),
    }


def joined_level_columns(coded: str, payload: str = "event") -> dict[str, Column]:
    """Codes and titles of each level joined as text; NULL for a NULL list."""
    coded_list = F.col(payload).getField(coded)
    return {
        f"{coded}_{level}_{part}": join_or_null(pluck(coded_list, level, part))
        for level in LEVELS
        for part in ("code", "title")
    }


@built_once
def raw_payload_columns(payload: str = "event") -> dict[str, Column]:
    """The 24 flattened payload columns, in raw-table order."""
    columns = lookup_columns(payload)
    columns.update(complaint_columns(payload))
    for coded in CODED_LISTS:
        columns.update(book_version_columns(coded, payload))
        columns.update(joined_level_columns(coded, payload))
    return columns


def flatten_records(events: DataFrame, payload: str = "event") -> DataFrame:
    """One flat row per document: every envelope column, then the 24 payload columns.

    Joined lists cannot be split back into pairs (NULLs vanish and values may
    contain the separator), which is why reports start from the nested rows.
    """
    return replace_payload(events, payload, raw_payload_columns(payload))


def enrich_events(events: DataFrame, payload: str = "event", period_of: str = "updatedAt") -> DataFrame:
    """Envelope, scalars, code/title pair arrays per level, and ``ano``/``mes``."""
    columns = lookup_columns(payload)
    columns.update(complaint_columns(payload))
    for coded in CODED_LISTS:
        columns.update(book_version_columns(coded, payload))
    for coded in CODED_LISTS:
        coded_list = F.col(payload).getField(coded)
        for level in LEVELS:
            columns[f"{coded}_{level}"] = zip_level(coded_list, coded, level)
    date = leading_date(period_of)
    columns["ano"] = F.year(date)
    columns["mes"] = F.month(date)
    return replace_payload(events, payload, columns)


def report_payload_columns(payload: str = "event") -> dict[str, Column]:
    """Report scalars: resolution and severity names, and each coded list's first element.

    Each ``<coded>_<level>_<part>`` is the value in the list's element 0, NULL
    when the list is NULL or empty or the element or level is NULL.
    """
    event = F.col(payload)
    columns = {
        "resolution_name": event.getField("resolution").getField("name"),
        "severity_name": event.getField("severity").getField("name"),
    }
    for coded in CODED_LISTS:
        coded_list = event.getField(coded)
        for level in LEVELS:
            for part in ("code", "title"):
                columns[f"{coded}_{level}_{part}"] = first_element(pluck(coded_list, level, part))
    return columns


def report_rows(events: DataFrame, payload: str = "event", period_of: str = "updatedAt",
                keep: tuple[str, ...] = ("updatedAt",)) -> DataFrame:
    """Every document in report layout (plus the ``keep`` columns), unfiltered."""
    date = leading_date(period_of)
    derived = report_payload_columns(payload)
    exprs = {
        "eventId": F.col("eventId"),
        "tenantId": F.col("tenantId"),
        "ano": F.year(date),
        "mes": F.month(date),
        "eventTypeName": F.col("eventTypeName"),
        **derived,
    }
    ordered = [exprs[name].alias(name) for name in REPORT_COLUMNS]
    return events.select(*ordered, *[F.col(k) for k in keep if k not in REPORT_COLUMNS])
