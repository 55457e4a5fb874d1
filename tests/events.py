"""Hand-built event documents for tests.

All tenants, events, codes and titles here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt

from timelake.schema import EVENT_SCHEMA

RECEIVED = dt.datetime(2024, 4, 1, 12, 0, 0)


def coded(book, version, n):
    return {
        "book": book, "version": version,
        "chapter": {"code": f"C{n}", "title": f"Chapter {n}"},
        "block": {"code": f"B{n}", "title": f"Block {n}"},
        "leaf": {"code": f"L{n}", "title": f"Leaf {n}"},
    }


def base_event(**changes):
    doc = {
        "eventId": "e1", "tenantId": 33, "eventTypeName": "visit",
        "updatedAt": "2024-03-31T23:30:00-03:00", "channel": "app", "receivedAt": RECEIVED,
        "event": {
            "recordAppointmentType": {"id": 1, "name": "remote"},
            "resolution": {"id": 2, "name": "discharged"},
            "severity": {"id": 3, "name": "low"},
            "complaints": [{"id": 7, "name": "cough"}, {"id": 8, "name": "fever"}],
            "diagnosis": [coded("ICD", "10", 1), coded("ALT", "11", 2)],
            "diagnosticHypothesis": [],
        },
    }
    doc = copy.deepcopy(doc)
    for key, value in changes.items():
        doc[key] = value
    return doc


def to_row(doc):
    return tuple(doc.get(f.name) for f in EVENT_SCHEMA.fields)


def frame(spark, docs):
    return spark.createDataFrame([to_row(d) for d in docs], EVENT_SCHEMA)
