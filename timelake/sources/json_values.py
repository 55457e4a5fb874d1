"""Looking into the JSON text of landed files beyond what Spark's parser tells.

Spark's parser reads the first value of a text and says neither where it ends nor
how its numbers were written.  These helpers run in tasks, one file at a time.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}
WHITE_SPACE = re.compile(r"[ \t\n\r\f\v]*")


def unique_names(pairs: list[tuple]) -> dict:
    """An object's fields; like Spark's parser, refuses an object that repeats a name."""
    fields = dict(pairs)
    if len(fields) < len(pairs):
        raise ValueError("repeated name")
    return fields


def refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Only the kind of a number matters here, so none is converted.
DECODER = json.JSONDecoder(object_pairs_hook=unique_names, parse_constant=refuse, parse_int=lambda _: 0, parse_float=lambda _: 0.0)


def value_at(text: str, start: int) -> tuple[object, int]:
    """The JSON value that starts at ``start`` (white space aside) and where it ends; ``ValueError`` if there is none."""
    try:
        return DECODER.raw_decode(text, WHITE_SPACE.match(text, start).end())
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def is_document(value: object) -> bool:
    """Whether a value is an object or an array of nothing but objects."""
    return isinstance(value, dict) or isinstance(value, list) and all(isinstance(v, dict) for v in value)


def later_pieces(text: str) -> list[str]:
    """What follows the first value of ``text``: each further object or array of objects, else the rest of the line."""
    pieces = []
    _, at = value_at(text, 0)
    while (at := WHITE_SPACE.match(text, at).end()) < len(text):
        try:
            value, end = value_at(text, at)
        except ValueError:
            value = end = None
        if not is_document(value):
            end = text.find("\n", at)
            end = len(text) if end < 0 else end
        pieces.append(text[at:end].strip(" \t\n\r\f\v"))
        at = end
    return pieces


def value_kinds(text: str) -> list[tuple[str, str, int]]:
    """(field path, kind, number of values) over the documents that the first value of ``text`` holds."""
    value, _ = value_at(text, 0)
    counts: Counter = Counter()
    open_values = [("", v) for v in (value if isinstance(value, list) else [value])]
    while open_values:
        prefix, value = open_values.pop()
        inside = [(prefix + name, v) for name, v in value.items()] if isinstance(value, dict) else [(prefix, v) for v in value]
        for path, v in inside:
            counts[path, KINDS[type(v)]] += 1
            if isinstance(v, (dict, list)):
                open_values.append((path + ("." if isinstance(v, dict) else "[]"), v))
    # An escaped half of a surrogate pair has no UTF-8 form.
    return [(path.encode("utf-8", "replace").decode("utf-8"), kind, n) for (path, kind), n in counts.items()]


@F.pandas_udf(T.ArrayType(T.StringType()))
def pieces_after_first(bodies: pd.Series) -> pd.Series:
    return bodies.map(later_pieces)


@F.pandas_udf(T.ArrayType(T.StructType().add("field_path", "string").add("kind", "string").add("occurrences", "long")))
def kinds_within(bodies: pd.Series) -> pd.Series:
    return bodies.map(value_kinds)
