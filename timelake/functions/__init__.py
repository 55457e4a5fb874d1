"""Column functions: struct and array access, lenient text joins and casts, dates."""

from timelake.functions.columns import (
    built_once,
    first_element,
    first_int,
    first_token,
    join_or_empty,
    join_or_null,
    lenient_int,
    pluck,
    size_or_null,
    struct_fields,
    zip_fields,
    zip_level,
)
from timelake.functions.dates import leading_date, utc_day, with_period

__all__ = [
    "built_once",
    "first_element",
    "first_int",
    "first_token",
    "join_or_empty",
    "join_or_null",
    "leading_date",
    "lenient_int",
    "pluck",
    "size_or_null",
    "struct_fields",
    "utc_day",
    "with_period",
    "zip_fields",
    "zip_level",
]
