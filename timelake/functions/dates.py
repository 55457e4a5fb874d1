"""Calendar dates from producer-written time text.

Producers write ``updatedAt`` in mixed formats (``2024-03-31T23:30:00-03:00``,
``2024-3-5 10:00``, ``' 2024-03-31'``, ``31/03/2024``, ``n/a`` ...).  The report
period is the *local* calendar date the producer wrote, so the date is taken
from the leading ``yyyy-M-d`` text and time and offset are ignored; converting
through a timestamp would move late-evening events into the next UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional spaces, then year-month-day with 1-2 digit month and day, not followed by
# another digit.  Group 1 is the date text.
LEADING_DATE_PATTERN = r"^ *(\d{4}-\d{1,2}-\d{1,2})(?!\d)"
LEADING_DATE_FORMAT = "yyyy-M-d"


def leading_date(text: Column | str) -> Column:
    """The date written at the start of ``text``, or NULL.

    Impossible dates (30 February), text without a leading date and NULL give
    NULL.  Uses ``try_to_date``, so it needs no session setting and never raises.
    """
    text = F.col(text) if isinstance(text, str) else text
    date_text = F.regexp_extract(text, LEADING_DATE_PATTERN, 1)
    return F.try_to_date(date_text, LEADING_DATE_FORMAT)


def with_period(df: DataFrame, column: str = "updatedAt", year: str = "ano", month: str = "mes") -> DataFrame:
    """Add integer year and month columns of ``column``'s leading date."""
    date = leading_date(column)
    return df.withColumns({year: F.year(date), month: F.month(date)})


MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(MICROS_PER_DAY)).cast("int"))
