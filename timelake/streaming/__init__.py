"""Structured Streaming jobs over the event feed."""

from timelake.streaming.feeds import (
    current_rows,
    event_feed,
    flatten_feed,
    keep_latest_versions,
    keep_monthly_report,
    latest_versions_table,
    report_table,
)

__all__ = [
    "current_rows",
    "event_feed",
    "flatten_feed",
    "keep_latest_versions",
    "keep_monthly_report",
    "latest_versions_table",
    "report_table",
]
