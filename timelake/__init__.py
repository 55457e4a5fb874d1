"""timelake: Spark jobs over nested clinical event timelines.

Read trees of JSON event documents, flatten their lookups and coded lists into
raw-table columns, load catalog tables in full or incrementally, keep the
current version of every event, and export deduplicated monthly CSV reports per
tenant -- all with built-in DataFrame, SQL and Structured Streaming operations.
"""

__version__ = "0.1.0"
