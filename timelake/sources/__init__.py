"""Sources and sinks: JSON landing trees, catalog tables, CSV reports."""

__all__ = [
]
