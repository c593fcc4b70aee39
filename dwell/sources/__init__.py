"""Readers and writers: declared-schema Parquet tables, JSON lines, JDBC."""

from dwell.sources.tables import (
    read_battery_samples,
    read_configs,
    read_cursors,
    read_detections,
    read_edges,
    read_table,
    read_uploads,
)

__all__ = [
    "read_battery_samples",
    "read_configs",
    "read_cursors",
    "read_detections",
    "read_edges",
    "read_table",
    "read_uploads",
]
