"""Readers and writers: stored tables, raw exports, CSV and JSON outputs."""

from meterspark.sources.tables import read_table
from meterspark.sources.threshold_json import load_threshold, save_threshold

__all__ = [
    "read_table",
    "load_threshold",
    "save_threshold",
]
