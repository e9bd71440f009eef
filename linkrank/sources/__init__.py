"""Readers and writers: text lines, CSV tables, rank-line folders and the
Parquet tables a job may start from.  Paths are any Hadoop-compatible URI."""
from linkrank.sources.tables import read_table
from linkrank.sources.text import read_lines, read_matching_lines

__all__ = [
    "read_table",
    "read_lines",
    "read_matching_lines",
]
