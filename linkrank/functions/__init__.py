"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from linkrank.functions.text import (
    TAB_RUN,
    WHITESPACE_RUN,
    field_or_fail,
    keeps_namespace,
    parse_rank_line,
    rank_line,
    split_tabs,
    split_whitespace,
)

__all__ = [
    "TAB_RUN",
    "WHITESPACE_RUN",
    "field_or_fail",
    "keeps_namespace",
    "parse_rank_line",
    "rank_line",
    "split_tabs",
    "split_whitespace",
]
