"""Edge tables from raw lines, and per-node edge statistics.

Two line dialects are supported:

* whitespace: ``SOURCE<ws>TARGET``; fields split on runs of Unicode white
  space, nothing trimmed or case-folded, comment lines are edges too;
* wiki: ``Source title<TAB>Target title``; lines outside the main namespace
  are dropped unless they mention ``Category:``, then the line is
  lower-cased and split on tab runs.

A line with fewer than two fields fails the query by default
(``on_malformed="fail"``); ``on_malformed="drop"`` skips it instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import (
    field_or_fail,
    has_edge_fields,
    keeps_namespace,
    split_tabs,
    split_whitespace,
)

_MALFORMED_CHOICES = ("fail", "drop")


def _check_choice(on_malformed: str) -> None:
    if on_malformed not in _MALFORMED_CHOICES:
        raise ValueError(f"on_malformed must be one of {_MALFORMED_CHOICES}, got {on_malformed!r}")


def _edges_from_parts(
    lines: DataFrame, parts, value: str, on_malformed: str, keep: Sequence[str]
) -> DataFrame:
    _check_choice(on_malformed)
    # Split once: the parts column is referenced several times below, and
    # Catalyst keeps a non-trivial expression in its own projection rather
    # than evaluating it once per reference.
    split = lines.select(*keep, F.col(value).alias("_line"), parts.alias("_parts"))
    if on_malformed == "drop":
        split = split.where(has_edge_fields(F.col("_parts")))
    return split.select(
        *keep,
        field_or_fail(F.col("_parts"), 0, "_line").alias("src"),
        field_or_fail(F.col("_parts"), 1, "_line").alias("dst"),
    )


def whitespace_edges(
    lines: DataFrame,
    value: str = "value",
    on_malformed: str = "fail",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse whitespace edge-list lines into ``src, dst`` (plus ``keep`` columns).

    Fields after the second are ignored; a leading blank gives the empty
    source ``''``.  One output row per input line, no deduplication.
    """
    parts = split_whitespace(F.col(value))
    return _edges_from_parts(lines, parts, value, on_malformed, keep)


def filter_namespaces(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep wiki lines without a ':' or that contain ``Category:`` (raw, case-sensitive)."""
    return lines.where(keeps_namespace(value))


def wiki_edges(
    lines: DataFrame,
    value: str = "value",
    on_malformed: str = "fail",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filter wiki lines by namespace, lower-case them and split on tab runs.

    Spaces (and any CR still in the value) stay in titles.  One output row
    per kept line, no deduplication.
    """
    kept = filter_namespaces(lines, value)
    parts = split_tabs(F.lower(F.col(value)))
    return _edges_from_parts(kept, parts, value, on_malformed, keep)


def parse_edges(lines: DataFrame, dialect: str, **options) -> DataFrame:
    """Dispatch on the line dialect: ``"whitespace"`` or ``"wiki"``."""
    if dialect == "whitespace":
        return whitespace_edges(lines, **options)
    if dialect == "wiki":
        return wiki_edges(lines, **options)
    raise ValueError(f"unknown edge dialect {dialect!r}; use 'whitespace' or 'wiki'")


def edges_among(edges: DataFrame, prefix: str) -> DataFrame:
    """The edges of which both ends start with ``prefix``.

    The target comes first: a line without one then fails even if its source
    has another prefix.
    """
    return edges.where(F.col("dst").startswith(prefix) & F.col("src").startswith(prefix))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs; self-loops stay.

    The shuffle is keyed on both endpoints, so a source with a huge number
    of links is spread over all partitions.
    """
    return edges.select("src", "dst").distinct()


def edge_copies(edges: DataFrame) -> DataFrame:
    """Distinct pairs with ``copies``, the number of parsed lines giving each."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def out_degree(edges: DataFrame) -> DataFrame:
    """``src, out_degree``: distinct targets of each source (partial counts before the shuffle)."""
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("out_degree"))
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """``node, in_degree``: distinct sources linking to each target."""
    return (
        distinct_edges(edges)
        .groupBy("dst")
        .agg(F.count(F.lit(1)).alias("in_degree"))
        .withColumnRenamed("dst", "node")
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``src, neighbors``: each source's distinct targets, sorted by code point.

    Deduplication happens first, keyed on both endpoints; the list itself is
    built with partial (map-side) collection.  The output format puts all of
    one source's targets into one value, so a hub's row is as large as its
    neighbourhood; iterative jobs use the flat edge table instead.
    """
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    )
