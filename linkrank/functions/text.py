"""Parsing edge-list lines and formatting rank lines as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of a whitespace edge list: any run of Unicode white space
# (space, tab, CR, U+00A0 and the other space characters) plus the four
# information separators U+001C to U+001F, which Python's str.split() also
# treats as blanks.  (?U) makes Java's \s match Unicode white space.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Field separator of a wiki link line: one or more tabs.  Spaces belong to titles.
TAB_RUN = r"\t+"

# A line must be split into at least this many fields to be an edge.
_EDGE_FIELDS = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(value: Column | str) -> Column:
    """Split a line on whitespace runs, keeping empty leading and trailing fields."""
    return F.split(_col(value), WHITESPACE_RUN, -1)


def split_tabs(value: Column | str) -> Column:
    """Split a line on tab runs, keeping empty leading and trailing fields."""
    return F.split(_col(value), TAB_RUN, -1)


def field_or_fail(parts: Column, index: int, line: Column | str) -> Column:
    """Field ``index`` of ``parts``; fails the query when the line has too few fields."""
    message = F.concat(
        F.lit(f"edge line has fewer than {_EDGE_FIELDS} fields: "), _col(line)
    )
    return F.when(F.size(parts) > index, F.get(parts, index)).otherwise(F.raise_error(message))


def has_edge_fields(parts: Column) -> Column:
    return F.size(parts) >= _EDGE_FIELDS


def keeps_namespace(value: Column | str) -> Column:
    """True for a wiki line in the main namespace (no ':') or one that
    mentions ``Category:`` anywhere.  The test is case-sensitive and runs on
    the raw line, before lower-casing."""
    v = _col(value)
    return ~v.contains(":") | v.contains("Category:")


# Escapes used in a rank line's quoted node, applied in this order so that
# the backslash of a later escape is not escaped again.
_NODE_ESCAPES = [("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]

# Unescape table for a quoted node: the character after a backslash maps to
# this character; any other escaped character stands for itself.
_NODE_UNESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

# A rank line: ('node', rank) with the node single-quoted and escaped.
RANK_LINE = r"^\('((?:[^'\\]++|\\.)*+)', ([^()\s]+)\)$"


def rank_line(node: Column | str, rank: Column | str) -> Column:
    """Format ``(node, rank)`` as the tuple literal ``('node', rank)``.

    The node is single-quoted with backslash, apostrophe, newline, CR and tab
    escaped; the rank is Spark's shortest round-tripping text for a double,
    which parses back to the same value.
    """
    escaped = _col(node)
    for raw, replacement in _NODE_ESCAPES:
        escaped = F.replace(escaped, F.lit(raw), F.lit(replacement))
    return F.concat(F.lit("('"), escaped, F.lit("', "), _col(rank).cast("string"), F.lit(")"))


def _unescape(quoted: Column) -> Column:
    tokens = F.regexp_extract_all(quoted, F.lit(r"\\.|[^\\]+"), 0)

    def decode(token: Column) -> Column:
        escaped_char = F.substring(token, 2, 1)
        mapped = F.lit(None).cast("string")
        for code, char in _NODE_UNESCAPES.items():
            mapped = F.when(escaped_char == code, F.lit(char)).otherwise(mapped)
        return F.when(token.startswith("\\"), F.coalesce(mapped, escaped_char)).otherwise(token)

    return F.array_join(F.transform(tokens, decode), "")


def parse_rank_line(line: Column | str) -> tuple[Column, Column]:
    """Parse a rank line back into (node, rank) columns.

    A line that is not such a literal fails the query; so does a rank that
    is not a number.
    """
    v = _col(line)
    message = F.concat(F.lit("not a rank line: "), v)
    checked = F.when(v.rlike(RANK_LINE), v).otherwise(F.raise_error(message))
    node = _unescape(F.regexp_extract(checked, RANK_LINE, 1))
    number = F.regexp_extract(checked, RANK_LINE, 2).try_cast("double")
    rank = F.when(number.isNotNull(), number).otherwise(F.raise_error(F.concat(F.lit("not a rank number: "), v)))
    return node, rank
