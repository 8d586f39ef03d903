"""Column expressions for node ids, graph names and edge orientation.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates fields of an edge-list line: space, tab, CR, LF,
# form feed and vertical tab (Java regex syntax, as Spark uses it).
WHITESPACE = r"[ \t\r\n\f\x0B]"
# An optional byte-order mark and white space that may precede the first field.
LEADING_JUNK = r"^\x{FEFF}?" + WHITESPACE + "*"
# A valid id token: an optional sign and ASCII digits. The 64-bit range is
# checked by the cast.
ID_TOKEN = r"^[+-]?[0-9]+$"


def normalized_graph(col: str | Column = "graph") -> Column:
    """Graph name with surrounding white space removed, lower-cased; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def parse_id(token: Column) -> Column:
    """A token's value as BIGINT, or NULL unless it is a sign and ASCII digits
    that fit in signed 64 bits."""
    return F.when(token.rlike(ID_TOKEN), token.try_cast("bigint"))


def stripped_line(value: str | Column = "value") -> Column:
    """The line without its leading byte-order mark and white space."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, LEADING_JUNK, "")


def is_skipped_line(stripped: Column) -> Column:
    """True for blank lines and comment lines (first character ``#``)."""
    return (stripped == F.lit("")) | stripped.startswith("#")


def first_token(stripped: Column) -> Column:
    """First white-space separated token of a stripped line ('' if none)."""
    return F.regexp_extract(stripped, r"^([^ \t\r\n\f\x0B]+)", 1)


def second_token(stripped: Column) -> Column:
    """Second white-space separated token of a stripped line ('' if none)."""
    return F.regexp_extract(stripped, r"^[^ \t\r\n\f\x0B]+[ \t\r\n\f\x0B]+([^ \t\r\n\f\x0B]+)", 1)


def larger(a: Column, b: Column) -> Column:
    """The larger of two non-null ids (callers filter NULLs first:
    ``greatest`` skips NULLs)."""
    return F.greatest(a, b)


def smaller(a: Column, b: Column) -> Column:
    """The smaller of two non-null ids."""
    return F.least(a, b)
