"""Strict parsing of signed 64-bit integers from text, as column expressions.

A field is valid when, after removing leading and trailing spaces, tabs and carriage returns, it is
an optional ``+`` or ``-`` followed by one or more ASCII digits whose value fits a signed 64-bit
integer.  Leading zeros are allowed.  Everything is evaluated inside the JVM: a regular expression
selects the digits and ``try_cast`` rejects values beyond 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional padding, an optional sign, ASCII digits, optional padding.  ``\z`` is the very end of
# the text: Java's ``$`` would also accept a final line break.
INTEGER_FIELD = r"^[ \t\r]*([+-]?[0-9]+)[ \t\r]*\z"
# Padding characters stripped around a field.
PADDING = r"^[ \t\r]+|[ \t\r]+\z"


def parse_long(text: Column) -> Column:
    """The integer value of ``text``, or null when it is not exactly one 64-bit integer."""
    digits = F.regexp_extract(text, INTEGER_FIELD, 1)
    return F.when(text.rlike(INTEGER_FIELD), digits.try_cast("bigint"))


def integer_problem(text: Column, what: str) -> Column:
    """A short label of why ``text`` is not a 64-bit integer, or null when it is one."""
    stripped = F.regexp_replace(text, PADDING, "")
    return (F.when(text.rlike(INTEGER_FIELD),
                   F.when(parse_long(text).isNull(), F.lit(f"{what} beyond 64 bits")))
            .when(stripped == "", F.lit(f"{what} empty"))
            .otherwise(F.lit(f"{what} not an integer")))


def edge_fields(line: Column) -> tuple[Column, Column, Column]:
    """Parse an edge line ``u,v[,...]``: returns (u, v, reason); reason is null for a valid line."""
    fields = F.split(line, ",", -1)
    first = F.get(fields, 0)
    second = F.get(fields, 1)
    u = parse_long(first)
    v = parse_long(second)
    reason = (F.when(F.trim(line, F.lit(" \t\r")) == "", F.lit("blank line"))
              .when(F.size(fields) < 2, F.lit("fewer than two fields"))
              .otherwise(F.coalesce(integer_problem(first, "first field"),
                                    integer_problem(second, "second field"))))
    return u, v, reason


def item_field(line: Column) -> tuple[Column, Column]:
    """Parse an item line holding one integer: returns (item, reason)."""
    reason = (F.when(F.trim(line, F.lit(" \t\r")) == "", F.lit("blank line"))
              .otherwise(integer_problem(line, "line")))
    return parse_long(line), reason
