"""Column expressions for splitting and matching text.

Field and word splitting follows the rule the jobs were written against: split on a
single literal separator, keep empty pieces at the start and between separators, drop
empty pieces at the end, and an empty string gives one empty piece.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer with no spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number with optional fraction and exponent (no NaN or infinities).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def split_fields(col: Column, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty pieces.

    ``"a,b,,"`` gives ``[a, b]``, ``",a"`` gives ``["", a]``, ``""`` gives ``[""]`` and a
    string of separators only gives ``[]``.
    """
    q = re.escape(sep)
    stripped = F.regexp_replace(col, f"({q})+$", "")
    return (F.when(col == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, q, -1)))


def trim_ws(col: Column) -> Column:
    """Strip white space (space, tab, line feed, vertical tab, form feed, return) at both ends."""
    return F.trim(col, F.lit(" \t\n\x0b\f\r"))


def is_long_text(col: Column) -> Column:
    """Whether ``col`` is an optionally signed decimal integer with no spaces that fits in 64 bits."""
    return col.rlike(INTEGER_PATTERN) & col.try_cast("bigint").isNotNull()


def long_value(col: Column) -> Column:
    """The integer of a text accepted by :func:`is_long_text` (a plain cast; no pattern test)."""
    return col.try_cast("bigint")


def parse_long(col: Column) -> Column:
    """A signed decimal integer with no spaces that fits in 64 bits, else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def is_finite_decimal_text(col: Column) -> Column:
    """Whether ``col``, trimmed, is a decimal number whose value is finite (no NaN, no infinities)."""
    t = trim_ws(col)
    d = t.try_cast("double")
    return t.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def double_value(col: Column) -> Column:
    """The number of a text accepted by :func:`is_finite_decimal_text` (trim and cast only)."""
    return trim_ws(col).try_cast("double")


def parse_finite_double(col: Column) -> Column:
    """A finite decimal number after trimming white space, else null."""
    return F.when(is_finite_decimal_text(col), double_value(col))


def unquote_csv(col: Column) -> Column:
    """Remove CSV double-quote quoting from one field: outer quotes go, doubled quotes become one."""
    inner = col.substr(F.lit(2), F.length(col) - F.lit(2))
    return F.when(col.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(col)


# One CSV field: unquoted (no comma or quote) or quoted with doubled quotes inside.
# Possessive, so that a long field takes no deeper stack.
CSV_FIELD = r'([^,"]*+|"[^"]*+(?:""[^"]*+)*+")'


def csv_fields_exact(col: Column, n: int) -> Column:
    """The ``n`` fields of a CSV line with double-quote quoting, or null if it has another shape."""
    pattern = "^" + ",".join([CSV_FIELD] * n) + "$"
    fields = [unquote_csv(F.regexp_extract(col, pattern, i + 1)) for i in range(n)]
    return F.when(col.rlike(pattern), F.array(*fields))
