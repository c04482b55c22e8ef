"""Text column expressions shared by validation, normalisation and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of every kind: ASCII space, tab, line breaks, vertical tab,
# Unicode space separators and the byte-order mark.
WS = r"[\s\x{0B}\p{Z}\x{FEFF}]"
# Java's "$" also matches before a final newline, so the end is anchored with \z.
_TRIM_PATTERN = rf"^{WS}+|{WS}+\z"


def trim_ws(c: Column) -> Column:
    """Strip white space of every kind from both ends; inner spaces stay."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def char_len(c: Column) -> Column:
    """Length in code points, NULL counting as 0."""
    return F.coalesce(F.length(c), F.lit(0))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def has_ws(c: Column) -> Column:
    return c.rlike(WS)


def contains_ci(c: Column, needle: str) -> Column:
    """Case-insensitive literal substring test; NULL counts as empty text.

    ``contains`` is a plain substring match, so '%' and '_' are ordinary.
    """
    return F.coalesce(F.lower(c), F.lit("")).contains(needle.lower())
