"""Parsing raw client text into typed ids and quantities.

Request logs carry every number as text.  Values that do not parse become
NULL and are never rounded: a quantity with three decimals is invalid rather
than silently cut to two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import trim_ws

DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def parse_id(raw: Column) -> Column:
    """Trimmed digits with a value of at least 1 as BIGINT, else NULL."""
    t = trim_ws(raw)
    value = F.when(t.rlike(DIGITS), t.try_cast("bigint"))
    return F.when(value >= 1, value)


def parse_quantity(raw: Column, empty_as_zero: bool = True) -> Column:
    """Plain decimal text (optional sign, at most two decimals) as DECIMAL(14,2).

    Empty text means 0 when ``empty_as_zero``; NULL, exponents, commas, letters
    and extra decimals give NULL.
    """
    t = trim_ws(raw)
    parsed = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(14,2)"))
    if empty_as_zero:
        parsed = F.when(t == "", F.lit(0).cast("decimal(14,2)")).otherwise(parsed)
    return parsed


def is_plain_decimal(raw: Column) -> Column:
    """True when the text parses with ``parse_quantity``; NULL text is False."""
    return parse_quantity(raw).isNotNull()
