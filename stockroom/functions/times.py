"""Typed times derived from request text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, or date and time with 'T' or a space, optionally ending in 'Z'.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?\z"


def parse_scheduled(raw: Column) -> Column:
    """Parse an ISO date or date-time (read as UTC) into TIMESTAMP_NTZ.

    A date alone gives midnight.  Anything else, including impossible
    calendar dates, gives NULL.
    """
    text = F.regexp_replace(F.regexp_replace(raw, "Z$", ""), "T", " ")
    return F.when(raw.rlike(ISO_DATE_TIME), text.try_cast("timestamp_ntz"))


def reset_expiry(created_at: Column, minutes: int = 10) -> Column:
    """Expiry of a one-time reset code: creation time plus a validity window."""
    return created_at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
