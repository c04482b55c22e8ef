"""Plain-SQL spellings of the field rules, used to state reports in SQL.

They mirror ``stockroom.functions`` for SQL engines with RE2-style regular
expressions (for example DuckDB), so each report's SQL can be checked
independently of its Spark plan.
"""

from __future__ import annotations

_WS = r"\s\x{0B}\p{Z}\x{FEFF}"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def pid(x: str) -> str:
    """Trimmed digits with value >= 1 as BIGINT, else NULL."""
    t = trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+') AND TRY_CAST({t} AS BIGINT) >= 1 "
            f"THEN TRY_CAST({t} AS BIGINT) END)")


def qty(x: str) -> str:
    """Plain decimal text with at most two decimals (empty = 0) as DECIMAL(14,2)."""
    t = trim(x)
    return (f"(CASE WHEN {t} = '' THEN CAST(0 AS DECIMAL(14,2)) "
            rf"WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST({t} AS DECIMAL(14,2)) END)")


def clen(x: str) -> str:
    return f"coalesce(length({x}), 0)"


def issues(*rules: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END"
                      for name, cond in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


EMAIL_RE = rf"[^@{_WS}]+@[^@.{_WS}]+(\.[^@.{_WS}]+)+"
LOGIN_RE = "[A-Za-z0-9_]{6,12}"
