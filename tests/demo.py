"""A garden shop with two sites, written as Parquet tables for tests worked out by hand.

Bean seeds are low in the loft only, hand forks are low in total, twine was never
in stock, and the watering can has no reorder level.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from stockroom.sources.schemas import SCHEMAS

OPENED = dt.datetime(2025, 3, 3, 7, 30)


def at(minutes: int) -> dt.datetime:
    return OPENED + dt.timedelta(minutes=minutes)


def operation(number: int, kind: str, status: str, source=None, target=None):
    """An operation header without contacts or dates."""
    return (number, kind, status, f"note {number}", None, None, source, target, None, 7, None, at(50 + number))


QUAY, SHELF, LOFT = 1, 2, 3
BEANS, FORK, CAN, TWINE = 1, 2, 3, 4

DEMO = {
    "warehouses": [(1, "Quay Shed", "QS", "Pier 4", at(0)), (2, "Hill Barn", None, None, at(0))],
    "locations": [(QUAY, 1, "By the door", None, at(1)), (SHELF, 1, "Top shelf", "TS", at(1)),
                  (LOFT, 2, "Loft", None, at(1))],
    "categories": [(1, "Seeds", at(2)), (2, "Garden tools", at(2))],
    "products": [
        (BEANS, "Runner beans", "SEED-RB", 1, "bag", D("6"), D("2.50"), at(3)),
        (FORK, "Hand fork", "FORK-S", 2, "piece", D("3"), D("14"), at(4)),
        (CAN, "Watering can 9 l", "CAN-9", 2, "piece", D("0"), D("22.90"), at(5)),
        (TWINE, "Jute twine", "TWINE", None, "ball", D("5"), D("1.20"), at(6)),
    ],
    "stock_balances": [(BEANS, QUAY, D("9"), at(9), at(9)), (BEANS, LOFT, D("4"), at(9), at(9)),
                       (FORK, SHELF, D("3"), at(9), at(9)), (CAN, QUAY, D("11"), at(9), at(9))],
    "operations": [operation(1, "receipt", "ready", target=QUAY), operation(2, "delivery", "waiting", source=QUAY),
                   operation(3, "internal", "draft", source=QUAY, target=LOFT),
                   operation(4, "adjustment", "done", target=SHELF), operation(5, "delivery", "done", source=LOFT)],
    "operation_lines": [(1, 1, BEANS, D("7")), (2, 2, CAN, D("2")), (3, 3, CAN, D("5")), (4, 4, FORK, D("3")),
                        (5, 5, BEANS, D("1"))],
    "stock_ledger": [(1, 4, FORK, "adjustment", None, SHELF, D("3"), None, 7, at(60)),
                     (2, 5, BEANS, "delivery", LOFT, None, D("-1"), None, 7, at(61))],
    "users": [(7, "gardener", "Robin Field", "robin@example.org", "warehouse_staff", at(0))],
    "catalog_requests": [],
    "adjustment_requests": [],
    "operation_requests": [],
}


def write_demo(spark, folder: str, **overrides) -> str:
    """Write the demo tables (with any table replaced by ``overrides``) under ``folder``."""
    for name, rows in {**DEMO, **overrides}.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def request_row(seq: int, **fields):
    """An operation_requests row; unspecified fields are NULL."""
    names = [f.name for f in SCHEMAS["operation_requests"].fields]
    values = {"seq": seq, "ts": at(100 + seq), "user_id": 7, **fields}
    return tuple(values.get(n) for n in names)


def adjustment_row(seq: int, product_id: str, location_id: str, delta: str, notes=None):
    return (seq, at(100 + seq), 7, product_id, location_id, delta, notes)


def catalog_row(seq: int, **fields):
    names = [f.name for f in SCHEMAS["catalog_requests"].fields]
    values = {"seq": seq, "ts": at(100 + seq), "user_id": 7, **fields}
    return tuple(values.get(n) for n in names)
