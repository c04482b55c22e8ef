"""Explicit schemas of the inventory tables and request logs.

Quantities and money are DECIMAL(14,2) so that sums and stock guards are
exact and do not depend on partition order; times are TIMESTAMP_NTZ in UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEC = DecimalType(14, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(("id", LongType()), ("name", StringType()), ("created_at", TS))

WAREHOUSES = _schema(
    ("id", LongType()), ("name", StringType()), ("short_code", StringType()),
    ("address", StringType()), ("created_at", TS),
)

LOCATIONS = _schema(
    ("id", LongType()), ("warehouse_id", LongType()), ("name", StringType()),
    ("short_code", StringType()), ("created_at", TS),
)

PRODUCTS = _schema(
    ("id", LongType()), ("name", StringType()), ("sku", StringType()),
    ("category_id", LongType()), ("unit_of_measure", StringType()),
    ("reorder_level", DEC), ("per_unit_cost", DEC), ("created_at", TS),
)

STOCK_BALANCES = _schema(
    ("product_id", LongType()), ("location_id", LongType()), ("quantity", DEC),
    ("created_at", TS), ("updated_at", TS),
)

OPERATIONS = _schema(
    ("id", LongType()), ("operation_type", StringType()), ("status", StringType()),
    ("reference_code", StringType()), ("supplier_name", StringType()),
    ("customer_name", StringType()), ("from_location_id", LongType()),
    ("to_location_id", LongType()), ("scheduled_at", TS), ("created_by", LongType()),
    ("validated_at", TS), ("created_at", TS),
)

OPERATION_LINES = _schema(
    ("id", LongType()), ("operation_id", LongType()), ("product_id", LongType()),
    ("quantity", DEC),
)

STOCK_LEDGER = _schema(
    ("id", LongType()), ("operation_id", LongType()), ("product_id", LongType()),
    ("move_type", StringType()), ("from_location_id", LongType()),
    ("to_location_id", LongType()), ("quantity", DEC), ("notes", StringType()),
    ("created_by", LongType()), ("created_at", TS),
)

USERS = _schema(
    ("id", LongType()), ("login_id", StringType()), ("full_name", StringType()),
    ("email", StringType()), ("role", StringType()), ("created_at", TS),
)

PASSWORD_RESET_OTPS = _schema(
    ("id", LongType()), ("user_id", LongType()), ("otp_code", StringType()),
    ("expires_at", TS), ("used", BooleanType()), ("created_at", TS),
)

COUNTERS = _schema(("name", StringType()), ("value", LongType()))

_REQUEST_HEAD = (("seq", LongType()), ("ts", TS), ("user_id", LongType()))

CATALOG_REQUESTS = _schema(
    *_REQUEST_HEAD,
    *((name, StringType()) for name in (
        "entity", "action", "target_id", "name", "sku", "short_code", "address",
        "warehouse_id", "category_id", "unit_of_measure", "reorder_level",
        "unit_cost", "initial_stock", "initial_location_id",
    )),
)

ADJUSTMENT_REQUESTS = _schema(
    *_REQUEST_HEAD,
    ("product_id", StringType()), ("location_id", StringType()),
    ("delta", StringType()), ("notes", StringType()),
)

REQUEST_LINE = StructType([
    StructField("product_id", StringType(), True),
    StructField("quantity", StringType(), True),
])

OPERATION_REQUESTS = _schema(
    *_REQUEST_HEAD,
    ("action", StringType()), ("operation_id", LongType()), ("status", StringType()),
    ("operation_type", StringType()), ("reference_code", StringType()),
    ("supplier_name", StringType()), ("customer_name", StringType()),
    ("from_location_id", StringType()), ("to_location_id", StringType()),
    ("scheduled_at", StringType()), ("lines", ArrayType(REQUEST_LINE, True)),
)

LINE_STRUCT = StructType([
    StructField("id", LongType(), True),
    StructField("product_id", LongType(), True),
    StructField("quantity", DEC, True),
])

SCHEMAS: dict[str, StructType] = {
    "categories": CATEGORIES,
    "warehouses": WAREHOUSES,
    "locations": LOCATIONS,
    "products": PRODUCTS,
    "stock_balances": STOCK_BALANCES,
    "operations": OPERATIONS,
    "operation_lines": OPERATION_LINES,
    "stock_ledger": STOCK_LEDGER,
    "users": USERS,
    "password_reset_otps": PASSWORD_RESET_OTPS,
    "counters": COUNTERS,
    "catalog_requests": CATALOG_REQUESTS,
    "adjustment_requests": ADJUSTMENT_REQUESTS,
    "operation_requests": OPERATION_REQUESTS,
}
