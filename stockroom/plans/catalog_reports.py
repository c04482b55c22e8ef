"""Catalogue, site and id-maintenance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import catalog, keys
from stockroom.sources.tables import Tables

PRODUCT_SEARCH = "tape"


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.product_catalog(t.products, t.categories, t.stock_balances)


PRODUCT_CATALOG_SQL = """
SELECT p.id, p.name, p.sku, p.category_id,
       (SELECT min(c.name) FROM categories c WHERE c.id = p.category_id) AS category_name,
       p.unit_of_measure, p.reorder_level, p.per_unit_cost,
       CAST(coalesce(s.q, 0) AS DECIMAL(24,2)) AS on_hand,
       CAST(coalesce(s.q, 0) AS DECIMAL(24,2)) AS free_to_use,
       CAST(coalesce(s.q, 0) AS DECIMAL(24,2)) AS total_stock
FROM products p
LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM stock_balances GROUP BY 1) s
  ON s.product_id = p.id
"""


def search_products(spark: SparkSession, root: str) -> DataFrame:
    products = Tables(spark, root).products
    return catalog.search_products(products, PRODUCT_SEARCH).select("id", "name", "sku")


SEARCH_PRODUCTS_SQL = f"""
SELECT id, name, sku FROM products
WHERE contains(lower(name), '{PRODUCT_SEARCH}') OR contains(lower(sku), '{PRODUCT_SEARCH}')
"""


def product_availability(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.product_availability(t.products, t.locations, t.warehouses, t.stock_balances)


PRODUCT_AVAILABILITY_SQL = """
SELECT p.id AS product_id, l.id AS location_id, l.name AS location_name, l.warehouse_id,
       w.name AS warehouse_name,
       CAST(coalesce((SELECT sum(b.quantity) FROM stock_balances b
                      WHERE b.product_id = p.id AND b.location_id = l.id), 0)
            AS DECIMAL(14,2)) AS quantity
FROM products p CROSS JOIN locations l
LEFT JOIN warehouses w ON w.id = l.warehouse_id
"""


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.display_labels(t.products, t.categories)


DISPLAY_LABELS_SQL = """
SELECT p.id AS product_id, p.name || ' (' || p.sku || ')' AS product_label,
       coalesce((SELECT min(c.name) FROM categories c WHERE c.id = p.category_id),
                'Uncategorized') AS category_label
FROM products p
"""


def list_categories(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_categories(Tables(spark, root).categories)


LIST_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, id NULLS FIRST) AS INTEGER)
         AS position, id, name
FROM categories
"""


def list_locations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.list_locations(t.locations, t.warehouses)


LIST_LOCATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY w.name COLLATE en NULLS FIRST,
                                        l.name COLLATE en, l.id) AS INTEGER) AS position,
       l.id, l.name, l.short_code, l.warehouse_id, w.name AS warehouse_name
FROM locations l LEFT JOIN warehouses w ON w.id = l.warehouse_id
"""


def list_warehouses(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_warehouses(Tables(spark, root).warehouses)


LIST_WAREHOUSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS position,
       id, name, nullif(short_code, '') AS short_code, nullif(address, '') AS address
FROM warehouses
"""


def repair_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fresh ids for category rows loaded without one, by created_at then name."""
    cats = Tables(spark, root).categories
    return keys.repair_missing_ids(cats, [F.col("created_at"), F.col("name")]) \
        .select("id", "name", "created_at", "repaired")


REPAIR_MISSING_IDS_SQL = """
SELECT id, name, created_at, false AS repaired FROM categories WHERE id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM categories)
         + row_number() OVER (ORDER BY created_at, name),
       name, created_at, true
FROM categories WHERE id IS NULL
"""

COUNTED_TABLES = ("categories", "warehouses", "locations", "products", "operations",
                  "operation_lines", "stock_ledger", "users")


def advance_counters(spark: SparkSession, root: str) -> DataFrame:
    """Id counters raised to each table's largest id (no stored counters: all start at 0)."""
    t = Tables(spark, root)
    tables = {name: t.scan(name).select("id") for name in COUNTED_TABLES}
    counters = spark.createDataFrame([], "name string, value bigint")
    return keys.advance_counters(counters, tables)


ADVANCE_COUNTERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS name, CAST(coalesce(max(id), 0) AS BIGINT) AS value FROM {name}"
    for name in COUNTED_TABLES)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New operation ids for create requests, continuing after the largest id."""
    t = Tables(spark, root)
    creates = t.operation_requests.where(F.col("action") == "create").select("seq")
    return keys.assign_ids(creates, t.operations, ["seq"]).select("seq", "new_id")


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM operations)
            + row_number() OVER (ORDER BY seq) AS new_id
FROM operation_requests WHERE action = 'create'
"""

