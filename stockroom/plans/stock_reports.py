"""Stock reports over one folder of tables: reorder list, stock status and KPIs.

Each job takes ``(spark, root)``, reads the tables it needs with their
declared schemas and returns a lazy DataFrame.  The ``*_SQL`` constants state
the same results in plain SQL over tables registered under their own names;
the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import operations as ops_ops
from stockroom.operators import stock
from stockroom.sources.tables import Tables


def stock_by_product(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_by_product(Tables(spark, root).stock_balances)


STOCK_BY_PRODUCT_SQL = """
SELECT product_id, CAST(sum(quantity) AS DECIMAL(24,2)) AS quantity
FROM stock_balances GROUP BY product_id
"""


def stock_by_product_location(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_by_product_location(Tables(spark, root).stock_balances)


STOCK_BY_PRODUCT_LOCATION_SQL = """
SELECT product_id, location_id, CAST(sum(quantity) AS DECIMAL(24,2)) AS quantity
FROM stock_balances GROUP BY product_id, location_id
"""


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.stock_status(t.products, t.stock_balances)


STOCK_STATUS_SQL = """
WITH s AS (
  SELECT p.id AS product_id, p.reorder_level AS lvl,
         CAST(coalesce((SELECT sum(b.quantity) FROM stock_balances b
                        WHERE b.product_id = p.id), 0) AS DECIMAL(24,2)) AS on_hand,
         EXISTS (SELECT 1 FROM stock_balances b
                 WHERE b.product_id = p.id AND b.quantity <= p.reorder_level) AS any_low
  FROM products p
)
SELECT product_id, on_hand, on_hand > 0 AS in_stock, any_low AS any_location_low,
       (on_hand > 0 AND on_hand <= lvl) OR any_low AS low,
       on_hand <= 0 AS out_of_stock,
       on_hand <= lvl OR any_low AS needs_reorder
FROM s
"""


def low_stock_products(spark: SparkSession, root: str) -> DataFrame:
    """The reorder list; the library's flagship report."""
    t = Tables(spark, root)
    return stock.low_stock_products(t.products, t.stock_balances)


LOW_STOCK_PRODUCTS_SQL = """
SELECT p.id, p.name, p.sku,
       CAST(coalesce((SELECT sum(b.quantity) FROM stock_balances b
                      WHERE b.product_id = p.id), 0) AS DECIMAL(24,2)) AS on_hand,
       p.reorder_level
FROM products p
WHERE coalesce((SELECT sum(b.quantity) FROM stock_balances b WHERE b.product_id = p.id), 0)
        <= p.reorder_level
   OR EXISTS (SELECT 1 FROM stock_balances b
              WHERE b.product_id = p.id AND b.quantity <= p.reorder_level)
"""


def low_stock_preview(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.low_stock_preview(stock.low_stock_products(t.products, t.stock_balances))


LOW_STOCK_PREVIEW_SQL = f"""
WITH low AS ({LOW_STOCK_PRODUCTS_SQL}),
n AS (SELECT count(*) AS c FROM low)
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, name,
       (SELECT c FROM n) > 8 AS has_more
FROM low ORDER BY id LIMIT 8
"""


class Dashboard(NamedTuple):
    """The dashboard's three results: KPIs, recent operations, reorder list."""

    kpis: DataFrame
    recent: DataFrame
    reorder: DataFrame


def dashboard_results(spark: SparkSession, root: str) -> Dashboard:
    t = Tables(spark, root)
    status = stock.stock_status(t.products, t.stock_balances)
    kpis = stock.with_pending_counts(stock.stock_kpis(status), t.operations)
    return Dashboard(
        kpis=kpis,
        recent=ops_ops.recent_operations(t.operations),
        reorder=stock.low_stock_products(t.products, t.stock_balances),
    )


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs over all data (one row)."""
    return dashboard_results(spark, root).kpis


DASHBOARD_SQL = f"""
WITH s AS ({STOCK_STATUS_SQL})
SELECT (SELECT count(*) FROM s WHERE in_stock) AS total_products_in_stock,
       (SELECT count(*) FROM s WHERE low) AS low_stock_items,
       (SELECT count(*) FROM s WHERE out_of_stock) AS out_of_stock_items,
       (SELECT count(*) FROM operations WHERE operation_type = 'receipt'
          AND status IN ('draft', 'waiting', 'ready')) AS pending_receipts,
       (SELECT count(*) FROM operations WHERE operation_type = 'delivery'
          AND status IN ('draft', 'waiting', 'ready')) AS pending_deliveries,
       (SELECT count(*) FROM operations WHERE operation_type = 'internal'
          AND status IN ('draft', 'waiting', 'ready')) AS internal_transfers_scheduled
"""


def stock_kpis_by_location(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    scopes = t.locations.select(F.col("id").alias("location_id"))
    return stock.scoped_stock_kpis(t.products, t.stock_balances, scopes, "location_id")


STOCK_KPIS_BY_LOCATION_SQL = """
WITH per AS (
  SELECT l.id AS location_id, p.id AS product_id, p.reorder_level AS lvl,
         coalesce(sum(b.quantity), 0) AS total,
         coalesce(bool_or(b.quantity <= p.reorder_level), false) AS any_low
  FROM locations l CROSS JOIN products p
  LEFT JOIN stock_balances b ON b.location_id = l.id AND b.product_id = p.id
  GROUP BY l.id, p.id, p.reorder_level
)
SELECT location_id,
       count(*) FILTER (WHERE total > 0) AS total_products_in_stock,
       count(*) FILTER (WHERE (total > 0 AND total <= lvl) OR any_low) AS low_stock_items,
       count(*) FILTER (WHERE total <= 0) AS out_of_stock_items
FROM per GROUP BY location_id
UNION ALL
SELECT l.id, 0, 0, 0 FROM locations l WHERE NOT EXISTS (SELECT 1 FROM products)
"""


def dashboard_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The six dashboard KPIs for every warehouse, scoped to its locations."""
    t = Tables(spark, root)
    sites = t.locations.select(F.col("id").alias("location_id"), "warehouse_id")
    scoped = t.stock_balances.join(sites, "location_id")
    scopes = t.warehouses.select(F.col("id").alias("warehouse_id"))
    kpis = stock.scoped_stock_kpis(t.products, scoped, scopes, "warehouse_id")
    in_scope = ops_ops.operation_warehouses(
        t.operations.where(stock.is_pending_counted()), t.locations)
    pending = stock.pending_counts(in_scope, ["warehouse_id"])
    joined = kpis.join(pending, "warehouse_id", "left")
    return joined.select(
        "warehouse_id", "total_products_in_stock", "low_stock_items", "out_of_stock_items",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
            "pending_receipts", "pending_deliveries", "internal_transfers_scheduled")),
    )


DASHBOARD_BY_WAREHOUSE_SQL = """
WITH per AS (
  SELECT w.id AS warehouse_id, p.id AS product_id, p.reorder_level AS lvl,
         coalesce(sum(b.quantity), 0) AS total,
         coalesce(bool_or(b.quantity <= p.reorder_level), false) AS any_low
  FROM warehouses w CROSS JOIN products p
  LEFT JOIN (SELECT b.*, l.warehouse_id FROM stock_balances b
             JOIN locations l ON l.id = b.location_id) b
    ON b.warehouse_id = w.id AND b.product_id = p.id
  GROUP BY w.id, p.id, p.reorder_level
),
k AS (
  SELECT w.id AS warehouse_id,
         count(per.product_id) FILTER (WHERE total > 0) AS total_products_in_stock,
         count(per.product_id) FILTER (WHERE (total > 0 AND total <= lvl) OR any_low)
           AS low_stock_items,
         count(per.product_id) FILTER (WHERE total <= 0) AS out_of_stock_items
  FROM warehouses w LEFT JOIN per ON per.warehouse_id = w.id GROUP BY w.id
),
o AS (
  SELECT w.id AS warehouse_id, op.operation_type, op.status, op.id
  FROM warehouses w JOIN operations op
    ON EXISTS (SELECT 1 FROM locations l WHERE l.warehouse_id = w.id
               AND (l.id = op.from_location_id OR l.id = op.to_location_id))
)
SELECT k.*,
  (SELECT count(*) FROM o WHERE o.warehouse_id = k.warehouse_id
     AND operation_type = 'receipt' AND status IN ('draft','waiting','ready'))
     AS pending_receipts,
  (SELECT count(*) FROM o WHERE o.warehouse_id = k.warehouse_id
     AND operation_type = 'delivery' AND status IN ('draft','waiting','ready'))
     AS pending_deliveries,
  (SELECT count(*) FROM o WHERE o.warehouse_id = k.warehouse_id
     AND operation_type = 'internal' AND status IN ('draft','waiting','ready'))
     AS internal_transfers_scheduled
FROM k
"""


def pending_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    in_scope = ops_ops.operation_categories(
        t.operations.where(stock.is_pending_counted()), t.operation_lines, t.products)
    counts = stock.pending_counts(in_scope, ["category_id"])
    cats = t.categories.where(F.col("id").isNotNull()).select(F.col("id").alias("category_id"))
    joined = cats.join(counts, "category_id", "left")
    return joined.select(
        "category_id",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
            "pending_receipts", "pending_deliveries", "internal_transfers_scheduled")),
    )


PENDING_COUNTS_BY_CATEGORY_SQL = """
WITH o AS (
  SELECT DISTINCT p.category_id, op.id, op.operation_type, op.status
  FROM operations op JOIN operation_lines ln ON ln.operation_id = op.id
  JOIN products p ON p.id = ln.product_id
)
SELECT c.id AS category_id,
  (SELECT count(*) FROM o WHERE o.category_id = c.id AND operation_type = 'receipt'
     AND status IN ('draft','waiting','ready')) AS pending_receipts,
  (SELECT count(*) FROM o WHERE o.category_id = c.id AND operation_type = 'delivery'
     AND status IN ('draft','waiting','ready')) AS pending_deliveries,
  (SELECT count(*) FROM o WHERE o.category_id = c.id AND operation_type = 'internal'
     AND status IN ('draft','waiting','ready')) AS internal_transfers_scheduled
FROM categories c WHERE c.id IS NOT NULL
"""
