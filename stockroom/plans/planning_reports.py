"""Stock planning reports over one folder of tables, each with its statement in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import planning
from stockroom.plans.ledger_reports import BALANCES_FROM_LEDGER_SQL
from stockroom.sources.tables import Tables


def monthly_stock_close(spark: SparkSession, root: str) -> DataFrame:
    """Month-end close of every product and location over the whole ledger."""
    return planning.monthly_stock_close(Tables(spark, root).stock_ledger)


MONTHLY_STOCK_CLOSE_SQL = """
WITH e AS (SELECT DISTINCT * FROM stock_ledger),
l AS (
  SELECT created_at, product_id, to_location_id AS location_id, quantity AS q FROM e
  WHERE move_type IN ('receipt', 'adjustment', 'internal') AND to_location_id IS NOT NULL
  UNION ALL
  SELECT created_at, product_id, from_location_id,
         CASE WHEN move_type = 'delivery' THEN quantity ELSE -quantity END FROM e
  WHERE move_type IN ('delivery', 'internal') AND from_location_id IS NOT NULL
),
m AS (SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS month, product_id, location_id FROM l),
s AS (
  SELECT m.month, m.product_id, m.location_id,
         coalesce(sum(q) FILTER (WHERE created_at < m.month), 0) AS o,
         coalesce(sum(q) FILTER (WHERE created_at >= m.month AND q > 0), 0) AS i,
         coalesce(-sum(q) FILTER (WHERE created_at >= m.month AND q < 0), 0) AS u,
         sum(q) AS c
  FROM m JOIN l ON l.product_id = m.product_id AND l.location_id = m.location_id
               AND l.created_at < m.month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT month, product_id, location_id, CAST(o AS DECIMAL(24,2)) AS opening, CAST(i AS DECIMAL(24,2)) AS quantity_in,
       CAST(u AS DECIMAL(24,2)) AS quantity_out, CAST(c AS DECIMAL(24,2)) AS closing
FROM s
"""


def projected_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock everywhere once all pending operations are posted."""
    t = Tables(spark, root)
    return planning.projected_stock(t.stock_balances, t.operations, t.operation_lines)


PROJECTED_STOCK_SQL = """
WITH o AS (
  SELECT * FROM operations
  WHERE status IN ('draft', 'waiting', 'ready')
    AND ((operation_type IN ('receipt', 'adjustment') AND to_location_id IS NOT NULL)
      OR (operation_type = 'delivery' AND from_location_id IS NOT NULL)
      OR (operation_type = 'internal' AND from_location_id IS NOT NULL AND to_location_id IS NOT NULL))
),
n AS (SELECT o.*, x.product_id, x.quantity FROM o
      JOIN (SELECT DISTINCT * FROM operation_lines) x ON x.operation_id = o.id),
k AS (
  SELECT product_id, location_id, quantity AS h, 0 AS i, 0 AS u FROM stock_balances
  UNION ALL
  SELECT product_id, to_location_id, 0, quantity, 0 FROM n WHERE operation_type <> 'delivery'
  UNION ALL
  SELECT product_id, from_location_id, 0, 0, quantity FROM n WHERE operation_type IN ('delivery', 'internal')
)
SELECT product_id, location_id, CAST(sum(h) AS DECIMAL(24,2)) AS on_hand, CAST(sum(i) AS DECIMAL(24,2)) AS incoming,
       CAST(sum(u) AS DECIMAL(24,2)) AS outgoing, CAST(sum(h) + sum(i) - sum(u) AS DECIMAL(24,2)) AS projected,
       sum(h) + sum(i) - sum(u) < 0 AS short
FROM k GROUP BY product_id, location_id
"""


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Worth of all stored stock per warehouse and category."""
    t = Tables(spark, root)
    return planning.inventory_valuation(t.stock_balances, t.products, t.locations)


INVENTORY_VALUATION_SQL = """
SELECT l.warehouse_id, p.category_id, count(DISTINCT p.id) AS product_count,
       CAST(sum(b.quantity) AS DECIMAL(24,2)) AS quantity,
       CAST(sum(b.quantity * p.per_unit_cost) AS DECIMAL(38,4)) AS stock_value
FROM stock_balances b JOIN products p ON p.id = b.product_id LEFT JOIN locations l ON l.id = b.location_id
GROUP BY l.warehouse_id, p.category_id
"""


def stock_reconciliation_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Stored against ledger-implied stock per product, the largest differences ranked first."""
    t = Tables(spark, root)
    return planning.reconcile_products(t.products, t.stock_balances, t.stock_ledger)


STOCK_RECONCILIATION_BY_PRODUCT_SQL = f"""
WITH s AS (SELECT product_id, sum(quantity) AS q FROM stock_balances GROUP BY product_id),
i AS (SELECT product_id, sum(quantity) AS q FROM ({BALANCES_FROM_LEDGER_SQL}) GROUP BY product_id),
k AS (SELECT id AS product_id FROM products UNION SELECT product_id FROM s UNION SELECT product_id FROM i),
d AS (SELECT k.product_id, p.sku, coalesce(s.q, 0) AS a, coalesce(i.q, 0) AS b
      FROM k LEFT JOIN products p ON p.id = k.product_id
      LEFT JOIN s ON s.product_id = k.product_id LEFT JOIN i ON i.product_id = k.product_id)
SELECT product_id, sku, CAST(a AS DECIMAL(24,2)) AS stored_on_hand, CAST(b AS DECIMAL(24,2)) AS implied_on_hand,
       CAST(a - b AS DECIMAL(24,2)) AS difference, rank() OVER (ORDER BY abs(a - b) DESC) AS drift_rank
FROM d
"""
