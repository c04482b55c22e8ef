"""Reports on the ledger's history and on replenishment, each with its statement in plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import movements, replenishment
from stockroom.sources.tables import Tables

_LEGS = """
e AS (SELECT DISTINCT * FROM stock_ledger),
l AS (
  SELECT id, created_at, product_id, to_location_id AS location_id, quantity AS q, move_type = 'internal'
         AND from_location_id IS NOT DISTINCT FROM to_location_id AS stays FROM e
  WHERE move_type IN ('receipt', 'adjustment', 'internal') AND to_location_id IS NOT NULL
  UNION ALL
  SELECT id, created_at, product_id, from_location_id, CASE WHEN move_type = 'delivery' THEN quantity ELSE -quantity END,
         move_type = 'internal' AND from_location_id IS NOT DISTINCT FROM to_location_id FROM e
  WHERE move_type IN ('delivery', 'internal') AND from_location_id IS NOT NULL
)"""


def stock_age(spark: SparkSession, root: str) -> DataFrame:
    """Age of all stock on hand by the ledger entries that brought it in."""
    return movements.stock_age(Tables(spark, root).stock_ledger)


STOCK_AGE_SQL = f"""
WITH {_LEGS},
s AS (SELECT product_id, location_id, sum(q) AS stock FROM l GROUP BY ALL),
a AS (SELECT l.*, stock, sum(q) OVER (PARTITION BY l.product_id, l.location_id ORDER BY created_at DESC, id DESC) AS reached
      FROM l JOIN s ON s.product_id = l.product_id AND s.location_id = l.location_id WHERE q > 0 AND NOT stays)
SELECT id AS ledger_id, product_id, location_id, created_at AS received_at,
       CAST(least(q, stock - reached + q) AS DECIMAL(24,2)) AS remaining,
       CAST(date_diff('day', CAST(created_at AS DATE), (SELECT CAST(max(created_at) AS DATE) FROM stock_ledger)) AS INT) AS age_days
FROM a WHERE stock - reached + q > 0
"""


def stockout_history(spark: SparkSession, root: str) -> DataFrame:
    """All periods in which a product was out of stock everywhere."""
    return movements.stockout_periods(Tables(spark, root).stock_ledger)


STOCKOUT_HISTORY_SQL = f"""
WITH {_LEGS},
n AS (SELECT id, product_id, created_at, sum(q) AS net FROM l GROUP BY ALL),
r AS (SELECT *, sum(net) OVER (PARTITION BY product_id ORDER BY created_at, id) AS stock FROM n),
o AS (SELECT * FROM r WHERE stock <= 0 AND stock - net > 0),
b AS (SELECT o.id, min((r.created_at, r.id)) AS back FROM o JOIN r ON r.product_id = o.product_id
      AND (r.created_at, r.id) > (o.created_at, o.id) AND r.stock > 0 GROUP BY o.id)
SELECT o.product_id, o.id AS out_entry, o.created_at AS out_at, b.back[1] AS back_at,
       (SELECT CAST(min(stock) AS DECIMAL(24,2)) FROM r WHERE r.product_id = o.product_id
        AND (r.created_at, r.id) >= (o.created_at, o.id) AND (b.back IS NULL OR (r.created_at, r.id) < b.back)) AS lowest_stock
FROM o LEFT JOIN b ON b.id = o.id
"""


def posting_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every operation's lines against its ledger entries."""
    t = Tables(spark, root)
    return movements.posting_audit(t.operations, t.operation_lines, t.stock_ledger)


POSTING_AUDIT_SQL = """
WITH l AS (SELECT operation_id, product_id, quantity AS q, id,
                  row_number() OVER (PARTITION BY operation_id, product_id, quantity ORDER BY id) AS n
           FROM (SELECT DISTINCT * FROM operation_lines)),
g AS (SELECT operation_id, product_id, id, CASE WHEN move_type = 'delivery' THEN -quantity ELSE quantity END AS q
      FROM (SELECT DISTINCT * FROM stock_ledger) WHERE operation_id IS NOT NULL),
e AS (SELECT *, row_number() OVER (PARTITION BY operation_id, product_id, q ORDER BY id) AS n FROM g),
m AS (SELECT coalesce(l.operation_id, e.operation_id) AS operation_id, l.id AS line, e.id AS entry
      FROM l FULL JOIN e ON e.operation_id = l.operation_id AND e.product_id = l.product_id AND e.q = l.q AND e.n = l.n),
s AS (SELECT operation_id, count(line) AS line_count, count(entry) AS entry_count,
             count(*) FILTER (WHERE entry IS NULL) AS unposted_lines, count(*) FILTER (WHERE line IS NULL) AS unexplained_entries
      FROM m GROUP BY operation_id)
SELECT s.operation_id, o.status, line_count, entry_count, unposted_lines, unexplained_entries,
       CASE WHEN o.status = 'done' THEN unposted_lines = 0 AND unexplained_entries = 0 ELSE entry_count = 0 END AS consistent
FROM s LEFT JOIN operations o ON o.id = s.operation_id
"""


def propose_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Internal transfers that refill locations below a product's reorder level."""
    t = Tables(spark, root)
    return replenishment.propose_transfers(t.stock_balances, t.products, t.locations, t.warehouses)


PROPOSE_TRANSFERS_SQL = """
WITH s AS (SELECT l.id, CASE WHEN w.name <> '' THEN w.name || ' / ' || l.name ELSE l.name END AS site
           FROM locations l LEFT JOIN warehouses w ON w.id = l.warehouse_id),
g AS (SELECT b.product_id, b.location_id, s.site, b.quantity - p.reorder_level AS gap
      FROM stock_balances b JOIN products p ON p.id = b.product_id JOIN s ON s.id = b.location_id),
c AS (SELECT *, sum(abs(gap)) OVER (PARTITION BY product_id, gap > 0 ORDER BY location_id) AS upto FROM g WHERE gap <> 0)
SELECT h.product_id, h.location_id AS from_location_id, n.location_id AS to_location_id,
       CAST(least(h.upto, n.upto) - greatest(h.upto - abs(h.gap), n.upto - abs(n.gap)) AS DECIMAL(24,2)) AS quantity,
       h.site AS from_site, n.site AS to_site
FROM c h JOIN c n ON n.product_id = h.product_id AND h.gap > 0 AND n.gap < 0
WHERE least(h.upto, n.upto) > greatest(h.upto - abs(h.gap), n.upto - abs(n.gap))
"""


def forecast_stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of every delivered product's monthly demand, and how long its stock lasts."""
    t = Tables(spark, root)
    return replenishment.forecast_stock_cover(t.stock_ledger, t.products, t.stock_balances)


FORECAST_STOCK_COVER_SQL = """
WITH RECURSIVE d AS (
  SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) AS m, greatest(-sum(quantity), 0) AS q
  FROM (SELECT DISTINCT * FROM stock_ledger WHERE move_type = 'delivery')
  WHERE product_id IN (SELECT id FROM products) GROUP BY ALL
),
z AS (SELECT CAST(date_trunc('month', max(created_at)) AS DATE) AS last FROM stock_ledger),
f AS (
  SELECT product_id, m, 1 AS months, q, CAST(q AS DOUBLE) AS forecast FROM d
  WHERE m = (SELECT min(m) FROM d x WHERE x.product_id = d.product_id)
  UNION ALL
  SELECT f.product_id, CAST(f.m + INTERVAL 1 MONTH AS DATE), months + 1, coalesce(d.q, 0),
         0.2 * CAST(coalesce(d.q, 0) AS DOUBLE) + 0.8 * forecast
  FROM f LEFT JOIN d ON d.product_id = f.product_id AND d.m = f.m + INTERVAL 1 MONTH WHERE f.m < (SELECT last FROM z)
),
b AS (SELECT product_id, sum(quantity) AS h FROM stock_balances GROUP BY product_id)
SELECT f.product_id, months, CAST(q AS DECIMAL(24,2)) AS last_demand, forecast, CAST(coalesce(h, 0) AS DECIMAL(24,2)) AS on_hand,
       CASE WHEN forecast = 0 THEN NULL WHEN coalesce(h, 0) < 0 THEN 0 ELSE CAST(coalesce(h, 0) AS DOUBLE) / forecast END AS months_cover
FROM f LEFT JOIN b ON b.product_id = f.product_id WHERE m = (SELECT last FROM z)
"""


def products_delivered_together(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of products that left on the same deliveries."""
    return replenishment.delivered_together(Tables(spark, root).stock_ledger)


PRODUCTS_DELIVERED_TOGETHER_SQL = """
WITH d AS (SELECT DISTINCT operation_id, product_id FROM stock_ledger WHERE move_type = 'delivery' AND operation_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS n FROM d GROUP BY product_id),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
      FROM d a JOIN d b ON b.operation_id = a.operation_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.a AS product_a, p.b AS product_b, p.n AS together, x.n AS deliveries_a, y.n AS deliveries_b,
       p.n * (SELECT count(DISTINCT operation_id) FROM d) / CAST(x.n * y.n AS DOUBLE) AS lift
FROM p JOIN c x ON x.product_id = p.a JOIN c y ON y.product_id = p.b
"""
