"""Posting jobs over the validation and adjustment request logs.

Each job returns its per-request (or per-line) report; the new ledger rows,
balances and operation statuses are available from the operator results and
are written together by ``stockroom.plans.snapshots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import posting, request_log
from stockroom.plans.sql_text import clen, pid, qty
from stockroom.sources.tables import Tables


def _validations(spark: SparkSession, root: str,
                 types: tuple[str, ...] | None) -> posting.Posting:
    t = Tables(spark, root)
    return posting.post_validations(t.operation_requests, t.operations, t.operation_lines,
                                    t.stock_balances, t.stock_ledger, types)


def screen_operations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    requests = t.operation_requests.where(F.col("action") == "validate")
    return posting.screen_operations(requests, t.operations, t.operation_lines) \
        .select("seq", "operation_id", "outcome")


SCREEN_OPERATIONS_SQL = """
SELECT r.seq, r.operation_id,
  CASE WHEN o.id IS NULL THEN 'not_found'
       WHEN o.status = 'done' THEN 'already_done'
       WHEN o.status = 'canceled' THEN 'canceled'
       WHEN NOT EXISTS (SELECT 1 FROM operation_lines l WHERE l.operation_id = o.id)
         THEN 'no_lines'
       WHEN (o.operation_type IN ('receipt', 'adjustment') AND o.to_location_id IS NULL)
         OR (o.operation_type = 'delivery' AND o.from_location_id IS NULL)
         OR (o.operation_type = 'internal'
             AND (o.from_location_id IS NULL OR o.to_location_id IS NULL))
         THEN 'missing_location'
       ELSE 'passes' END AS outcome
FROM operation_requests r LEFT JOIN operations o ON o.id = r.operation_id
WHERE r.action = 'validate'
"""


def check_operations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.check_operations(t.operations, t.operation_lines, t.stock_balances)


CHECK_OPERATIONS_SQL = """
WITH o AS (
  SELECT * FROM operations
  WHERE status IN ('draft', 'waiting', 'ready')
    AND ((operation_type IN ('receipt', 'adjustment') AND to_location_id IS NOT NULL)
      OR (operation_type = 'delivery' AND from_location_id IS NOT NULL)
      OR (operation_type = 'internal' AND from_location_id IS NOT NULL
          AND to_location_id IS NOT NULL))
),
l AS (
  SELECT DISTINCT l.id AS line_id, l.operation_id, l.product_id, l.quantity,
         o.operation_type, o.from_location_id, o.to_location_id,
         CASE WHEN o.operation_type IN ('delivery', 'internal') THEN o.from_location_id
              ELSE o.to_location_id END AS location_id
  FROM operation_lines l JOIN o ON o.id = l.operation_id
),
a AS (
  SELECT l.*,
    CAST(coalesce((SELECT sum(b.quantity) FROM stock_balances b
                   WHERE b.product_id = l.product_id AND b.location_id = l.location_id), 0)
       + coalesce((SELECT sum(CASE
            WHEN e.operation_type IN ('receipt', 'adjustment') THEN e.quantity
            WHEN e.operation_type = 'delivery' THEN -e.quantity
            WHEN e.from_location_id = e.to_location_id THEN 0
            ELSE -e.quantity END)
          FROM l e WHERE e.operation_id = l.operation_id AND e.product_id = l.product_id
            AND e.line_id < l.line_id), 0) AS DECIMAL(24,2)) AS available_before
  FROM l
),
f AS (
  SELECT *, CASE WHEN operation_type IN ('delivery', 'internal') THEN available_before < quantity
                 WHEN operation_type = 'adjustment'
                   THEN quantity < 0 AND available_before < -quantity
                 ELSE false END AS would_fail
  FROM a
)
SELECT line_id, operation_id, product_id, location_id, available_before, would_fail,
       would_fail AND line_id = (SELECT min(g.line_id) FROM f g
                                 WHERE g.operation_id = f.operation_id AND g.would_fail)
         AS first_failure
FROM f
"""


def post_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One row per receipt line posted by the first validation of each receipt."""
    result = _validations(spark, root, ("receipt",))
    return result.posted_lines.select("line_id", "seq", "operation_id", "product_id",
                                      "to_location_id", "quantity")


POST_RECEIPTS_SQL = f"""
WITH r AS (
  SELECT operation_id, min(seq) AS seq FROM operation_requests
  WHERE action = 'validate' AND operation_id IS NOT NULL GROUP BY operation_id
),
s AS ({SCREEN_OPERATIONS_SQL})
SELECT DISTINCT l.id AS line_id, r.seq, r.operation_id, l.product_id, o.to_location_id,
       l.quantity
FROM r JOIN s ON s.seq = r.seq AND s.outcome = 'passes'
JOIN operations o ON o.id = r.operation_id AND o.operation_type = 'receipt'
JOIN operation_lines l ON l.operation_id = o.id
"""


def post_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _validations(spark, root, ("delivery",)).outcomes


def post_transfers(spark: SparkSession, root: str) -> DataFrame:
    return _validations(spark, root, ("internal",)).outcomes


def post_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return _validations(spark, root, ("adjustment",)).outcomes


def adjust_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.adjust_stock(t.adjustment_requests, t.products, t.locations,
                                t.stock_balances, t.stock_ledger).outcomes


def validate_operations(spark: SparkSession, root: str) -> DataFrame:
    """First validation per operation of every type, posted together in arrival order."""
    return _validations(spark, root, None).outcomes


_ADJUSTMENT_REQUESTS = f"""
SELECT seq, {pid('product_id')} AS product_id, {pid('location_id')} AS location_id,
       {qty('delta')} AS delta,
       CASE WHEN {pid('location_id')} IS NULL OR {qty('delta')} IS NULL
                 OR {clen('notes')} > 200 THEN 'invalid_payload'
            WHEN {qty('delta')} = 0 THEN 'zero_delta'
            WHEN {pid('product_id')} IS NULL
              OR {pid('product_id')} NOT IN (SELECT id FROM products) THEN 'product_not_found'
            WHEN {pid('location_id')} NOT IN (SELECT id FROM locations)
              THEN 'location_not_found' END AS static_outcome
FROM adjustment_requests
"""

ADJUST_STOCK_SQL = f"""
WITH RECURSIVE r AS ({_ADJUSTMENT_REQUESTS}),
o AS (SELECT *, row_number() OVER (PARTITION BY product_id, location_id ORDER BY seq) AS k
      FROM r WHERE static_outcome IS NULL),
start AS (SELECT DISTINCT o.product_id, o.location_id,
                 coalesce((SELECT sum(b.quantity) FROM stock_balances b
                           WHERE b.product_id = o.product_id
                             AND b.location_id = o.location_id), 0) AS bal
          FROM o),
walk(product_id, location_id, k, seq, bal, outcome, cur) AS (
  SELECT product_id, location_id, 0, NULL::BIGINT, CAST(bal AS DECIMAL(24,2)),
         NULL::VARCHAR, NULL::DECIMAL(24,2) FROM start
  UNION ALL
  SELECT o.product_id, o.location_id, o.k, o.seq,
         CASE WHEN o.delta < 0 AND w.bal < -o.delta THEN w.bal ELSE w.bal + o.delta END,
         CASE WHEN o.delta < 0 AND w.bal < -o.delta THEN 'below_zero' ELSE 'accepted' END,
         CASE WHEN o.delta < 0 AND w.bal < -o.delta THEN NULL ELSE w.bal + o.delta END
  FROM walk w JOIN o ON o.product_id = w.product_id AND o.location_id = w.location_id
                    AND o.k = w.k + 1
)
SELECT r.seq, coalesce(r.static_outcome, w.outcome) AS outcome, r.product_id, r.location_id,
       r.delta, w.cur AS current_quantity
FROM r LEFT JOIN walk w ON w.seq = r.seq
"""
