"""Streaming jobs run to completion over a folder of tables.

Each call streams the table's files with ``availableNow`` into a fresh
folder under the shared checkpoint root, waits for the stream to drain and
returns what it wrote.  Long-running deployments call the ``start_*``
functions of ``stockroom.streaming`` with their own stable paths instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans.ledger_reports import BALANCES_FROM_LEDGER_SQL
from stockroom.plans.posting_jobs import ADJUST_STOCK_SQL
from stockroom.session import scratch_path
from stockroom.sources.streams import table_pattern
from stockroom.sources.tables import Tables
from stockroom.streaming import adjustments, alerts, balances


def stream_balances(spark: SparkSession, root: str) -> DataFrame:
    """Running balances from the ledger read as a stream; equals balances_from_ledger."""
    run = scratch_path(spark, "stream-balances")
    query = balances.start_balance_stream(spark, table_pattern(root, "stock_ledger"), f"{run}/sink", f"{run}/checkpoint")
    query.awaitTermination()
    return balances.current_balances(spark, f"{run}/checkpoint")


STREAM_BALANCES_SQL = BALANCES_FROM_LEDGER_SQL


def stream_adjust_stock(spark: SparkSession, root: str) -> DataFrame:
    """Adjustment requests applied as a stream; equals adjust_stock once drained."""
    t = Tables(spark, root)
    run = scratch_path(spark, "stream-adjust")
    query = adjustments.start_adjustment_stream(
        spark, table_pattern(root, "adjustment_requests"), f"{run}/out", f"{run}/checkpoint", t.products, t.locations,
        t.stock_balances, t.stock_ledger)
    query.awaitTermination()
    return adjustments.adjustment_results(spark, f"{run}/out")


STREAM_ADJUST_STOCK_SQL = ADJUST_STOCK_SQL


def stream_low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every fall of a product to its reorder level at a location, from the ledger read as a stream."""
    run = scratch_path(spark, "stream-alerts")
    query = alerts.start_alert_stream(spark, table_pattern(root, "stock_ledger"), f"{run}/out", f"{run}/checkpoint",
                                      Tables(spark, root).products)
    query.awaitTermination()
    return alerts.raised_alerts(spark, f"{run}/out")


STREAM_LOW_STOCK_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM stock_ledger WHERE NOT coalesce(move_type = 'internal' AND from_location_id = to_location_id, false)),
l AS (
  SELECT id, product_id, to_location_id AS location_id, quantity AS q FROM e
  WHERE move_type IN ('receipt', 'adjustment', 'internal') AND to_location_id IS NOT NULL
  UNION ALL
  SELECT id, product_id, from_location_id, CASE WHEN move_type = 'delivery' THEN quantity ELSE -quantity END FROM e
  WHERE move_type IN ('delivery', 'internal') AND from_location_id IS NOT NULL
),
b AS (SELECT *, sum(q) OVER (PARTITION BY product_id, location_id ORDER BY id) AS stock FROM l)
SELECT b.id AS ledger_id, product_id, location_id, CAST(stock AS DECIMAL(24,2)) AS quantity, reorder_level
FROM b JOIN products p ON p.id = b.product_id WHERE stock <= reorder_level AND stock - q > reorder_level
"""
