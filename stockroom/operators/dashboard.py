"""The dashboard under optional warehouse, location, category, type and status filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators import operations as op_ops
from stockroom.operators.stock import (
    low_stock_products,
    with_pending_counts,
    scope_balances,
    stock_kpis,
    stock_status,
)


def dashboard_scope(products: DataFrame, balances: DataFrame, locations: DataFrame,
                    ops: DataFrame, lines: DataFrame, warehouse_id: int | None = None,
                    location_id: int | None = None, category_id: int | None = None,
                    document_type: str | None = None, status: str | None = None):
    """KPIs, the ten recent operations and the reorder list under optional filters.

    Only the category filter shrinks the product set; under a warehouse or
    location filter, products stocked elsewhere count as out of stock.  Type
    and status filters apply to operations only, before the pending counts.
    Returns (kpis, recent, reorder).
    """
    chosen = products.where(F.col("category_id") == category_id) if category_id else products
    scoped = scope_balances(balances, locations, warehouse_id, location_id)
    status_rows = stock_status(chosen, scoped)
    picked = op_ops.filter_operations(ops, document_type, status)
    if warehouse_id:
        picked = op_ops.operations_in_warehouse(picked, locations, warehouse_id)
    if location_id:
        picked = op_ops.operations_at_location(picked, location_id)
    if category_id:
        picked = op_ops.operations_with_category(picked, lines, products, category_id)
    kpis = with_pending_counts(stock_kpis(status_rows), picked)
    return kpis, op_ops.recent_operations(picked), low_stock_products(chosen, scoped)
