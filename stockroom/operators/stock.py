"""Stock aggregates over stored balances: totals, status flags and KPIs.

Stored balances are the source of truth for every report; they are not
derived from the ledger.  All aggregates here use Spark's two-phase hash
aggregation, so a hot product or location is combined map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PENDING = ("draft", "waiting", "ready")
STATUSES = ("draft", "waiting", "ready", "done", "canceled")
OPERATION_TYPES = ("receipt", "delivery", "internal", "adjustment")


def zero_qty() -> Column:
    """A DECIMAL(24,2) zero, the type of summed quantities."""
    return F.lit(0).cast("decimal(24,2)")


def stock_by_product(balances: DataFrame) -> DataFrame:
    """Total stored quantity per product id seen in the balances."""
    return balances.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))


def stock_by_product_location(balances: DataFrame) -> DataFrame:
    """Stored quantity per (product, location) pair."""
    return (balances.groupBy("product_id", "location_id")
            .agg(F.sum("quantity").alias("quantity")))


def _per_product(balances: DataFrame, scope: list[str]) -> DataFrame:
    """Sum and minimum quantity per product within each scope key.

    The minimum is enough to decide "some row is at or below the reorder
    level", so the balances never need the product row before aggregating.
    """
    return (balances.groupBy(*scope, "product_id")
            .agg(F.sum("quantity").alias("total"), F.min("quantity").alias("min_qty")))


def _flags(total: Column, min_qty: Column, level: Column) -> dict[str, Column]:
    any_low = F.coalesce(min_qty <= level, F.lit(False))
    return {
        "any_location_low": any_low,
        "in_stock": total > 0,
        "low": ((total > 0) & (total <= level)) | any_low,
        "out_of_stock": total <= 0,
        "needs_reorder": (total <= level) | any_low,
    }


def stock_status(products: DataFrame, balances: DataFrame) -> DataFrame:
    """Per product: on hand, in stock, any location low, low, out of stock, needs reorder.

    A product without balance rows is out of stock and needs reorder but is
    not low; one with a zero row is both low and out of stock.  Balance rows
    of unknown products are dropped by the join from products.
    """
    agg = _per_product(balances, [])
    joined = products.join(agg, products["id"] == agg["product_id"], "left")
    on_hand = F.coalesce(agg["total"], zero_qty())
    flags = _flags(on_hand, agg["min_qty"], products["reorder_level"])
    return joined.select(
        products["id"].alias("product_id"),
        on_hand.alias("on_hand"),
        flags["in_stock"].alias("in_stock"),
        flags["any_location_low"].alias("any_location_low"),
        flags["low"].alias("low"),
        flags["out_of_stock"].alias("out_of_stock"),
        flags["needs_reorder"].alias("needs_reorder"),
    )


def low_stock_products(products: DataFrame, balances: DataFrame) -> DataFrame:
    """The reorder list: products at or below reorder level in total or at any location."""
    agg = _per_product(balances, [])
    joined = products.join(agg, products["id"] == agg["product_id"], "left")
    on_hand = F.coalesce(agg["total"], zero_qty())
    flags = _flags(on_hand, agg["min_qty"], products["reorder_level"])
    return joined.where(flags["needs_reorder"]).select(
        products["id"], products["name"], products["sku"],
        on_hand.alias("on_hand"), products["reorder_level"],
    )


def low_stock_preview(low: DataFrame, n: int = 8) -> DataFrame:
    """First n reorder rows by product id, with a flag for more.

    Only n + 1 rows leave the distributed top-k, so the final numbering runs
    over a bounded set.
    """
    head = low.select("id", "name").orderBy("id").limit(n + 1)
    w = Window.orderBy("id")
    numbered = head.select(
        F.row_number().over(w).alias("position"), "id", "name",
        (F.count(F.lit(1)).over(Window.partitionBy()) > n).alias("has_more"),
    )
    return numbered.where(F.col("position") <= n)


def stock_kpis(status: DataFrame) -> DataFrame:
    """One-row KPI frame from ``stock_status`` output."""
    return status.agg(
        F.count_if("in_stock").alias("total_products_in_stock"),
        F.count_if("low").alias("low_stock_items"),
        F.count_if("out_of_stock").alias("out_of_stock_items"),
    )


def scoped_stock_kpis(products: DataFrame, scoped_balances: DataFrame,
                      scopes: DataFrame, scope: str) -> DataFrame:
    """Stock KPIs for every row of ``scopes``, every product counting in every scope.

    ``scoped_balances`` carries the scope key per balance row.  Only (scope,
    product) pairs with balance rows are materialised: a product without rows
    in a scope is out of stock there and nothing else, so it is added from the
    product count instead of building a products x scopes product.
    """
    agg = _per_product(scoped_balances, [scope])
    levels = products.select(F.col("id").alias("product_id"), "reorder_level")
    pairs = agg.join(levels, "product_id")
    flags = _flags(pairs["total"], pairs["min_qty"], pairs["reorder_level"])
    per_scope = pairs.groupBy(scope).agg(
        F.count_if(flags["in_stock"]).alias("in_stock_n"),
        F.count_if(flags["low"]).alias("low_n"),
        F.count_if(flags["out_of_stock"]).alias("out_with_rows"),
        F.count(F.lit(1)).alias("products_with_rows"),
    )
    product_count = products.agg(F.count(F.lit(1))).scalar()
    joined = scopes.join(per_scope, scope, "left")
    return joined.select(
        scope,
        F.coalesce("in_stock_n", F.lit(0)).cast("bigint").alias("total_products_in_stock"),
        F.coalesce("low_n", F.lit(0)).cast("bigint").alias("low_stock_items"),
        (product_count - F.coalesce("products_with_rows", F.lit(0))
         + F.coalesce("out_with_rows", F.lit(0))).cast("bigint").alias("out_of_stock_items"),
    )


def with_pending_counts(kpis: DataFrame, ops: DataFrame) -> DataFrame:
    """Append the three pending counts of ``ops`` to a one-row KPI frame.

    The counts are scalar subqueries over one aggregate (Spark merges them).
    """
    pending = pending_counts(ops)
    return kpis.select(*(F.col(c).cast("bigint").alias(c) for c in kpis.columns),
                       *(pending.select(F.col(c)).scalar().cast("bigint").alias(c)
                         for c in pending.columns))


def pending_counts(ops: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Pending receipts, deliveries and transfers (adjustments are not counted)."""
    pending = F.col("status").isin(*PENDING)
    aggs = [
        F.count_if(pending & (F.col("operation_type") == "receipt")).alias("pending_receipts"),
        F.count_if(pending & (F.col("operation_type") == "delivery"))
        .alias("pending_deliveries"),
        F.count_if(pending & (F.col("operation_type") == "internal"))
        .alias("internal_transfers_scheduled"),
    ]
    if group:
        return ops.groupBy(*group).agg(*aggs)
    return ops.agg(*aggs)


def is_pending_counted() -> Column:
    """Operations that can contribute to a pending count."""
    return (F.col("status").isin(*PENDING)
            & F.col("operation_type").isin("receipt", "delivery", "internal"))


def scope_balances(balances: DataFrame, locations: DataFrame, warehouse_id: int | None = None,
                   location_id: int | None = None) -> DataFrame:
    """Balance rows in a warehouse and/or location scope.

    A balance whose location is unknown only drops out when a filter is set.
    """
    if location_id:
        balances = balances.where(F.col("location_id") == location_id)
    if warehouse_id:
        in_wh = locations.where(F.col("warehouse_id") == warehouse_id).select(
            F.col("id").alias("location_id"))
        balances = balances.join(in_wh, "location_id", "left_semi")
    return balances

