"""Stock planning: month-end close, projected stock, valuation and reconciliation.

Every job adds up signed quantities per product and site with partial
aggregation, so a product that fills a large share of the ledger is combined
before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.operators.keys import number_rows
from stockroom.operators.ledger import ledger_legs, unique_entries
from stockroom.operators.posting import needed_locations_present
from stockroom.operators.stock import OPERATION_TYPES, PENDING, stock_by_product, zero_qty


def _total(quantity: Column) -> Column:
    """A summed quantity, 0 without rows."""
    return F.coalesce(F.sum(quantity), zero_qty()).cast("decimal(24,2)")


def monthly_stock_close(ledger: DataFrame) -> DataFrame:
    """Opening, in, out and closing stock per month, product and location with movements.

    An entry belongs to the month of its own time, however late it arrived.  The
    running total goes over months, not entries, so its groups stay small.
    """
    quantity = F.col("quantity")
    months = (ledger_legs(unique_entries(ledger))
              .groupBy(F.to_date(F.date_trunc("month", "created_at")).alias("month"), "product_id", "location_id")
              .agg(_total(F.when(quantity > 0, quantity)).alias("quantity_in"),
                   _total(F.when(quantity < 0, -quantity)).alias("quantity_out")))
    net = F.col("quantity_in") - F.col("quantity_out")
    earlier = (Window.partitionBy("product_id", "location_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, -1))
    opened = months.withColumn("opening", F.coalesce(F.sum(net).over(earlier), zero_qty()).cast("decimal(24,2)"))
    return opened.select("month", "product_id", "location_id", "opening", "quantity_in", "quantity_out",
                         (F.col("opening") + net).cast("decimal(24,2)").alias("closing"))


def projected_stock(balances: DataFrame, ops: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock per product and location once every pending operation is posted.

    Lines count as if each could be posted; ``short`` marks where stock would
    fall below zero.
    """
    kind = F.col("operation_type")
    pending = ops.where(F.col("status").isin(*PENDING) & kind.isin(*OPERATION_TYPES) & needed_locations_present(kind))
    header = pending.select(F.col("id").alias("operation_id"), "operation_type", "from_location_id", "to_location_id")
    none, quantity = zero_qty(), F.col("quantity").cast("decimal(24,2)")
    arrives = F.struct(F.col("to_location_id").alias("location_id"), quantity.alias("incoming"), none.alias("outgoing"))
    leaves = F.struct(F.col("from_location_id").alias("location_id"), none.alias("incoming"), quantity.alias("outgoing"))
    ends = F.when(kind == "delivery", F.array(leaves)).when(kind == "internal", F.array(leaves, arrives)) \
        .otherwise(F.array(arrives))
    planned = (lines.join(header, "operation_id").dropDuplicates(["id"])
               .select("product_id", F.explode(ends).alias("end"))
               .select("product_id", "end.location_id", none.alias("on_hand"), "end.incoming", "end.outgoing"))
    stored = balances.select("product_id", "location_id", quantity.alias("on_hand"), none.alias("incoming"),
                             none.alias("outgoing"))
    sums = stored.unionByName(planned).groupBy("product_id", "location_id").agg(
        *(F.sum(name).cast("decimal(24,2)").alias(name) for name in ("on_hand", "incoming", "outgoing")))
    projected = (F.col("on_hand") + F.col("incoming") - F.col("outgoing")).cast("decimal(24,2)")
    return sums.withColumn("projected", projected).withColumn("short", F.col("projected") < 0)


def inventory_valuation(balances: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Products, quantity and worth at unit cost per warehouse and category.

    Balances are first added up per warehouse and product, so products can be
    counted without a distinct count.
    """
    sites = locations.select(F.col("id").alias("location_id"), "warehouse_id")
    held = (balances.join(sites, "location_id", "left").groupBy("warehouse_id", "product_id")
            .agg(F.sum("quantity").alias("quantity")))
    costs = products.select(F.col("id").alias("product_id"), "category_id", "per_unit_cost")
    return (held.join(costs, "product_id").groupBy("warehouse_id", "category_id")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("quantity").cast("decimal(24,2)").alias("quantity"),
                 F.sum(F.col("quantity") * F.col("per_unit_cost")).cast("decimal(38,4)").alias("stock_value")))


def reconcile_products(products: DataFrame, balances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored against ledger-implied stock per product, ranked by the size of the difference.

    Equal differences share a rank: the position of the first of them in a
    distributed sort.
    """
    stored = stock_by_product(balances).withColumnRenamed("quantity", "_stored")
    implied = ledger_legs(unique_entries(ledger)).groupBy("product_id").agg(F.sum("quantity").alias("_implied"))
    known = products.select(F.col("id").alias("product_id"), "sku")
    has, should = (F.coalesce(name, zero_qty()).cast("decimal(24,2)") for name in ("_stored", "_implied"))
    rows = (known.join(stored, "product_id", "full").join(implied, "product_id", "full")
            .select("product_id", "sku", has.alias("stored_on_hand"), should.alias("implied_on_hand"),
                    (has - should).cast("decimal(24,2)").alias("difference"))
            .withColumn("_drift", F.abs("difference")))
    placed = number_rows(rows, [F.desc("_drift"), F.col("product_id")], "_place")
    ranks = placed.groupBy("_drift").agg(F.min("_place").alias("drift_rank"))
    return placed.join(ranks, "_drift").select("product_id", "sku", "stored_on_hand", "implied_on_hand", "difference",
                                               "drift_rank")
