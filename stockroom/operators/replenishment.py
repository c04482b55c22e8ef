"""Replenishment: transfers between locations, demand forecasts, and products that leave together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.labels import site_label
from stockroom.operators.ledger import unique_entries
from stockroom.operators.stock import stock_by_product, zero_qty

SMOOTHING = 0.2


def propose_transfers(balances: DataFrame, products: DataFrame, locations: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Transfers that refill locations below a product's reorder level from those above it.

    Needs and spares of a product are each laid end to end in order of location.  Between two
    neighbouring cuts lies one need and one spare, which is one transfer; so no need is ever
    compared with every spare.  A product has at most one row per location here.
    """
    sites = (locations.join(warehouses.select(F.col("id").alias("warehouse_id"), F.col("name").alias("_warehouse")),
                            "warehouse_id", "left")
             .select(F.col("id").alias("location_id"), site_label(F.col("_warehouse"), F.col("name")).alias("site")))
    levels = products.select(F.col("id").alias("product_id"), "reorder_level")
    gap = (F.col("quantity") - F.col("reorder_level")).cast("decimal(24,2)")
    rows = (balances.join(levels, "product_id").join(sites, "location_id")
            .select("product_id", "location_id", "site", F.abs(gap).alias("size"), (gap > 0).alias("spare"))
            .where("size > 0"))
    side = Window.partitionBy("product_id", "spare")
    before = side.orderBy("location_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = rows.select("product_id", "spare", F.struct("location_id", "site").alias("place"),
                       F.coalesce(F.sum("size").over(before), zero_qty()).alias("start"), F.sum("size").over(side).alias("total"))
    product, order = Window.partitionBy("product_id"), Window.partitionBy("product_id").orderBy("start", "spare")
    reached = [F.last(F.when(F.col("spare") == spare, F.col("place")), ignorenulls=True).over(order).alias(name)
               for spare, name in ((True, "source"), (False, "target"))]
    moved = F.least(F.max(F.when(F.col("spare"), F.col("total"))).over(product),
                    F.max(F.when(~F.col("spare"), F.col("total"))).over(product))
    end = F.least(F.lead("start").over(order), moved)
    return (cuts.select("product_id", *reached, (end - F.col("start")).cast("decimal(24,2)").alias("quantity"))
            .where("quantity > 0 and source is not null and target is not null")
            .select("product_id", F.col("source.location_id").alias("from_location_id"),
                    F.col("target.location_id").alias("to_location_id"), "quantity",
                    F.col("source.site").alias("from_site"), F.col("target.site").alias("to_site")))


def forecast_stock_cover(ledger: DataFrame, products: DataFrame, balances: DataFrame) -> DataFrame:
    """Smoothed monthly demand of every delivered product, and for how many months its stock lasts.

    Exponential smoothing is a weighted sum of the months' demands.  Months without deliveries add
    nothing to it, so they are never made up, and no month waits for the one before.
    """
    def months_between(later, earlier):
        return (12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("int")

    last = F.to_date(F.date_trunc("month", ledger.agg(F.max("created_at")).scalar()))
    sold = F.greatest(-F.sum("quantity"), zero_qty()).cast("decimal(24,2)")
    months = (unique_entries(ledger.where(F.col("move_type") == "delivery"))
              .groupBy("product_id", F.to_date(F.date_trunc("month", "created_at")).alias("month")).agg(sold.alias("demand"))
              .withColumn("ago", months_between(last, F.col("month"))))
    weighted = F.col("demand").cast("double") * F.pow(F.lit(1 - SMOOTHING), F.col("ago"))
    demand = months.groupBy("product_id").agg(
        (F.max("ago") + 1).alias("months"),
        F.coalesce(F.max(F.when(F.col("ago") == 0, F.col("demand"))), zero_qty()).cast("decimal(24,2)").alias("last_demand"),
        (SMOOTHING * F.sum(weighted) + (1 - SMOOTHING) * F.max_by(weighted, "ago")).alias("forecast"))
    cover = (F.when(F.col("forecast") == 0, None).when(F.col("on_hand") < 0, 0.0)
             .otherwise(F.col("on_hand").cast("double") / F.col("forecast")))
    return (demand.join(products.select(F.col("id").alias("product_id")), "product_id")
            .join(stock_by_product(balances), "product_id", "left")
            .withColumn("on_hand", F.coalesce("quantity", zero_qty()).cast("decimal(24,2)"))
            .select("product_id", "months", "last_demand", "forecast", "on_hand", cover.alias("months_cover")))


def delivered_together(ledger: DataFrame) -> DataFrame:
    """Every pair of products that share a delivery, and how much more often than by chance.

    Pairs are counted per task before they are shuffled.  A delivery gives as many pairs as its
    distinct products form, whatever its number of lines.
    """
    held = (ledger.where((F.col("move_type") == "delivery") & F.col("operation_id").isNotNull())
            .select("operation_id", "product_id").distinct())
    deliveries = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("deliveries"))
    total = held.select("operation_id").distinct().agg(F.count(F.lit(1))).scalar()
    first, second = (held.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = (first.join(second, "operation_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")))
    for name in ("a", "b"):
        pairs = pairs.join(deliveries.toDF(f"product_{name}", f"deliveries_{name}"), f"product_{name}")
    by_chance = F.col("deliveries_a").cast("double") * F.col("deliveries_b")
    return pairs.select("product_a", "product_b", "together", "deliveries_a", "deliveries_b",
                        (F.col("together") * total / by_chance).alias("lift"))
