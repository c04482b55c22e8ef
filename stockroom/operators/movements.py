"""What the ledger's order tells: age of the stock on hand, periods out of stock, and unexplained postings.

Running totals go over two levels.  The entries of a key are summed per slot (a day,
or a range of ids), the few slot totals are added up in order, and only entries of one
slot are sorted together.  A product that fills a third of the ledger is spread over
as many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.operators.ledger import ledger_legs, unique_entries
from stockroom.operators.stock import zero_qty
from stockroom.session import materialize


def running_total(rows: DataFrame, keys: list[str], slot: Column, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over the key's rows up to and with this one.

    ``slot`` must rise with ``order``, and ``order`` must tell the rows of a key apart.
    Rows with a NULL key or slot are left out.
    """
    slotted = rows.withColumn("_slot", slot)
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slotted.groupBy(*keys, "_slot").agg(F.sum(value).alias("_sum"))
               .select(*keys, "_slot", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (slotted.join(offsets, [*keys, "_slot"])
            .withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_slot", "_before"))


def stock_age(ledger: DataFrame) -> DataFrame:
    """Which entries brought in the stock that is still there, first in, first out.

    The stock of a pair consists of its newest arrivals.  Totals per day tell how far back
    they reach, so older days are dropped before anything is sorted.  Pairs without stock give
    no row; transfers within one location do not count as arrivals.
    """
    pair = ["product_id", "location_id"]
    moves = ledger.where(~((F.col("move_type") == "internal") & F.col("from_location_id").eqNullSafe(F.col("to_location_id")))
                         | F.col("move_type").isNull())
    legs = ledger_legs(unique_entries(moves)).withColumn("_day", F.to_date("created_at"))
    arrived = F.when(F.col("quantity") > 0, F.col("quantity"))
    newer_days = Window.partitionBy(*pair).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (legs.groupBy(*pair, "_day").agg(F.sum("quantity").alias("_net"), F.sum(arrived).alias("_arrived"))
            .select(*pair, "_day", F.sum("_net").over(Window.partitionBy(*pair)).alias("_stock"),
                    F.coalesce(F.sum("_arrived").over(newer_days), F.lit(0)).alias("_newer"))
            .where("_newer < _stock"))
    newer = (Window.partitionBy(*pair, "_day").orderBy(F.desc("created_at"), F.desc("id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    needed = F.col("_stock") - F.col("_newer") - F.coalesce(F.sum("quantity").over(newer), F.lit(0))
    today = F.to_date(ledger.agg(F.max("created_at")).scalar())
    return (legs.where("quantity > 0").join(days, [*pair, "_day"])
            .withColumn("remaining", F.least("quantity", needed).cast("decimal(24,2)")).where("remaining > 0")
            .select(F.col("id").alias("ledger_id"), *pair, F.col("created_at").alias("received_at"), "remaining",
                    F.datediff(today, "_day").alias("age_days")))


def net_quantity() -> Column:
    """What a ledger entry changes in its product's stock over all locations."""
    kind, quantity = F.col("move_type"), F.col("quantity")
    arrives = F.when(F.col("to_location_id").isNotNull(), quantity).otherwise(zero_qty())
    leaves = F.when(F.col("from_location_id").isNotNull(), quantity).otherwise(zero_qty())
    return (F.when(kind.isin("receipt", "adjustment"), arrives).when(kind == "delivery", leaves)
            .when(kind == "internal", arrives - leaves).otherwise(zero_qty()))


def stockout_periods(ledger: DataFrame) -> DataFrame:
    """Every period in which a product's stock over all locations was 0 or less.

    The time before a product first had stock is no such period.  ``back_at`` is NULL while
    the product is still out of stock.
    """
    day, order = F.to_date("created_at"), ["created_at", "id"]
    entries = (unique_entries(ledger).select("id", "product_id", "created_at", net_quantity().alias("_net"))
               .where("_net <> 0"))
    stock = running_total(entries, ["product_id"], day, order, "_net", "_stock")
    crossings = materialize(stock.where("_stock <= 0 or _stock <= _net").withColumn(
        "_out", F.when(F.expr("_stock <= 0 and _stock > _net"), 1).otherwise(0)), "stockouts")
    periods = running_total(crossings, ["product_id"], day, order, "_out", "_period").where("_period > 0")
    first = F.max(F.when(F.col("_out") == 1, F.struct("id", "created_at")))
    return (periods.groupBy("product_id", "_period")
            .agg(first.alias("_first"), F.max(F.when(F.col("_stock") > 0, F.col("created_at"))).alias("back_at"),
                 F.min("_stock").cast("decimal(24,2)").alias("lowest_stock"))
            .select("product_id", F.col("_first.id").alias("out_entry"), F.col("_first.created_at").alias("out_at"),
                    "back_at", "lowest_stock"))


def posting_audit(ops: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines of every operation against its ledger entries, matched by product and quantity.

    Equal lines are counted, not paired one by one: of n lines and m entries that are equal, the
    smaller number has a partner.  An operation is consistent when all of it is posted and it is
    done, or nothing is posted and it is not.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    # Copies are removed in tasks whose number grows with the tables, so their size does not.
    tasks = 8 * (lines.rdd.getNumPartitions() + ledger.rdd.getNumPartitions())
    posted = F.when(F.col("move_type") == "delivery", -F.col("quantity")).otherwise(F.col("quantity"))
    # Only numbers go into the removal of copies, so Spark can do it in hash tables instead of sorting.
    wanted = (lines.where("operation_id is not null").select("id", "operation_id", "product_id", "quantity")
              .repartition(tasks, "id").dropDuplicates(["id"])
              .select("operation_id", "product_id", "quantity", one.alias("_line"), none.alias("_entry")))
    found = (unique_entries(ledger.where("operation_id is not null").select(
        "id", "operation_id", "product_id", posted.cast("decimal(14,2)").alias("quantity"))
        .repartition(tasks, "id"))
        .select("operation_id", "product_id", "quantity", none.alias("_line"), one.alias("_entry")))
    equal = wanted.unionByName(found).groupBy("operation_id", "product_id", "quantity").agg(
        F.sum("_line").alias("_lines"), F.sum("_entry").alias("_entries"))
    partners = F.least("_lines", "_entries")
    sums = equal.where("operation_id is not null").groupBy("operation_id").agg(
        F.sum("_lines").alias("line_count"), F.sum("_entries").alias("entry_count"),
        F.sum(F.col("_lines") - partners).alias("unposted_lines"),
        F.sum(F.col("_entries") - partners).alias("unexplained_entries"))
    consistent = (F.when(F.col("status") == "done", F.expr("unposted_lines + unexplained_entries = 0"))
                  .otherwise(F.col("entry_count") == 0))
    return sums.join(ops.select(F.col("id").alias("operation_id"), "status"), "operation_id", "left").select(
        "operation_id", "status", "line_count", "entry_count", "unposted_lines", "unexplained_entries",
        consistent.alias("consistent"))
