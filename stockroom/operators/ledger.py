"""The stock ledger: implied balances, drift, history views and balance updates.

Ledger rows can be replayed copies sharing an id.  Filters run before the
de-duplication wherever possible, so only the surviving rows are shuffled by
id.  Balances implied by the ledger are built from signed legs: a transfer is
one positive ledger row but two legs, so a plain sum of ledger quantities is
not stock on hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.numbers import parse_id, parse_quantity
from stockroom.functions.text import empty_to_null
from stockroom.operators.catalog import category_names
from stockroom.operators.stock import zero_qty
from stockroom.session import materialize

MOVE_TYPES = ("receipt", "delivery", "internal", "adjustment")
_LEG = "struct<location_id:bigint,quantity:decimal(14,2)>"


def unique_entries(ledger: DataFrame) -> DataFrame:
    """One row per ledger id (replayed copies are identical)."""
    return ledger.dropDuplicates(["id"])


def ledger_legs(ledger: DataFrame) -> DataFrame:
    """Signed stock legs of each entry: (id, product_id, location_id, quantity).

    receipt and adjustment: +q at the destination; delivery: +q at the source
    (q is stored negative); internal: -q at the source and +q at the
    destination.  Legs without a location and unknown move types give nothing.
    """
    mt, q = F.col("move_type"), F.col("quantity")
    src = F.struct(F.col("from_location_id").alias("location_id"), q.alias("quantity"))
    dst = F.struct(F.col("to_location_id").alias("location_id"), q.alias("quantity"))
    out = F.struct(F.col("from_location_id").alias("location_id"), (-q).alias("quantity"))
    legs = (F.when(mt.isin("receipt", "adjustment"), F.array(dst))
            .when(mt == "delivery", F.array(src))
            .when(mt == "internal", F.array(out, dst))
            .otherwise(F.array().cast(f"array<{_LEG}>")))
    exploded = ledger.select("id", "product_id", "created_at", F.explode(legs).alias("leg"))
    return (exploded.select("id", "product_id", "leg.location_id", "leg.quantity",
                            "created_at")
            .where(F.col("location_id").isNotNull()))


def balances_from_ledger(ledger: DataFrame) -> DataFrame:
    """Balance per (product, location) implied by the whole ledger, zeros kept."""
    legs = ledger_legs(unique_entries(ledger))
    return legs.groupBy("product_id", "location_id").agg(F.sum("quantity").alias("quantity"))


def balance_drift(balances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pairs whose stored balance differs from the ledger-implied balance."""
    stored = (balances.groupBy("product_id", "location_id")
              .agg(F.sum("quantity").alias("stored_quantity")))
    implied = balances_from_ledger(ledger).withColumnRenamed("quantity", "implied_quantity")
    joined = stored.join(implied, ["product_id", "location_id"], "full")
    s = F.coalesce("stored_quantity", zero_qty())
    i = F.coalesce("implied_quantity", zero_qty())
    return joined.select("product_id", "location_id", s.alias("stored_quantity"),
                         i.alias("implied_quantity"),
                         (s - i).cast("decimal(24,2)").alias("difference")) \
        .where(F.col("difference") != 0)


def newest_rows(ledger: DataFrame, n: int) -> DataFrame:
    """The rows of the newest days, as many as are needed for ``n`` distinct entries.

    Rows are counted per day first, so only the newest days are read in full.  Where copies
    leave too few entries, more days are taken.
    """
    day = F.to_date("created_at")
    newest = Window.orderBy(F.desc("day"))  # one row per day
    days = materialize(ledger.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows")).select(
        "day", F.sum("rows").over(newest).alias("reached")), "ledger-days")
    wanted = n
    while True:
        since = days.where(F.col("reached") >= wanted).agg(F.max("day")).first()[0]
        if since is None:
            return ledger
        rows = ledger.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
        if rows.select("id").distinct().count() >= n:
            return rows
        wanted *= 2


def latest_entries(ledger: DataFrame, n: int = 500) -> DataFrame:
    """The n newest distinct entries (created_at desc, id asc) with their position."""
    order = [F.desc("created_at"), F.asc("id")]
    rows = newest_rows(ledger, n).dropDuplicates(["id"]).orderBy(*order).limit(n)
    return rows.select(*ledger.columns, F.row_number().over(Window.orderBy(*order)).alias("position"))


def enrich_entries(entries: DataFrame, products: DataFrame, categories: DataFrame,
                   locations: DataFrame) -> DataFrame:
    """Ledger entries with product, SKU, category and location names."""
    prods = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"),
                            "sku", "category_id")
    src = locations.select(F.col("id").alias("_fid"), F.col("name").alias("from_location_name"))
    dst = locations.select(F.col("id").alias("_tid"), F.col("name").alias("to_location_name"))
    return (entries.join(prods, entries["product_id"] == prods["_pid"], "left")
            .join(category_names(categories), "category_id", "left")
            .join(src, entries["from_location_id"] == src["_fid"], "left")
            .join(dst, entries["to_location_id"] == dst["_tid"], "left"))


def ledger_history(ledger: DataFrame, products: DataFrame, categories: DataFrame,
                   locations: DataFrame, document_type: str | None = None,
                   location_id: int | None = None, category_id: int | None = None,
                   limit: int | None = None) -> DataFrame:
    """The ledger report: optional newest-``limit`` cap applied before the filters."""
    entries = latest_entries(ledger, limit).drop("position") if limit else ledger
    entries = filter_ledger(entries, products, document_type, location_id, category_id)
    if not limit:
        entries = unique_entries(entries)
    enriched = enrich_entries(entries, products, categories, locations)
    return enriched.select(
        "id", "operation_id", "move_type", "quantity",
        empty_to_null(F.col("notes")).alias("notes"), "created_at",
        F.col("_pid").alias("product_id"), "product_name", "sku", "category_name",
        "from_location_name", "to_location_name",
    )


def filter_ledger(ledger: DataFrame, products: DataFrame, document_type: str | None = None,
                  location_id: int | None = None, category_id: int | None = None) -> DataFrame:
    """Move type, either endpoint and product category; an empty value means no filter."""
    if document_type:
        ledger = ledger.where(F.col("move_type") == document_type)
    if location_id:
        ledger = ledger.where((F.col("from_location_id") == location_id)
                              | (F.col("to_location_id") == location_id))
    if category_id:
        in_cat = products.where(F.col("category_id") == category_id).select(
            F.col("id").alias("product_id"))
        ledger = ledger.join(in_cat, "product_id", "left_semi")
    return ledger


def apply_stock_deltas(balances: DataFrame, deltas: DataFrame) -> DataFrame:
    """Stored balances plus deltas; missing pairs are created and zero rows kept."""
    stored = balances.select("product_id", "location_id", "quantity")
    moves = deltas.select("product_id", "location_id", "quantity") \
        .where(F.col("location_id").isNotNull())
    return (stored.unionByName(moves).groupBy("product_id", "location_id")
            .agg(F.sum("quantity").alias("quantity")))


def updated_balances(balances: DataFrame, deltas: DataFrame) -> DataFrame:
    """The whole new stock_balances table after adding timed deltas.

    ``deltas`` has product_id, location_id, quantity and created_at.  Changed
    rows move their updated_at to the latest delta; new rows take the first
    delta's time as created_at.  Rows that reach zero stay.
    """
    moves = (deltas.where(F.col("location_id").isNotNull())
             .groupBy("product_id", "location_id")
             .agg(F.sum("quantity").alias("_dq"), F.min("created_at").alias("_first"),
                  F.max("created_at").alias("_last")))
    joined = balances.join(moves, ["product_id", "location_id"], "full")
    return joined.select(
        "product_id", "location_id",
        (F.coalesce("quantity", F.lit(0)) + F.coalesce("_dq", F.lit(0)))
        .cast("decimal(14,2)").alias("quantity"),
        F.coalesce("created_at", "_first").alias("created_at"),
        F.greatest("updated_at", "_last").alias("updated_at"))


def parsed_adjustments(requests: DataFrame) -> DataFrame:
    """Adjustment requests with parsed ids and delta; rows that do not parse are dropped."""
    parsed = requests.select(
        "seq", "ts", "user_id",
        parse_id(F.col("product_id")).alias("product_id"),
        parse_id(F.col("location_id")).alias("location_id"),
        parse_quantity(F.col("delta")).alias("quantity"))
    return parsed.where(F.col("product_id").isNotNull() & F.col("location_id").isNotNull()
                        & F.col("quantity").isNotNull())


def stock_at(balances: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored quantity for each requested (product, location), 0 without a row."""
    stored = balances.select("product_id", "location_id", "quantity")
    joined = keys.select("product_id", "location_id").join(
        stored, ["product_id", "location_id"], "left")
    return joined.select("product_id", "location_id",
                         F.coalesce("quantity", F.lit(0).cast("decimal(14,2)"))
                         .alias("quantity"))


def set_stock(balances: DataFrame, counts: DataFrame) -> DataFrame:
    """Overwrite balances with absolute counts; the last count per pair wins.

    ``counts`` has product_id, location_id, quantity, seq and ts.  Stored rows
    keep created_at; new rows take the count's time for both stamps.
    """
    last = (counts.groupBy("product_id", "location_id")
            .agg(F.max_by(F.struct("quantity", "ts"), "seq").alias("c"))
            .select("product_id", "location_id", F.col("c.quantity").alias("_cq"),
                    F.col("c.ts").alias("_cts")))
    joined = balances.join(last, ["product_id", "location_id"], "full")
    return joined.select(
        "product_id", "location_id",
        F.coalesce("_cq", "quantity").cast("decimal(14,2)").alias("quantity"),
        F.coalesce("created_at", "_cts").alias("created_at"),
        F.coalesce("_cts", "updated_at").alias("updated_at"),
    )


def well_formed(move_type: Column) -> Column:
    """A ledger row is well formed when its type is known and its needed ends are set."""
    to_ok = F.col("to_location_id").isNotNull()
    from_ok = F.col("from_location_id").isNotNull()
    return (F.when(move_type.isin("receipt", "adjustment"), to_ok)
            .when(move_type == "delivery", from_ok)
            .when(move_type == "internal", to_ok & from_ok)
            .otherwise(F.lit(False)))


def malformed_reason(move_type: Column) -> Column:
    return (F.when(~F.coalesce(move_type.isin(*MOVE_TYPES), F.lit(False)), "bad_move_type")
            .otherwise("missing_location"))


def month_partitioned(entries: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the entry's own created_at month."""
    return entries.withColumn("month", F.to_date(F.date_trunc("month", F.col("created_at"))))
