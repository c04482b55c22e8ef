"""Keyed merges and idempotent loads of master data and operation documents.

Plain Parquet has no MERGE, so every merge is a set-based join: requests are
first collapsed to one row per key (the first request sets id and
created_at, the last sets the updated columns), then joined with the stored
table once.  New keys get consecutive ids after the stored maximum, in order
of their first request.  Running a load twice changes nothing the second time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.numbers import parse_id, parse_quantity
from stockroom.functions.text import char_len, empty_to_null, trim_ws
from stockroom.functions.times import parse_scheduled
from stockroom.operators.fields import catalog_request_issues, operation_request_issues
from stockroom.operators.keys import assign_ids, largest_id, number_rows
from stockroom.session import materialize


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class Merge(NamedTuple):
    table: DataFrame  # the whole new table
    outcomes: DataFrame  # seq, outcome, key/id columns per request


def upsert_by_key(target: DataFrame, requests: DataFrame, keys: list[str],
                  update_cols: list[str]) -> Merge:
    """Insert new keys, overwrite ``update_cols`` of existing ones.

    ``requests`` carries seq, ts, the keys and the update columns (already
    normalised).  Absent update values overwrite with NULL on purpose.
    """
    per_key = requests.groupBy(*keys).agg(
        F.min("seq").alias("_first_seq"),
        F.min_by("ts", "seq").alias("_first_ts"),
        F.max_by(F.struct(*update_cols), "seq").alias("_last"))
    stored = target.withColumn("_stored", F.lit(True))
    joined = stored.join(per_key, keys, "full")
    fresh = joined.where(F.col("_stored").isNull())
    numbered = assign_ids(fresh.drop("id"), target, ["_first_seq"], "id")
    old = joined.where(F.col("_stored").isNotNull())
    both = old.unionByName(numbered.select(*old.columns))
    columns = []
    for c in target.columns:
        if c in update_cols:
            columns.append(F.when(F.col("_first_seq").isNotNull(), F.col(f"_last.{c}"))
                           .otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            columns.append(F.coalesce("created_at", "_first_ts").alias(c))
        else:
            columns.append(F.col(c))
    table = both.select(*columns)
    key_status = both.select(*keys, "id", "_first_seq",
                             F.col("_stored").isNotNull().alias("_existed"))
    outcomes = requests.join(key_status, keys).select(
        "seq", "id",
        F.when(F.col("_existed") | (F.col("seq") != F.col("_first_seq")), "updated")
        .otherwise("created").alias("outcome"))
    return Merge(table, outcomes)


def _split_valid(requests: DataFrame, issues: Column) -> tuple[DataFrame, DataFrame]:
    checked = requests.withColumn("_issues", issues)
    valid = checked.where(F.size("_issues") == 0).drop("_issues")
    rejected = checked.where(F.size("_issues") > 0).select(
        "seq", F.lit("invalid_payload").alias("outcome"), F.col("_issues").alias("issues"))
    return valid, rejected


def upsert_warehouses(warehouses: DataFrame, requests: DataFrame) -> Merge:
    """Merge warehouse requests by trimmed name; short code and address are overwritten."""
    reqs = requests.where(F.col("entity") == "warehouse")
    valid, rejected = _split_valid(reqs, catalog_request_issues())
    norm = valid.select(
        "seq", "ts", trim_ws(F.col("name")).alias("name"),
        empty_to_null(F.upper(trim_ws(F.col("short_code")))).alias("short_code"),
        empty_to_null(trim_ws(F.col("address"))).alias("address"))
    merged = upsert_by_key(warehouses, norm, ["name"], ["short_code", "address"])
    outcomes = merged.outcomes.select("seq", "outcome", F.col("id").alias("warehouse_id")) \
        .unionByName(rejected.select("seq", "outcome",
                                     F.lit(None).cast("bigint").alias("warehouse_id")))
    return Merge(merged.table, outcomes)


def upsert_locations(locations: DataFrame, requests: DataFrame) -> Merge:
    """Merge location requests by (warehouse, trimmed name); short code is overwritten."""
    reqs = requests.where(F.col("entity") == "location")
    valid, rejected = _split_valid(reqs, catalog_request_issues())
    norm = valid.select(
        "seq", "ts", parse_id(F.col("warehouse_id")).alias("warehouse_id"),
        trim_ws(F.col("name")).alias("name"),
        empty_to_null(F.upper(trim_ws(F.col("short_code")))).alias("short_code"))
    merged = upsert_by_key(locations, norm, ["warehouse_id", "name"], ["short_code"])
    outcomes = merged.outcomes.select("seq", "outcome", F.col("id").alias("location_id")) \
        .unionByName(rejected.select("seq", "outcome",
                                     F.lit(None).cast("bigint").alias("location_id")))
    return Merge(merged.table, outcomes)


def ensure_categories(categories: DataFrame, requests: DataFrame) -> Merge:
    """Get or create categories by trimmed, case-sensitive name."""
    reqs = requests.where(F.col("entity") == "category").select(
        "seq", "ts", (char_len(F.col("name")) >= 2).alias("_ok"),
        trim_ws(F.col("name")).alias("name"))
    valid = reqs.where("_ok")
    stored = categories.groupBy("name").agg(F.min("id").alias("_sid"),
                                            F.lit(True).alias("_stored"))
    firsts = (valid.join(stored, "name", "left_anti").groupBy("name")
              .agg(F.min("seq").alias("_first_seq"), F.min_by("ts", "seq").alias("created_at")))
    new = assign_ids(firsts, categories, ["_first_seq"], "_nid")
    resolved = (valid.join(stored, "name", "left")
                .join(new.select("name", "_nid", "_first_seq"), "name", "left"))
    outcomes = resolved.select(
        "seq",
        F.when(F.col("_stored").isNotNull(), "existing")
        .when(F.col("seq") == F.col("_first_seq"), "created").otherwise("existing")
        .alias("outcome"),
        F.coalesce(F.when(F.col("_stored").isNotNull(), F.col("_sid")), F.col("_nid"))
        .alias("category_id"),
        "name")
    rejected = reqs.where(~F.col("_ok")).select(
        "seq", F.lit("invalid_payload").alias("outcome"),
        F.lit(None).cast("bigint").alias("category_id"), "name")
    table = categories.unionByName(new.select(F.col("_nid").alias("id"), "name", "created_at"))
    return Merge(table, outcomes.unionByName(rejected))


def ensure_defaults(warehouses: DataFrame, locations: DataFrame,
                    now: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Make sure 'Main Warehouse' and its 'Stock' location exist.

    Returns (report, warehouses, locations).  The lookups are scalar
    subqueries (a minimum and a maximum id), so nothing here grows with the
    tables beyond their scans.
    """
    now = now if now is not None else F.current_timestamp().cast("timestamp_ntz")
    spark = warehouses.sparkSession
    main_id = warehouses.where(F.col("name") == "Main Warehouse").agg(F.min("id")).scalar()
    wh_id = F.coalesce(main_id, largest_id(warehouses) + 1)
    wh = spark.range(1).select(
        F.lit("warehouse").alias("kind"), wh_id.alias("id"),
        F.lit("Main Warehouse").alias("name"), main_id.isNull().alias("created"))
    stock_id = (locations.where((F.col("name") == "Stock") & (F.col("warehouse_id") == wh_id))
                .agg(F.min("id")).scalar())
    loc = spark.range(1).select(
        F.lit("location").alias("kind"),
        F.coalesce(stock_id, largest_id(locations) + 1).alias("id"),
        F.lit("Stock").alias("name"), stock_id.isNull().alias("created"))
    report = wh.unionByName(loc)
    new_wh = wh.where("created").select(
        "id", "name", F.lit(None).cast("string").alias("short_code"),
        F.lit(None).cast("string").alias("address"), now.alias("created_at"))
    new_loc = loc.where("created").select(
        "id", wh_id.alias("warehouse_id"), "name",
        F.lit(None).cast("string").alias("short_code"), now.alias("created_at"))
    return (report, warehouses.unionByName(new_wh.select(*warehouses.columns)),
            locations.unionByName(new_loc.select(*locations.columns)))


class ProductCreation(NamedTuple):
    outcomes: DataFrame  # seq, outcome, product_id, sku, name
    products: DataFrame  # new rows only
    opening: DataFrame  # opening-stock ledger entries (seq, product_id, ...)


def create_products(products: DataFrame, requests: DataFrame) -> ProductCreation:
    """Create products; the first valid request per new normalised SKU wins."""
    reqs = requests.where((F.col("entity") == "product") & (F.col("action") == "create"))
    checked = reqs.withColumn("_issues", catalog_request_issues()).select(
        "seq", "ts", "user_id", (F.size("_issues") == 0).alias("_ok"),
        trim_ws(F.col("name")).alias("name"), F.upper(trim_ws(F.col("sku"))).alias("sku"),
        parse_id(F.col("category_id")).alias("category_id"),
        trim_ws(F.col("unit_of_measure")).alias("unit_of_measure"),
        F.coalesce(parse_quantity(F.col("reorder_level")), F.lit(0).cast("decimal(14,2)"))
        .alias("reorder_level"),
        F.coalesce(parse_quantity(F.col("unit_cost")), F.lit(0).cast("decimal(14,2)"))
        .alias("per_unit_cost"),
        parse_quantity(F.col("initial_stock")).alias("initial_stock"),
        parse_id(F.col("initial_location_id")).alias("initial_location_id"))
    valid = checked.where("_ok")
    stored = products.select("sku").distinct()
    fresh = valid.join(stored, "sku", "left_anti")
    first = fresh.groupBy("sku").agg(F.min("seq").alias("_first_seq"))
    winners = fresh.join(first, fresh["seq"] == first["_first_seq"], "left_semi")
    created = assign_ids(winners, products, ["seq"], "product_id")
    tagged = checked.join(created.select("seq", "product_id"), "seq", "left")
    outcomes = tagged.select(
        "seq",
        F.when(~F.col("_ok"), "invalid_payload").when(F.col("product_id").isNull(),
                                                      "duplicate_sku")
        .otherwise("created").alias("outcome"),
        "product_id", "sku", "name")
    new_rows = created.select(F.col("product_id").alias("id"), "name", "sku", "category_id",
                              "unit_of_measure", "reorder_level", "per_unit_cost",
                              F.col("ts").alias("created_at"))
    opening = created.where(F.col("initial_stock").isNotNull() & (F.col("initial_stock") != 0)
                            & F.col("initial_location_id").isNotNull()).select(
        "seq", "product_id", F.lit("adjustment").alias("move_type"),
        F.col("initial_location_id").alias("to_location_id"),
        F.col("initial_stock").alias("quantity"), F.lit("Initial stock").alias("notes"),
        F.col("user_id").alias("created_by"), F.col("ts").alias("created_at"))
    return ProductCreation(outcomes, new_rows, opening)


class ProductUpdate(NamedTuple):
    outcomes: DataFrame  # seq, outcome, product_id, sku
    products: DataFrame  # whole new products table


def update_products(products: DataFrame, requests: DataFrame) -> ProductUpdate:
    """Apply the last edit per target; reject malformed edits, SKU conflicts, unknown ids."""
    reqs = requests.where((F.col("entity") == "product") & (F.col("action") == "update"))
    checked = reqs.withColumn("_issues", catalog_request_issues()).select(
        "seq", trim_ws(F.col("target_id")).alias("_target"),
        parse_id(F.col("target_id")).alias("product_id"),
        (F.size("_issues") == 0).alias("_ok"),
        trim_ws(F.col("name")).alias("name"), F.upper(trim_ws(F.col("sku"))).alias("sku"),
        parse_id(F.col("category_id")).alias("category_id"),
        trim_ws(F.col("unit_of_measure")).alias("unit_of_measure"),
        parse_quantity(F.col("reorder_level")).alias("reorder_level"),
        F.coalesce(parse_quantity(F.col("unit_cost")), F.lit(0).cast("decimal(14,2)"))
        .alias("per_unit_cost"))
    last = checked.groupBy("_target").agg(F.max("seq").alias("_last_seq"))
    counted = checked.join(last, checked["seq"] == last["_last_seq"], "left_semi")
    valid = counted.where("_ok")
    holders = products.select(F.col("sku"), F.col("id").alias("_holder"))
    held = (valid.join(holders, "sku").where(F.col("_holder") != F.col("product_id"))
            .select("seq").distinct().withColumn("_held", F.lit(True)))
    claims = valid.groupBy("sku").agg(F.min_by("product_id", "seq").alias("_claim_id"),
                                      F.min("seq").alias("_claim_seq"))
    known = products.select(F.col("id").alias("product_id")).distinct() \
        .withColumn("_known", F.lit(True))
    judged = (checked.join(counted.select("seq", F.lit(True).alias("_counted")), "seq", "left")
              .join(held, "seq", "left").join(claims, "sku", "left")
              .join(known, "product_id", "left"))
    conflict = F.col("_held").isNotNull() | (
        (F.col("_claim_seq") < F.col("seq")) & (F.col("_claim_id") != F.col("product_id")))
    outcome = (F.when(F.col("_counted").isNull(), "superseded")
               .when(~F.col("_ok"), "invalid_payload")
               .when(conflict, "sku_conflict")
               .when(F.col("_known").isNull(), "not_found")
               .otherwise("updated"))
    outcomes = judged.select("seq", outcome.alias("outcome"), "product_id", "sku",
                             "name", "category_id", "unit_of_measure", "reorder_level",
                             "per_unit_cost")
    # Several spellings of one id ('7', '07') are edits of one product: the last one counts.
    edits = outcomes.where(F.col("outcome") == "updated").groupBy(F.col("product_id").alias("_eid")).agg(
        F.max_by(F.struct("name", "sku", "category_id", "unit_of_measure", "reorder_level",
                          "per_unit_cost"), "seq").alias("_e"))
    joined = products.join(edits, products["id"] == edits["_eid"], "left")
    editable = {"name", "sku", "category_id", "unit_of_measure", "reorder_level",
                "per_unit_cost"}
    table = joined.select(*[
        F.when(F.col("_eid").isNotNull(), F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c)
        if c in editable else F.col(c) for c in products.columns])
    return ProductUpdate(outcomes.select("seq", "outcome", "product_id", "sku"), table)


class StatusChange(NamedTuple):
    outcomes: DataFrame  # seq, operation_id, outcome, status
    operations: DataFrame  # whole new operations table


def set_operation_status(ops: DataFrame, requests: DataFrame) -> StatusChange:
    """Apply status changes; the last applied request per operation sets the status."""
    reqs = requests.where(F.col("action") == "status").select("seq", "operation_id", "status")
    known = ops.select(F.col("id").alias("operation_id")).withColumn("_known", F.lit(True))
    judged = reqs.join(known, "operation_id", "left")
    outcome = (F.when(~F.coalesce(F.col("status").isin(
        "draft", "waiting", "ready", "done", "canceled"), F.lit(False)), "invalid_status")
        .when(F.col("_known").isNull(), "not_found").otherwise("applied"))
    outcomes = judged.select("seq", "operation_id", outcome.alias("outcome"), "status")
    last = (outcomes.where(F.col("outcome") == "applied").groupBy("operation_id")
            .agg(F.max_by("status", "seq").alias("_new_status")))
    joined = ops.join(last, ops["id"] == last["operation_id"], "left")
    table = joined.select(*[F.coalesce("_new_status", "status").alias(c) if c == "status"
                            else ops[c] for c in ops.columns])
    return StatusChange(outcomes, table)


class OperationLoad(NamedTuple):
    outcomes: DataFrame  # seq, outcome, operation_id, line_count
    headers: DataFrame  # new operation rows
    lines: DataFrame  # new line rows


def _headers_and_lines(accepted: DataFrame, ops: DataFrame, lines: DataFrame,
                       keep_codes: bool) -> tuple[DataFrame, DataFrame]:
    status = F.coalesce("status", F.lit("draft"))
    headers = accepted.select(
        F.col("operation_id").alias("id"), "operation_type", status.alias("status"),
        (F.col("reference_code") if keep_codes else empty_to_null(F.col("reference_code"))).alias("reference_code"),
        empty_to_null(F.col("supplier_name")).alias("supplier_name"),
        empty_to_null(F.col("customer_name")).alias("customer_name"),
        parse_id(F.col("from_location_id")).alias("from_location_id"),
        parse_id(F.col("to_location_id")).alias("to_location_id"),
        parse_scheduled(F.col("scheduled_at")).alias("scheduled_at"),
        F.col("user_id").alias("created_by"), F.lit(None).cast("timestamp_ntz")
        .alias("validated_at"), F.col("ts").alias("created_at"))
    exploded = accepted.select("seq", "operation_id",
                               F.posexplode("lines").alias("_pos", "_line"))
    new_lines = number_rows(
        exploded, [F.col("seq"), F.col("_pos")], "id", largest_id(lines)).select(
        "id", "operation_id", parse_id(F.col("_line.product_id")).alias("product_id"),
        parse_quantity(F.col("_line.quantity")).alias("quantity"))
    return headers, new_lines


def create_operations(ops: DataFrame, lines: DataFrame, requests: DataFrame,
                      stage: bool = False) -> OperationLoad:
    """Create operations from valid create requests, with new ids in seq order.

    With ``stage`` the numbered requests are written once to the checkpoint
    folder, for callers that read headers, lines and outcomes many times.
    """
    creates = requests.where(F.col("action") == "create").withColumn(
        "_issues", operation_request_issues()).drop("operation_id")
    valid = creates.where(F.size("_issues") == 0)
    created = assign_ids(valid, ops, ["seq"], "operation_id")
    if stage:
        created = materialize(created.drop("_issues"), "created-operations")
    tagged = creates.join(created.select("seq", "operation_id"), "seq", "left")
    outcomes = tagged.select(
        "seq",
        F.when(F.col("operation_id").isNotNull(), "created").otherwise("invalid_payload")
        .alias("outcome"),
        "operation_id",
        F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("line_count"))
    headers, new_lines = _headers_and_lines(created, ops, lines, keep_codes=False)
    return OperationLoad(outcomes, headers, new_lines)


def import_operations(ops: DataFrame, lines: DataFrame, requests: DataFrame) -> OperationLoad:
    """Idempotent load: skip a document and its lines when its reference code exists.

    NULL codes match each other, so the comparison is null-safe throughout, and
    codes are stored as given: a second import finds all of the first.
    """
    docs = requests.where(F.col("action") == "create").drop("operation_id")
    stored = ops.select("reference_code").distinct()
    new_docs = docs.join(stored, _null_safe_on(docs, stored, ["reference_code"]), "left_anti")
    first = new_docs.groupBy("reference_code").agg(F.min("seq").alias("_first_seq"))
    winners = new_docs.join(first, new_docs["seq"] == first["_first_seq"], "left_semi")
    imported = assign_ids(winners, ops, ["seq"], "operation_id")
    tagged = docs.join(imported.select("seq", "operation_id"), "seq", "left")
    outcomes = tagged.select(
        "seq",
        F.when(F.col("operation_id").isNotNull(), "imported").otherwise("skipped")
        .alias("outcome"),
        "operation_id",
        F.when(F.col("operation_id").isNotNull(), F.coalesce(F.size("lines"), F.lit(0)))
        .otherwise(0).cast("int").alias("line_count"))
    headers, new_lines = _headers_and_lines(imported, ops, lines, keep_codes=True)
    return OperationLoad(outcomes, headers, new_lines)


class Backfill(NamedTuple):
    outcomes: DataFrame  # source_id, operation_id, outcome
    ledger: DataFrame  # added ledger rows


def lowest_operations(ops: DataFrame) -> DataFrame:
    """The operation that each reference code stands for: reference_code, operation_id (the lowest with that code)."""
    return (ops.where(F.col("reference_code").isNotNull()).groupBy("reference_code")
            .agg(F.min("id").alias("operation_id")))


def backfill_ledger(ledger: DataFrame, ops: DataFrame, entries: DataFrame) -> Backfill:
    """Add entries by operation reference code unless an equal entry already exists.

    ``entries`` has source_id, reference_code, move_type, product_id, notes and
    the other ledger columns to copy; rows sharing a source_id are copies and count once.
    Codes resolve to the lowest operation id; entries that have an ``operation_id`` are
    resolved already.  Equality of entries is null-safe on (operation, type, product, notes).
    """
    resolved = entries if "operation_id" in entries.columns else entries.join(lowest_operations(ops), "reference_code")
    key = ["operation_id", "move_type", "product_id", "notes"]
    # What both the comparison and the outcomes need is written once.
    wanted = materialize(resolved.select("source_id", *key), "backfill-entries")
    existing = ledger.where(F.col("operation_id").isNotNull()).select(F.lit(None).cast("bigint").alias("source_id"), *key)
    added = (wanted.withColumn("_stored", F.lit(False)).unionByName(existing.withColumn("_stored", F.lit(True)))
             .groupBy(*key).agg(F.min("source_id").alias("source_id"), F.max("_stored").alias("_stored"))
             .where("not _stored").select("source_id"))
    outcomes = (wanted.select("source_id", "operation_id").dropDuplicates(["source_id"])
                .join(added.withColumn("_added", F.lit(True)), "source_id", "left")
                .select("source_id", "operation_id", F.when(F.col("_added"), "added").otherwise("exists").alias("outcome")))
    new_rows = number_rows(resolved.join(added, "source_id", "left_semi").dropDuplicates(["source_id"]),
                           [F.col("source_id")], "id", largest_id(ledger))
    return Backfill(outcomes, new_rows.select(*ledger.columns))
