"""Stock operation documents: filters, lists, totals, boards and nesting.

An operation is a header (``operations``) with ordered lines
(``operation_lines``).  Line rows can be replayed copies sharing an id; they
count once.  Copies are removed by line id (a shuffle that stays even when
one operation holds a large share of all lines), and per-operation totals
then use partial aggregation, so a very large operation is combined
map-side before its rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.labels import contact_name, reference_label
from stockroom.functions.text import contains_ci, empty_to_null
from stockroom.operators.stock import STATUSES, zero_qty


def lines_by_operation(lines: DataFrame) -> DataFrame:
    """Lines with replayed copies removed (copies share their line id)."""
    return lines.dropDuplicates(["id"])


def operation_totals(ops: DataFrame, lines: DataFrame) -> DataFrame:
    """Line count and signed total quantity per operation, 0 and 0 without lines."""
    tot = (lines_by_operation(lines).groupBy("operation_id")
           .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("total_quantity")))
    joined = ops.select(F.col("id").alias("operation_id")).join(tot, "operation_id", "left")
    return joined.select(
        "operation_id",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("total_quantity", zero_qty()).alias("total_quantity"),
    )


def nest_operation_lines(ops: DataFrame, lines: DataFrame) -> DataFrame:
    """Each operation with its lines as an array ordered by line id ([] if none)."""
    nested = (lines_by_operation(lines).groupBy("operation_id")
              .agg(F.sort_array(F.collect_list(F.struct("id", "product_id", "quantity")))
                   .alias("lines")))
    joined = ops.join(nested, ops["id"] == nested["operation_id"], "left")
    empty = F.array().cast("array<struct<id:bigint,product_id:bigint,quantity:decimal(14,2)>>")
    return joined.select(ops["*"], F.coalesce(nested["lines"], empty).alias("lines"))


def recent_operations(ops: DataFrame, n: int = 10) -> DataFrame:
    """The n newest operations (ties by lower id) with reference labels.

    A distributed top-k keeps n rows per partition; only n rows are numbered.
    """
    top = (ops.select("id", "operation_type", "status", "reference_code", "created_at")
           .orderBy(F.desc("created_at"), "id").limit(n))
    w = Window.orderBy(F.desc("created_at"), "id")
    return top.select(
        F.row_number().over(w).alias("position"), "id", "operation_type", "status",
        reference_label(F.col("reference_code"), F.col("id")).alias("reference"),
        "created_at",
    )


def filter_operations(ops: DataFrame, document_type: str | None = None,
                      status: str | None = None) -> DataFrame:
    """Exact match on type and status; an empty value means no filter."""
    if document_type:
        ops = ops.where(F.col("operation_type") == document_type)
    if status:
        ops = ops.where(F.col("status") == status)
    return ops


def operations_at_location(ops: DataFrame, location_id: int) -> DataFrame:
    """Operations whose source or destination is the location."""
    return ops.where((F.col("from_location_id") == location_id)
                     | (F.col("to_location_id") == location_id))


def _endpoint_sites(ops: DataFrame, locations: DataFrame) -> DataFrame:
    """Operations with the warehouse and name of both endpoints (NULL if unknown).

    Two equi-joins against the location dimension; an OR join condition would
    plan as a nested loop.
    """
    src = locations.select(F.col("id").alias("_fid"), F.col("warehouse_id").alias("_fwh"),
                           F.col("name").alias("_fname"))
    dst = locations.select(F.col("id").alias("_tid"), F.col("warehouse_id").alias("_twh"),
                           F.col("name").alias("_tname"))
    return (ops.join(src, ops["from_location_id"] == src["_fid"], "left")
            .join(dst, ops["to_location_id"] == dst["_tid"], "left"))


def operation_warehouses(ops: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per (operation, warehouse of an existing endpoint)."""
    sites = _endpoint_sites(ops, locations)
    whs = F.array_distinct(F.array_compact(F.array("_fwh", "_twh")))
    return sites.select(*ops.columns, F.explode(whs).alias("warehouse_id"))


def operations_in_warehouse(ops: DataFrame, locations: DataFrame,
                            warehouse_id: int) -> DataFrame:
    """Operations with either end at a location of the warehouse, each once."""
    sites = _endpoint_sites(ops, locations)
    hit = (F.col("_fwh") == warehouse_id) | (F.col("_twh") == warehouse_id)
    return sites.where(F.coalesce(hit, F.lit(False))).select(*ops.columns)


def operation_categories(ops: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (operation, category of an existing product on its lines)."""
    cats = products.where(F.col("category_id").isNotNull()).select(
        F.col("id").alias("product_id"), "category_id")
    pairs = (lines.select("operation_id", "product_id").join(cats, "product_id")
             .select("operation_id", "category_id").distinct())
    return ops.join(pairs, ops["id"] == pairs["operation_id"]).select(*ops.columns, "category_id")


def operations_with_category(ops: DataFrame, lines: DataFrame, products: DataFrame,
                             category_id: int) -> DataFrame:
    """Operations with at least one line whose product is in the category."""
    in_cat = products.where(F.col("category_id") == category_id).select(
        F.col("id").alias("product_id"))
    hits = lines.select("operation_id", "product_id").join(in_cat, "product_id", "left_semi")
    return ops.join(hits, ops["id"] == hits["operation_id"], "left_semi")


def search_operations(ops: DataFrame, locations: DataFrame, search: str) -> DataFrame:
    """Case-insensitive literal search over reference, contacts and location names."""
    if not search:
        return ops
    sites = _endpoint_sites(ops, locations)
    hit = (contains_ci(F.col("reference_code"), search)
           | contains_ci(F.col("customer_name"), search)
           | contains_ci(F.col("supplier_name"), search)
           | contains_ci(F.col("_fname"), search)
           | contains_ci(F.col("_tname"), search))
    return sites.where(hit).select(*ops.columns)


def list_operations(ops: DataFrame, lines: DataFrame, locations: DataFrame,
                    products: DataFrame | None = None, document_type: str | None = None,
                    status: str | None = None, warehouse_id: int | None = None,
                    location_id: int | None = None, category_id: int | None = None,
                    search: str | None = None) -> DataFrame:
    """Operation headers with contact, location names, line count and signed total.

    Optional filters are AND-ed; totals always cover every line of an
    operation, also under a category filter.
    """
    ops = filter_operations(ops, document_type, status)
    if warehouse_id:
        ops = operations_in_warehouse(ops, locations, warehouse_id)
    if location_id:
        ops = operations_at_location(ops, location_id)
    if category_id and products is not None:
        ops = operations_with_category(ops, lines, products, category_id)
    if search:
        ops = search_operations(ops, locations, search)
    totals = operation_totals(ops, lines)
    sites = _endpoint_sites(ops, locations)
    joined = sites.join(totals, sites["id"] == totals["operation_id"], "left")
    return joined.select(
        "id", "operation_type", "status",
        empty_to_null(F.col("reference_code")).alias("reference_code"),
        empty_to_null(F.col("supplier_name")).alias("supplier_name"),
        empty_to_null(F.col("customer_name")).alias("customer_name"),
        contact_name(F.col("customer_name"), F.col("supplier_name")).alias("contact_name"),
        "from_location_id", "to_location_id", "scheduled_at", "validated_at", "created_at",
        F.col("_fname").alias("from_location_name"), F.col("_tname").alias("to_location_name"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("total_quantity", zero_qty()).alias("total_quantity"),
    )


def move_history(ops: DataFrame, lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Move history rows: reference, date, contact, endpoints, total, status, direction."""
    listed = list_operations(ops, lines, locations)
    dash = F.lit("-")
    return listed.select(
        "id",
        reference_label(F.col("reference_code"), F.col("id")).alias("reference"),
        F.to_date("created_at").alias("move_date"),
        F.coalesce("contact_name", dash).alias("contact"),
        F.coalesce("from_location_name", dash).alias("from_name"),
        F.coalesce("to_location_name", dash).alias("to_name"),
        "total_quantity", "status",
        F.when(F.col("operation_type") == "delivery", "out").otherwise("in").alias("direction"),
    )


def board_column(status: Column) -> Column:
    """The board column of a status; unknown text lands in draft."""
    return F.when(status.isin(*STATUSES), status).otherwise(F.lit("draft"))


def status_board(ops: DataFrame) -> DataFrame:
    """Count and newest member for each of the five status columns, empty ones included."""
    grouped = (ops.select(board_column(F.col("status")).alias("status"), "id", "created_at")
               .groupBy("status")
               .agg(F.count(F.lit(1)).alias("operation_count"),
                    F.max_by("id", F.struct("created_at", (-F.col("id")).alias("neg_id")))
                    .alias("newest_id")))
    columns = ops.sparkSession.range(1).select(
        F.explode(F.array(*(F.lit(s) for s in STATUSES))).alias("status"))
    joined = columns.join(grouped, "status", "left")
    return joined.select(
        "status", F.coalesce("operation_count", F.lit(0)).cast("bigint").alias("operation_count"),
        "newest_id",
    )
