"""Page views under filters: dashboard, operations list, ledger report and catalogue.

The operators take any combination of filters; the reports here set all of
them.  Lists come newest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import catalog, ledger, operations
from stockroom.operators.dashboard import dashboard_scope
from stockroom.plans.catalog_reports import PRODUCT_CATALOG_SQL
from stockroom.plans.ledger_reports import LEDGER_HISTORY_SQL
from stockroom.plans.operation_reports import LIST_OPERATIONS_SQL
from stockroom.sources.tables import Tables

TYPE, WAREHOUSE, LOCATION, CATEGORY = "delivery", 1, 1, 3
OPERATION_SEARCH, PRODUCT_SEARCH = "tra", "st"

_IN_CATEGORY = f"(SELECT id FROM products WHERE category_id = {CATEGORY})"


def _operation_scope_sql(status: str) -> str:
    return f"""
SELECT * FROM operations o
WHERE operation_type = '{TYPE}' AND status = '{status}'
  AND (from_location_id = {LOCATION} OR to_location_id = {LOCATION})
  AND EXISTS (SELECT 1 FROM locations l WHERE l.warehouse_id = {WAREHOUSE}
              AND (l.id = o.from_location_id OR l.id = o.to_location_id))
  AND EXISTS (SELECT 1 FROM operation_lines n WHERE n.operation_id = o.id AND n.product_id IN {_IN_CATEGORY})
"""


def dashboard_scoped(spark: SparkSession, root: str) -> DataFrame:
    """KPIs and recent operations of one warehouse, location, category, type and status."""
    t = Tables(spark, root)
    kpis, recent, reorder = dashboard_scope(
        t.products, t.stock_balances, t.locations, t.operations, t.operation_lines, WAREHOUSE, LOCATION, CATEGORY,
        TYPE, "ready")
    fields = ("id", "operation_type", "status", "reference", "created_at")
    newest = F.transform(F.array_sort(F.collect_list(F.struct("position", *fields))),
                         lambda row: F.struct(*(row[name].alias(name) for name in fields)))
    return kpis.select("*", reorder.agg(F.count(F.lit(1))).scalar().alias("reorder_items"),
                       recent.agg(newest).scalar().alias("recent_operations"))


DASHBOARD_SCOPED_SQL = f"""
WITH b AS (SELECT * FROM stock_balances WHERE location_id = {LOCATION}
           AND location_id IN (SELECT id FROM locations WHERE warehouse_id = {WAREHOUSE})),
s AS (
  SELECT p.id, p.reorder_level AS lvl, coalesce(sum(b.quantity), 0) AS total,
         coalesce(bool_or(b.quantity <= p.reorder_level), false) AS any_low
  FROM products p LEFT JOIN b ON b.product_id = p.id WHERE p.category_id = {CATEGORY} GROUP BY p.id, p.reorder_level
),
o AS ({_operation_scope_sql('ready')}),
r AS (SELECT * FROM o ORDER BY created_at DESC, id LIMIT 10)
SELECT count(*) FILTER (WHERE total > 0) AS total_products_in_stock,
       count(*) FILTER (WHERE (total > 0 AND total <= lvl) OR any_low) AS low_stock_items,
       count(*) FILTER (WHERE total <= 0) AS out_of_stock_items,
       (SELECT count(*) FROM o WHERE operation_type = 'receipt') AS pending_receipts,
       (SELECT count(*) FROM o WHERE operation_type = 'delivery') AS pending_deliveries,
       (SELECT count(*) FROM o WHERE operation_type = 'internal') AS internal_transfers_scheduled,
       count(*) FILTER (WHERE total <= lvl OR any_low) AS reorder_items,
       (SELECT coalesce(list(struct_pack(
          id := id, operation_type := operation_type, status := status,
          reference := coalesce(nullif(reference_code, ''), 'OP-' || id), created_at := created_at)
          ORDER BY created_at DESC, id), []) FROM r) AS recent_operations
FROM s
"""


def operations_list_filtered(spark: SparkSession, root: str) -> DataFrame:
    """The operations list under every filter at once."""
    t = Tables(spark, root)
    return operations.list_operations(
        t.operations, t.operation_lines, t.locations, t.products, TYPE, "done", WAREHOUSE, LOCATION, CATEGORY,
        OPERATION_SEARCH).orderBy(F.desc("created_at"), "id")


OPERATIONS_LIST_FILTERED_SQL = f"""
SELECT * FROM ({LIST_OPERATIONS_SQL})
WHERE id IN (SELECT id FROM ({_operation_scope_sql('done')}))
  AND (contains(lower(coalesce(reference_code, '')), '{OPERATION_SEARCH}')
    OR contains(lower(coalesce(customer_name, '')), '{OPERATION_SEARCH}')
    OR contains(lower(coalesce(supplier_name, '')), '{OPERATION_SEARCH}')
    OR contains(lower(coalesce(from_location_name, '')), '{OPERATION_SEARCH}')
    OR contains(lower(coalesce(to_location_name, '')), '{OPERATION_SEARCH}'))
"""


def ledger_report_filtered(spark: SparkSession, root: str) -> DataFrame:
    """The ledger report over the whole history under every filter."""
    t = Tables(spark, root)
    return ledger.ledger_history(t.stock_ledger, t.products, t.categories, t.locations, TYPE, LOCATION, CATEGORY) \
        .orderBy(F.desc("created_at"), "id")


LEDGER_REPORT_FILTERED_SQL = f"""
SELECT * FROM ({LEDGER_HISTORY_SQL})
WHERE id IN (SELECT id FROM stock_ledger
             WHERE move_type = '{TYPE}' AND (from_location_id = {LOCATION} OR to_location_id = {LOCATION})
               AND product_id IN {_IN_CATEGORY})
"""


def product_catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue restricted by a search text and a category."""
    t = Tables(spark, root)
    newest = t.products.select("id", F.col("created_at").alias("_created"))
    return (catalog.product_catalog(t.products, t.categories, t.stock_balances, PRODUCT_SEARCH, CATEGORY)
            .join(newest, "id").orderBy(F.desc("_created"), "id").drop("_created"))


PRODUCT_CATALOG_SEARCH_SQL = f"""
SELECT * FROM ({PRODUCT_CATALOG_SQL})
WHERE category_id = {CATEGORY} AND (contains(lower(name), '{PRODUCT_SEARCH}') OR contains(lower(sku), '{PRODUCT_SEARCH}'))
"""
