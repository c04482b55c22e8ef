"""Reports over stock operations and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import operations as ops_ops
from stockroom.sources.tables import Tables

# Parameters of the fixed report views below.
FILTER_TYPE, FILTER_STATUS = "delivery", "ready"
AT_LOCATION = 1
IN_WAREHOUSE = 1
WITH_CATEGORY = 3
SEARCH_TEXT = "norvik"

_LINES_UNIQUE = "(SELECT DISTINCT id, operation_id, product_id, quantity FROM operation_lines)"


def list_operations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops_ops.list_operations(t.operations, t.operation_lines, t.locations)


LIST_OPERATIONS_SQL = f"""
SELECT o.id, o.operation_type, o.status,
       nullif(o.reference_code, '') AS reference_code,
       nullif(o.supplier_name, '') AS supplier_name,
       nullif(o.customer_name, '') AS customer_name,
       coalesce(nullif(o.customer_name, ''), nullif(o.supplier_name, '')) AS contact_name,
       o.from_location_id, o.to_location_id, o.scheduled_at, o.validated_at, o.created_at,
       lf.name AS from_location_name, lt.name AS to_location_name,
       (SELECT count(*) FROM {_LINES_UNIQUE} l WHERE l.operation_id = o.id) AS line_count,
       CAST(coalesce((SELECT sum(quantity) FROM {_LINES_UNIQUE} l
                      WHERE l.operation_id = o.id), 0) AS DECIMAL(24,2)) AS total_quantity
FROM operations o
LEFT JOIN locations lf ON lf.id = o.from_location_id
LEFT JOIN locations lt ON lt.id = o.to_location_id
"""


def operation_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops_ops.operation_totals(t.operations, t.operation_lines)


OPERATION_TOTALS_SQL = f"""
SELECT o.id AS operation_id, count(l.id) AS line_count,
       CAST(coalesce(sum(l.quantity), 0) AS DECIMAL(24,2)) AS total_quantity
FROM operations o LEFT JOIN {_LINES_UNIQUE} l ON l.operation_id = o.id
GROUP BY o.id
"""


def status_board(spark: SparkSession, root: str) -> DataFrame:
    return ops_ops.status_board(Tables(spark, root).operations)


STATUS_BOARD_SQL = """
WITH cols(status) AS (VALUES ('draft'), ('waiting'), ('ready'), ('done'), ('canceled')),
o AS (
  SELECT CASE WHEN status IN ('draft','waiting','ready','done','canceled') THEN status
              ELSE 'draft' END AS col, id, created_at
  FROM operations
)
SELECT c.status,
       (SELECT count(*) FROM o WHERE o.col = c.status) AS operation_count,
       (SELECT id FROM o WHERE o.col = c.status ORDER BY created_at DESC, id LIMIT 1)
         AS newest_id
FROM cols c
"""


def nest_operation_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops_ops.nest_operation_lines(t.operations, t.operation_lines).select("id", "lines")


NEST_OPERATION_LINES_SQL = f"""
SELECT o.id,
       coalesce((SELECT list(struct_pack(id := l.id, product_id := l.product_id,
                                         quantity := l.quantity) ORDER BY l.id)
                 FROM {_LINES_UNIQUE} l WHERE l.operation_id = o.id), []) AS lines
FROM operations o
"""


def export_operation_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every operation (without created_by) with its nested lines, ready for JSON export."""
    t = Tables(spark, root)
    return ops_ops.nest_operation_lines(t.operations, t.operation_lines).drop("created_by")


EXPORT_OPERATION_DOCUMENTS_SQL = f"""
SELECT o.id, o.operation_type, o.status, o.reference_code, o.supplier_name,
       o.customer_name, o.from_location_id, o.to_location_id, o.scheduled_at,
       o.validated_at, o.created_at,
       coalesce((SELECT list(struct_pack(id := l.id, product_id := l.product_id,
                                         quantity := l.quantity) ORDER BY l.id)
                 FROM {_LINES_UNIQUE} l WHERE l.operation_id = o.id), []) AS lines
FROM operations o
"""


def filter_operations(spark: SparkSession, root: str) -> DataFrame:
    ops = Tables(spark, root).operations
    return ops_ops.filter_operations(ops, FILTER_TYPE, FILTER_STATUS).select("id", "created_at")


FILTER_OPERATIONS_SQL = f"""
SELECT id, created_at FROM operations
WHERE operation_type = '{FILTER_TYPE}' AND status = '{FILTER_STATUS}'
"""


def operations_at_location(spark: SparkSession, root: str) -> DataFrame:
    ops = Tables(spark, root).operations
    return ops_ops.operations_at_location(ops, AT_LOCATION).select("id", "operation_type")


OPERATIONS_AT_LOCATION_SQL = f"""
SELECT id, operation_type FROM operations
WHERE from_location_id = {AT_LOCATION} OR to_location_id = {AT_LOCATION}
"""


def operations_in_warehouse(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (ops_ops.operations_in_warehouse(t.operations, t.locations, IN_WAREHOUSE)
            .select("id", "operation_type"))


OPERATIONS_IN_WAREHOUSE_SQL = f"""
SELECT id, operation_type FROM operations o
WHERE EXISTS (SELECT 1 FROM locations l WHERE l.warehouse_id = {IN_WAREHOUSE}
              AND (l.id = o.from_location_id OR l.id = o.to_location_id))
"""


def operations_with_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (ops_ops.operations_with_category(t.operations, t.operation_lines, t.products,
                                             WITH_CATEGORY)
            .select("id", "status"))


OPERATIONS_WITH_CATEGORY_SQL = f"""
SELECT id, status FROM operations o
WHERE EXISTS (SELECT 1 FROM operation_lines l JOIN products p ON p.id = l.product_id
              WHERE l.operation_id = o.id AND p.category_id = {WITH_CATEGORY})
"""


def search_operations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops_ops.search_operations(t.operations, t.locations, SEARCH_TEXT).select("id")


SEARCH_OPERATIONS_SQL = f"""
SELECT o.id FROM operations o
LEFT JOIN locations lf ON lf.id = o.from_location_id
LEFT JOIN locations lt ON lt.id = o.to_location_id
WHERE contains(lower(coalesce(o.reference_code, '')), '{SEARCH_TEXT}')
   OR contains(lower(coalesce(o.customer_name, '')), '{SEARCH_TEXT}')
   OR contains(lower(coalesce(o.supplier_name, '')), '{SEARCH_TEXT}')
   OR contains(lower(coalesce(lf.name, '')), '{SEARCH_TEXT}')
   OR contains(lower(coalesce(lt.name, '')), '{SEARCH_TEXT}')
"""


def recent_operations(spark: SparkSession, root: str) -> DataFrame:
    return ops_ops.recent_operations(Tables(spark, root).operations)


RECENT_OPERATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position,
       id, operation_type, status,
       coalesce(nullif(reference_code, ''), 'OP-' || id) AS reference, created_at
FROM operations ORDER BY created_at DESC, id LIMIT 10
"""


def move_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops_ops.move_history(t.operations, t.operation_lines, t.locations)


MOVE_HISTORY_SQL = f"""
SELECT o.id, coalesce(nullif(o.reference_code, ''), 'OP-' || o.id) AS reference,
       CAST(o.created_at AS DATE) AS move_date,
       coalesce(nullif(o.customer_name, ''), nullif(o.supplier_name, ''), '-') AS contact,
       coalesce(lf.name, '-') AS from_name, coalesce(lt.name, '-') AS to_name,
       CAST(coalesce((SELECT sum(quantity) FROM {_LINES_UNIQUE} l
                      WHERE l.operation_id = o.id), 0) AS DECIMAL(24,2)) AS total_quantity,
       o.status,
       CASE WHEN o.operation_type = 'delivery' THEN 'out' ELSE 'in' END AS direction
FROM operations o
LEFT JOIN locations lf ON lf.id = o.from_location_id
LEFT JOIN locations lt ON lt.id = o.to_location_id
"""

