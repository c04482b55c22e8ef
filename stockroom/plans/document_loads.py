"""Loads of operation documents: creation, idempotent import, status changes, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from stockroom.operators import merges
from stockroom.plans.quality_reports import OPERATION_ISSUES_SQL
from stockroom.sources.documents import read_documents
from stockroom.sources.schemas import OPERATION_LINES, OPERATIONS
from stockroom.sources.tables import Tables

OPERATION_DOCUMENT = StructType(
    [field for field in OPERATIONS.fields if field.name != "created_by"]
    + [StructField("lines", ArrayType(StructType(
        [OPERATION_LINES[name] for name in ("id", "product_id", "quantity")])))])


def run_document_load(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load JSON operation documents and return them, each with its lines by ascending id.

    Headers and lines are written under ``out`` as two tables, and documents that
    do not parse beside them with their raw text; a rerun replaces all three.
    """
    docs, rejected = read_documents(spark, folder, OPERATION_DOCUMENT)
    docs = docs.withColumn("lines", F.array_sort("lines"))
    lines = docs.select(F.col("id").alias("operation_id"), F.explode("lines").alias("line"))
    for name, df in (("operations", docs.drop("lines")), ("rejected", rejected),
                     ("operation_lines", lines.select("line.id", "operation_id", "line.product_id", "line.quantity"))):
        df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return docs


def set_operation_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return merges.set_operation_status(t.operations, t.operation_requests).outcomes


SET_OPERATION_STATUS_SQL = """
SELECT r.seq, r.operation_id,
  CASE WHEN r.status IS NULL
         OR r.status NOT IN ('draft', 'waiting', 'ready', 'done', 'canceled')
         THEN 'invalid_status'
       WHEN NOT EXISTS (SELECT 1 FROM operations o WHERE o.id = r.operation_id)
         THEN 'not_found'
       ELSE 'applied' END AS outcome,
  r.status
FROM operation_requests r WHERE r.action = 'status'
"""


def create_operations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return merges.create_operations(t.operations, t.operation_lines,
                                    t.operation_requests).outcomes


CREATE_OPERATIONS_SQL = f"""
WITH r AS (SELECT seq, len({OPERATION_ISSUES_SQL}) = 0 AS ok,
                  CAST(coalesce(len(lines), 0) AS INTEGER) AS n
           FROM operation_requests WHERE action = 'create'),
v AS (SELECT seq, (SELECT coalesce(max(id), 0) FROM operations)
                    + row_number() OVER (ORDER BY seq) AS oid FROM r WHERE ok)
SELECT r.seq, CASE WHEN r.ok THEN 'created' ELSE 'invalid_payload' END AS outcome,
       v.oid AS operation_id, r.n AS line_count
FROM r LEFT JOIN v ON v.seq = r.seq
"""


def import_operations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return merges.import_operations(t.operations, t.operation_lines,
                                    t.operation_requests).outcomes


IMPORT_OPERATIONS_SQL = """
WITH d AS (SELECT seq, reference_code, lines FROM operation_requests WHERE action = 'create'),
f AS (SELECT * FROM d
      WHERE NOT EXISTS (SELECT 1 FROM operations o
                        WHERE o.reference_code IS NOT DISTINCT FROM d.reference_code)
      QUALIFY row_number() OVER (PARTITION BY reference_code ORDER BY seq) = 1),
n AS (SELECT seq, (SELECT coalesce(max(id), 0) FROM operations)
                    + row_number() OVER (ORDER BY seq) AS oid FROM f)
SELECT d.seq, CASE WHEN n.oid IS NULL THEN 'skipped' ELSE 'imported' END AS outcome,
       n.oid AS operation_id,
       CAST(CASE WHEN n.oid IS NULL THEN 0 ELSE coalesce(len(d.lines), 0) END AS INTEGER)
         AS line_count
FROM d LEFT JOIN n ON n.seq = d.seq
"""


def entries_by_reference(t: Tables) -> DataFrame:
    """Ledger entries of operations with a reference code, identified by that code.

    Codes are resolved per operation, of which there are fewer than entries.  Copies of an entry stay.
    """
    ops = (t.operations.select(F.col("id").alias("_oid"), "reference_code")
           .join(merges.lowest_operations(t.operations), "reference_code"))
    return (t.stock_ledger.withColumnRenamed("operation_id", "_source").join(ops, F.col("_source") == F.col("_oid"))
            .select(F.col("id").alias("source_id"), "reference_code", "operation_id", "move_type",
                    "product_id", "from_location_id", "to_location_id", "quantity",
                    "notes", "created_by", "created_at"))


def backfill_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Re-add ledger entries by reference code; entries come from the ledger itself."""
    t = Tables(spark, root)
    return merges.backfill_ledger(t.stock_ledger, t.operations, entries_by_reference(t)).outcomes


BACKFILL_LEDGER_SQL = """
WITH u AS (SELECT DISTINCT * FROM stock_ledger),
e AS (SELECT u.id AS source_id, o.reference_code, u.move_type, u.product_id, u.notes
      FROM u JOIN operations o ON o.id = u.operation_id WHERE o.reference_code IS NOT NULL),
r AS (SELECT e.*, (SELECT min(o2.id) FROM operations o2
                   WHERE o2.reference_code = e.reference_code) AS rop FROM e),
x AS (SELECT r.*, EXISTS (SELECT 1 FROM stock_ledger l
                          WHERE l.operation_id IS NOT DISTINCT FROM r.rop
                            AND l.move_type IS NOT DISTINCT FROM r.move_type
                            AND l.product_id IS NOT DISTINCT FROM r.product_id
                            AND l.notes IS NOT DISTINCT FROM r.notes) AS ex FROM r),
f AS (SELECT rop, move_type, product_id, notes, min(source_id) AS first_id
      FROM x WHERE NOT ex GROUP BY ALL)
SELECT x.source_id, x.rop AS operation_id,
  CASE WHEN NOT x.ex AND x.source_id IN (SELECT first_id FROM f) THEN 'added'
       ELSE 'exists' END AS outcome
FROM x
"""
