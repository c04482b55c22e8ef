"""JSON documents in and out.

Documents are parsed with an explicit schema in PERMISSIVE mode: a field
that is missing becomes NULL like an explicit null, fields outside the schema
(such as a store-specific ``_id``) are dropped, and a line that is not valid
JSON is kept apart with its raw text instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockroom.sources.schemas import SCHEMAS

CORRUPT = "_corrupt_record"


def read_documents(spark: SparkSession, path: str, entity: str | StructType) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of JSON-lines documents for one table or of a schema of their own.

    Lines are read as text and parsed with ``from_json``, so ``rejected`` can
    hold the raw text of every line that did not parse.
    """
    fields = (SCHEMAS[entity] if isinstance(entity, str) else entity).fields
    schema = StructType(fields + [StructField(CORRUPT, StringType(), True)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = (spark.read.text(path).where(F.trim("value") != "")
              .select(F.from_json("value", schema, options).alias("d")).select("d.*"))
    rows = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejected = parsed.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return rows, rejected


# Microsecond timestamps, so an export reads back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def export_json(df: DataFrame, path: str) -> None:
    """Write a report as JSON lines, keeping null fields and nested lists.

    The write replaces the whole folder, so a rerun replaces the export.
    """
    (df.write.mode("overwrite").option("ignoreNullFields", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path))
