"""Typed Parquet scans of the inventory tables.

Every scan uses the declared schema (no inference), so column pruning and
predicate pushdown reach the Parquet reader and a drifted file fails loudly
instead of changing types downstream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockroom.sources.schemas import SCHEMAS

#: Tables of which a version may store changed rows only, with the columns that identify a row.
CHANGE_KEYS = {"operations": ["id"], "stock_balances": ["product_id", "location_id"]}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table with its explicit schema, optionally projected."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def scan_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read one table stored as several Parquet files or folders."""
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def with_changed_rows(rows: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the newest of the ``changed`` rows (by ``_version``) in place of those with equal keys."""
    newest = (changed.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "_version").alias("_row"))
              .select("_row.*"))
    return rows.join(newest.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(newest)


class Tables:
    """Lazy bundle of the tables under one folder, one DataFrame per table.

    Nothing is read until a DataFrame is used; each attribute is a plain scan
    so Catalyst prunes columns and pushes filters for every query.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 paths: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root
        self.paths = paths or {}

    def scan(self, name: str) -> DataFrame:
        if name in self.paths:
            rows = scan_paths(self.spark, name, self.paths[name])
            changed = self.paths.get(f"changed_{name}")
            if not changed:
                return rows
            schema = StructType([*SCHEMAS[name].fields, StructField("_version", LongType())])
            return with_changed_rows(rows, self.spark.read.schema(schema).parquet(*changed), CHANGE_KEYS[name])
        return scan_table(self.spark, self.root, name)

    @cached_property
    def categories(self) -> DataFrame:
        return self.scan("categories")

    @cached_property
    def warehouses(self) -> DataFrame:
        return self.scan("warehouses")

    @cached_property
    def locations(self) -> DataFrame:
        return self.scan("locations")

    @cached_property
    def products(self) -> DataFrame:
        return self.scan("products")

    @cached_property
    def stock_balances(self) -> DataFrame:
        return self.scan("stock_balances")

    @cached_property
    def operations(self) -> DataFrame:
        return self.scan("operations")

    @cached_property
    def operation_lines(self) -> DataFrame:
        return self.scan("operation_lines")

    @cached_property
    def stock_ledger(self) -> DataFrame:
        return self.scan("stock_ledger")

    @cached_property
    def users(self) -> DataFrame:
        return self.scan("users")

    @cached_property
    def catalog_requests(self) -> DataFrame:
        return self.scan("catalog_requests")

    @cached_property
    def adjustment_requests(self) -> DataFrame:
        return self.scan("adjustment_requests")

    @cached_property
    def operation_requests(self) -> DataFrame:
        return self.scan("operation_requests")


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a table folder; the ledger is partitioned by month.

    The rows are cast to the table's declared schema first, so an append can
    never change the stored types.
    """
    schema = SCHEMAS[name]
    rows = df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
    writer = rows.write.mode("append")
    if name == "stock_ledger":
        rows = rows.withColumn("month", F.to_date(F.date_trunc("month", F.col("created_at"))))
        writer = rows.write.mode("append").partitionBy("month")
    writer.parquet(table_path(root, name))
