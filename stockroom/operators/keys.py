"""Surrogate keys and id counters.

Consecutive numbering over an ordered table is done the distributed way:
range-partition and sort by the order, number rows inside each partition,
then add the running count of all earlier partitions.  The sorted rows are
written once, because a second sort may draw other partition limits and then
counts and positions would not fit each other.  The offsets table has one row
per partition, so broadcasting it is bounded; no step moves the data into a
single partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.session import materialize

_LOW_BITS = (1 << 33) - 1


def _numbered(df: DataFrame, order: list[Column | str], name: str, offset: Column | int) -> DataFrame:
    tagged = (materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "numbered")
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                            .alias("_before"))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, base + F.col("_before") + F.col("_idx") + 1) \
        .drop("_mid", "_part", "_idx", "_before")


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position",
                offset: Column | int = 0) -> DataFrame:
    """Add ``name`` = offset + 1, 2, ... following ``order`` (which must be total).

    ``offset`` may be a constant or a scalar column (for example a scalar
    subquery such as ``largest_id``).  An order given by column names alone (without
    NULLs) also identifies the rows: only these columns are then sorted and written,
    and every row is joined to its number.  With other orders whole rows are written.
    """
    if all(isinstance(column, str) for column in order):
        return df.join(_numbered(df.select(*order), order, name, offset), order)
    return _numbered(df, order, name, offset)


def largest_id(df: DataFrame, column: str = "id") -> Column:
    """The largest non-NULL id of ``df`` (0 when there is none) as a scalar subquery."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def assign_ids(df: DataFrame, after: DataFrame, order: list[Column | str],
               name: str = "new_id") -> DataFrame:
    """Consecutive ids after the largest id of ``after``, following ``order``."""
    return number_rows(df, order, name, largest_id(after))


def repair_missing_ids(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Give rows whose id is NULL fresh consecutive ids after the largest id.

    Rows with an id keep it; ``repaired`` tells which rows got a new one.
    """
    keep = df.where(F.col("id").isNotNull()).withColumn("repaired", F.lit(False))
    missing = df.where(F.col("id").isNull()).drop("id")
    fixed = assign_ids(missing, df, order, "id").withColumn("repaired", F.lit(True))
    return keep.unionByName(fixed)


def advance_counters(counters: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Raise each counter to at least its table's largest id; never lower it."""
    spark = counters.sparkSession
    maxima = reduce(DataFrame.unionByName, [
        df.agg(F.max("id").alias("table_max")).select(F.lit(name).alias("name"), "table_max")
        for name, df in tables.items()
    ]) if tables else spark.createDataFrame([], "name string, table_max bigint")
    joined = maxima.join(counters, "name", "full")
    return joined.select(
        "name",
        F.greatest(F.coalesce("value", F.lit(0)), F.coalesce("table_max", F.lit(0)))
        .cast("bigint").alias("value"),
    )
