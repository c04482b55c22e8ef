"""Sums that micro-batches hand on: each batch writes only what it changes.

The sums before a batch are a base plus the signed changes of the batches since.  Every
``merge_every`` batches the changes are merged into a new base, so a batch never reads more than
that many small tables, however long the stream has run.  Each file belongs to one batch
and is overwritten when that batch is replayed, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CarriedSums:
    """Quantities per product and location, carried from batch to batch under ``path``."""

    SCHEMA = "product_id bigint, location_id bigint, quantity decimal(24,2)"
    KEYS = ["product_id", "location_id"]

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge_every = merge_every

    def before(self, batch_id: int) -> DataFrame:
        """The sums of all batches before ``batch_id``."""
        merged = batch_id // self.merge_every * self.merge_every
        paths = [f"{self.path}/base/before={merged}"] if merged else []
        paths += [f"{self.path}/changes/batch={batch}" for batch in range(merged, batch_id)]
        if not paths:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self._summed(self.spark.read.schema(self.SCHEMA).parquet(*paths))

    def add(self, batch_id: int, changes: DataFrame) -> None:
        """Write what a batch changes (``KEYS`` and quantity), and the next base when it is due."""
        self._summed(changes).write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        following = batch_id + 1
        if following % self.merge_every == 0:
            earlier = self.before(batch_id)
            latest = self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/changes/batch={batch_id}")
            self._summed(earlier.unionByName(latest)).write.mode("overwrite").parquet(f"{self.path}/base/before={following}")

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.KEYS).agg(F.sum("quantity").cast("decimal(24,2)").alias("quantity"))
