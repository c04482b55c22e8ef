"""Manual stock adjustments applied as they stream in.

Every micro-batch runs through the batch operator, on the stored balances plus what earlier
micro-batches changed.  So the result equals the batch job once every row is read, and a product
and location with very many requests is split into chunks there, whatever the size of a
micro-batch.  A batch writes only its outcomes, ledger rows and changed balances.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.posting import adjust_stock
from stockroom.session import materialize
from stockroom.sources.streams import read_batches, read_stream
from stockroom.streaming.carried import CarriedSums


def _batch_sink(out_dir: str, products: DataFrame, locations: DataFrame, balances: DataFrame, ledger: DataFrame,
                merge_every: int):
    """foreachBatch function: outcomes, ledger rows, balance changes and the last ledger id of one batch.

    Each output of a batch is overwritten when the batch is replayed.  Ledger ids go on from
    the batch before, those of the first batch from the stored ledger.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        carried = CarriedSums(spark, f"{out_dir}/balances", merge_every)
        pair = [*CarriedSums.KEYS, "quantity"]
        current = balances.select(*pair).unionByName(carried.before(batch_id))
        last = spark.read.parquet(f"{out_dir}/last_ids/batch={batch_id - 1}") if batch_id else ledger.select("id")
        result = adjust_stock(materialize(df, "adjustments"), products, locations, current, last)
        result = replace(result, decided=materialize(result.decided, "adjusted"))
        result.outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes/batch_id={batch_id}")
        entries = f"{out_dir}/ledger/batch_id={batch_id}"
        result.ledger.write.mode("overwrite").parquet(entries)
        carried.add(batch_id, result.accepted.select(*CarriedSums.KEYS, F.col("delta").alias("quantity")))
        (last.select("id").unionByName(spark.read.parquet(entries).select("id")).agg(F.max("id").alias("id"))
         .write.mode("overwrite").parquet(f"{out_dir}/last_ids/batch={batch_id}"))

    return write


def start_adjustment_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                            products: DataFrame, locations: DataFrame, balances: DataFrame,
                            ledger: DataFrame, glob: str | None = None,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, merge_every: int = 50) -> StreamingQuery:
    """Start the stream; restarting with the same checkpoint neither loses nor repeats."""
    stream = read_stream(spark, folder, "adjustment_requests", glob, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(_batch_sink(out_dir, products, locations, balances, ledger, merge_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def adjustment_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outcomes written so far, one row per request."""
    return read_batches(spark, f"{out_dir}/outcomes").select(
        "seq", "outcome", "product_id", "location_id", "delta", "current_quantity")
