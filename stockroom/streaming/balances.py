"""Running stock balances while ledger rows stream in.

Replayed copies are removed with streaming de-duplication on the ledger id;
no watermark applies because a copy may arrive any time later, so the id
state never expires (use the RocksDB state store at scale).  Each micro-batch
emits the balances it changed (update mode) into its own batch folder, for
those who follow the changes; all current balances are read from the stream's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.ledger import ledger_legs
from stockroom.sources.streams import batch_writer, read_stream


def running_balances(ledger_stream: DataFrame) -> DataFrame:
    """Streaming balance per (product, location) implied by the ledger rows seen so far."""
    unique = ledger_stream.dropDuplicates(["id"])
    return (ledger_legs(unique).groupBy("product_id", "location_id")
            .agg(F.sum("quantity").alias("quantity")))


def start_balance_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; restarting with the same checkpoint resumes where it stopped."""
    stream = read_stream(spark, folder, "stock_ledger", glob, max_files_per_trigger)
    writer = (running_balances(stream).writeStream.outputMode("update")
              .foreachBatch(batch_writer(sink)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_balances(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The balance of every pair, read from the state that the stream's checkpoint holds.

    Its size is that of the balances, however many batches the stream has written.
    """
    totals = (spark.read.format("state-metadata").load(checkpoint)
              .where(F.col("operatorName") == "stateStoreSave").first()["operatorId"])
    state = spark.read.format("statestore").option("operatorId", totals).load(checkpoint)
    return state.select("key.product_id", "key.location_id", F.col("value.sum").alias("quantity"))
