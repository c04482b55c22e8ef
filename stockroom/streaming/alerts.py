"""Low-stock alerts raised while ledger rows stream in.

An alert arises when an entry takes the stock of a product at a location from above the
product's reorder level to that level or below.  Balances go from one micro-batch to the next as
changes; within a micro-batch they are running totals, so a busy product is no single task.
Copies of an entry are dropped by its id, however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.ledger import ledger_legs
from stockroom.operators.movements import running_total
from stockroom.session import materialize
from stockroom.sources.streams import read_batches, read_stream
from stockroom.streaming.carried import CarriedSums

SLOT_IDS = 100_000


def crossings(legs: DataFrame, opening: DataFrame, products: DataFrame) -> DataFrame:
    """Alerts among ``legs``, taken in order of their ids, on top of the ``opening`` balances."""
    pair = CarriedSums.KEYS
    levels = products.select(F.col("id").alias("product_id"), "reorder_level")
    slot = F.floor(F.col("id") / SLOT_IDS)
    known = running_total(legs, pair, slot, ["id"], "quantity", "_moved").join(levels, "product_id")
    after = F.col("_moved") + F.coalesce("_opening", F.lit(0))
    return (known.join(opening.select(*pair, F.col("quantity").alias("_opening")), pair, "left")
            .withColumn("_after", after.cast("decimal(24,2)"))
            .where("_after <= reorder_level and _after - quantity > reorder_level")
            .select(F.col("id").alias("ledger_id"), *pair, F.col("_after").alias("quantity"), "reorder_level"))


def _batch_sink(out_dir: str, products: DataFrame, merge_every: int):
    def write(df: DataFrame, batch_id: int) -> None:
        carried = CarriedSums(df.sparkSession, f"{out_dir}/balances", merge_every)
        legs = materialize(ledger_legs(df), "ledger-legs")
        alerts = crossings(legs, carried.before(batch_id), products)
        alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
        carried.add(batch_id, legs)

    return write


def start_alert_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, products: DataFrame,
                       glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True, merge_every: int = 50) -> StreamingQuery:
    """Start the stream; restarting with the same checkpoint neither loses nor repeats an alert."""
    moves = (read_stream(spark, folder, "stock_ledger", glob, max_files_per_trigger).dropDuplicates(["id"])
             .where("not (move_type = 'internal' and from_location_id <=> to_location_id)"))
    writer = (moves.writeStream.foreachBatch(_batch_sink(out_dir, products, merge_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return read_batches(spark, f"{out_dir}/alerts").drop("batch_id")
