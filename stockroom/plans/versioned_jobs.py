"""Jobs that publish several tables together as one snapshot version.

The request log job applies every request that no job has served yet to
the newest committed version and commits the next one; a rerun after a stop
resumes from the newest complete version and never applies a request twice.
The validation stream does the same per micro-batch: each reads the newest
version and commits the next together with its batch number, so a replayed
batch that was committed is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators import posting, request_log
from stockroom.session import materialize, scratch_path
from stockroom.sources.snapshots import SERVED, SnapshotStore
from stockroom.sources.streams import read_batches, read_stream, table_pattern
from stockroom.sources.tables import scan_table

STATE_TABLES = ["categories", "warehouses", "locations", "products", "stock_balances",
                "operations", "operation_lines", "stock_ledger", "users"]
LOG = "operation_requests"


def open_requests(store: SnapshotStore, version: int, log: str, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests of a log that no job has served up to ``version``, and operations whose validation was tried."""
    served = store.served(version, log)
    tried = requests.sparkSession.createDataFrame([], "operation_id bigint")
    if log == LOG:
        tried = (requests.where(F.col("action") == "validate").join(served, "seq", "left_semi")
                 .select("operation_id").distinct())
    return requests.join(served, "seq", "left_anti"), tried


def run_request_log(spark: SparkSession, root: str, base: str) -> int | None:
    """Apply the part of ``root``'s operations request log that no job has served.

    Returns the committed version, or None when nothing was left to apply.
    """
    store = SnapshotStore(spark, base)
    store.start_from(root, STATE_TABLES)
    version, _ = store.latest()
    requests, tried = open_requests(store, version, LOG, scan_table(spark, root, LOG))
    if requests.isEmpty():
        return None
    t = store.tables(version)
    result = request_log.process_operation_requests(
        requests, t.operations, t.operation_lines, t.stock_balances, t.stock_ledger, tried_before=tried)
    new = version + 1
    paths = store.paths(version)
    for name, table in (("operations", result.operations), ("stock_balances", result.balances)):
        store.replace(paths, new, name, table)
    for name, table in (("operation_lines", result.lines), ("stock_ledger", result.ledger)):
        paths[name] = paths[name] + [store.write_table(new, name, table)]
    outcomes = f"{store.base}/outcomes/version={new}"
    result.outcomes.write.mode("overwrite").parquet(outcomes)
    paths["report_operation_requests"] = [outcomes]
    paths[SERVED] = paths.get(SERVED, []) + [store.write_served(new, {LOG: requests})]
    store.commit(new, {LOG: -1}, paths)
    return new


def changed_operations(store: SnapshotStore, version: int) -> DataFrame:
    """Operations that a version created, changed or posted, against the version before.

    Returns operation_id, is_new, old_status, new_status, validated_at, line_count and
    entries_added.  Added ledger rows are those of the files that only the new version has.
    """
    before, after = store.tables(version - 1), store.tables(version)
    old, new = store.paths(version - 1)["stock_ledger"], store.paths(version)["stock_ledger"]
    added = [path for path in new if path not in old]
    entries = (store.spark.read.parquet(*added) if added else after.stock_ledger.limit(0)).where(
        "operation_id is not null").groupBy("operation_id").agg(F.count(F.lit(1)).alias("entries_added"))
    stored = before.operations.select(F.col("id").alias("operation_id"), F.lit(False).alias("is_new"),
                                      F.col("status").alias("old_status"), F.col("validated_at").alias("_validated"))
    found = (after.operations.select(F.col("id").alias("operation_id"), F.col("status").alias("new_status"), "validated_at")
             .join(stored, "operation_id", "left").join(entries, "operation_id", "left")
             .where(F.col("is_new").isNull() | F.col("entries_added").isNotNull()
                    | ~F.col("new_status").eqNullSafe(F.col("old_status"))
                    | ~F.col("validated_at").eqNullSafe(F.col("_validated"))))
    lines = (after.operation_lines.join(found.select("operation_id"), "operation_id", "left_semi")
             .select("operation_id", "id").distinct().groupBy("operation_id").agg(F.count(F.lit(1)).alias("line_count")))
    count = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("line_count", "entries_added")]
    return found.join(lines, "operation_id", "left").select(
        "operation_id", F.coalesce("is_new", F.lit(True)).alias("is_new"), "old_status", "new_status", "validated_at", *count)


def publish_operation_log(spark: SparkSession, root: str) -> DataFrame:
    """Publish the whole operations request log as a new version and report every operation that it changed."""
    store = SnapshotStore(spark, scratch_path(spark, "operation-log"))
    version = run_request_log(spark, root, store.base)
    if version is None:
        return changed_operations(store, 0).limit(0)
    return changed_operations(store, version)


def _validation_batch(store: SnapshotStore, base: str, stream: str, merge_after: int):
    def write(df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.applied(stream):
            return
        version, _ = store.latest()
        t = store.tables(version)
        validations, tried = open_requests(store, version, LOG, df.where(F.col("action") == "validate"))
        validations = materialize(validations.join(tried, "operation_id", "left_anti"), "validations")
        result = posting.post_validations(validations, t.operations, t.operation_lines,
                                          t.stock_balances, t.stock_ledger)
        tried = result.outcomes.select("seq")
        repeats = validations.join(tried, "seq", "left_anti").select(
            "seq", "operation_id", F.lit("repeated").alias("outcome"),
            F.lit(None).cast("int").alias("lines_posted"))
        result.outcomes.unionByName(repeats).write.mode("overwrite").parquet(
            f"{base}/outcomes/batch_id={version}")
        new = version + 1
        paths = store.paths(version)
        store.change(paths, new, "operations", result.changed_operations, merge_after)
        store.change(paths, new, "stock_balances", result.changed_balances, merge_after)
        paths["stock_ledger"] = paths["stock_ledger"] + [
            store.write_table(new, "stock_ledger", result.ledger)]
        paths[SERVED] = paths.get(SERVED, []) + [store.write_served(new, {LOG: validations})]
        store.commit(new, {stream: batch_id}, paths)

    return write


def start_validation_stream(spark: SparkSession, folder: str, root: str, base: str,
                            checkpoint: str, glob: str | None = None,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, merge_after: int = 20) -> StreamingQuery:
    """Post validation requests per micro-batch against the latest snapshot.

    A micro-batch writes the operations and balances that it changed, not the whole tables.
    """
    store = SnapshotStore(spark, base)
    store.start_from(root, STATE_TABLES)
    stream = read_stream(spark, folder, "operation_requests", glob, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_validation_batch(store, base, f"stream {checkpoint}", merge_after))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_validate_operations(spark: SparkSession, root: str) -> DataFrame:
    """Validation requests streamed from ``root``; outcomes with their micro-batch id."""
    run = scratch_path(spark, "stream-validate")
    query = start_validation_stream(spark, table_pattern(root, LOG), root, f"{run}/store", f"{run}/checkpoint")
    query.awaitTermination()
    return read_batches(spark, f"{run}/store/outcomes")


def process_operation_requests(spark: SparkSession, root: str) -> DataFrame:
    """The whole request log applied and published as a new version; one outcome per request."""
    store = SnapshotStore(spark, scratch_path(spark, "request-log"))
    version = run_request_log(spark, root, store.base)
    if version is None:
        return spark.createDataFrame(
            [], "seq bigint, action string, operation_id bigint, outcome string, lines_posted int")
    return spark.read.parquet(*store.paths(version)["report_operation_requests"])
