"""The operations request log applied end to end, as if served one request at a time.

Serial semantics decompose into set-based steps:

* creates depend on nothing but their payload, so their ids are numbered in
  ``seq`` order up front;
* a status change is applied when its status is valid and the operation
  exists at that point of the log (stored, or created by an earlier request);
* only the first validation per operation is tried (later ones are
  'repeated'), so the status it sees is the latest applied status change
  before it, or the operation's initial status: an as-of join;
* only stock is truly order-dependent, and the tried validations that pass
  screening are posted together by the ordered fold of
  ``stockroom.operators.posting``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.ledger import ledger_legs, updated_balances
from stockroom.operators.merges import create_operations
from stockroom.operators.posting import _events, ledger_rows, needed_locations_present, settle
from stockroom.operators.stock import STATUSES
from stockroom.session import materialize


class LogResult(NamedTuple):
    outcomes: DataFrame  # seq, action, operation_id, outcome, lines_posted
    operations: DataFrame
    lines: DataFrame  # lines of created operations
    ledger: DataFrame  # new ledger rows
    balances: DataFrame


def process_operation_requests(requests: DataFrame, ops: DataFrame, lines: DataFrame,
                               balances: DataFrame, ledger: DataFrame,
                               chunk_rows: int = 1 << 20,
                               tried_before: DataFrame | None = None) -> LogResult:
    """Serve ``requests`` in arrival order.

    ``tried_before`` lists the ``operation_id`` of validations served by earlier
    runs; further validations of these operations are repeats.
    """
    created = create_operations(ops, lines, requests, stage=True)
    born = created.outcomes.where(F.col("operation_id").isNotNull()).select(
        "operation_id", F.col("seq").alias("_born"))
    new_ops = created.headers
    all_ops = ops.unionByName(new_ops)
    exists = (all_ops.select(F.col("id").alias("operation_id"), "status", "operation_type",
                             "from_location_id", "to_location_id")
              .join(born, "operation_id", "left"))

    # Status changes.
    status_reqs = requests.where(F.col("action") == "status").select(
        "seq", "operation_id", "status")
    st = status_reqs.join(exists.select("operation_id", "_born", F.lit(True).alias("_known")),
                          "operation_id", "left")
    status_outcome = (
        F.when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "invalid_status")
        .when(F.col("_known").isNull()
              | (F.col("_born").isNotNull() & (F.col("_born") > F.col("seq"))), "not_found")
        .otherwise("applied"))
    # Decisions that several results need are written once, so none of them repeats the joins.
    status_done = materialize(st.select("seq", "operation_id", "status", status_outcome.alias("outcome")), "status-changes")
    applied = status_done.where(F.col("outcome") == "applied").select(
        "operation_id", F.col("seq").alias("_sseq"), F.col("status").alias("_sstatus"))

    # Validations: the first per operation is tried, later ones are repeats.
    validations = requests.where(F.col("action") == "validate").select(
        "seq", "ts", "user_id", "operation_id")
    firsts = (validations.where(F.col("operation_id").isNotNull()).groupBy("operation_id")
              .agg(F.min("seq").alias("_first")))
    tried = validations.join(firsts, "operation_id", "left").where(
        F.col("_first").isNull() | (F.col("_first") == F.col("seq"))).drop("_first")
    if tried_before is not None:
        tried = tried.join(tried_before, "operation_id", "left_anti")
    as_of = (tried.select("seq", "operation_id").join(applied, "operation_id")
             .where(F.col("_sseq") < F.col("seq")).groupBy("seq")
             .agg(F.max_by("_sstatus", "_sseq").alias("_status_now")))
    # Only lines of operations that are tried are read again below.
    all_lines = materialize(lines.unionByName(created.lines).join(tried.select("operation_id"), "operation_id", "left_semi")
                            .dropDuplicates(["id"]), "tried-lines")
    has_lines = all_lines.select(F.col("operation_id").alias("_lop")).distinct()
    screened = (tried.join(exists, "operation_id", "left").join(as_of, "seq", "left")
                .join(has_lines, F.col("operation_id") == F.col("_lop"), "left"))
    status_now = F.coalesce("_status_now", "status")
    missing = F.col("operation_type").isNull() | (
        F.col("_born").isNotNull() & (F.col("_born") > F.col("seq")))
    screen = (F.when(missing, "not_found")
              .when(status_now == "done", "already_done")
              .when(status_now == "canceled", "canceled")
              .when(F.col("_lop").isNull(), "no_lines")
              .when(~needed_locations_present(F.col("operation_type")), "missing_location")
              .otherwise("passes"))
    screened = materialize(screened.select("seq", "ts", "user_id", "operation_id", "operation_type",
                                           "from_location_id", "to_location_id", screen.alias("outcome")), "screened")
    events = _events(screened, all_lines, balances)
    settled = settle(events, chunk_rows=chunk_rows)
    per_op = settled.groupBy("op").agg(
        F.count_if("applied").cast("int").alias("lines_posted"),
        F.max("failed").alias("_failed"))
    tried_out = materialize(screened.join(per_op, screened["operation_id"] == per_op["op"], "left").select(
        "seq", "operation_id", "ts", "user_id", "operation_type", "from_location_id",
        "to_location_id",
        F.when(F.col("outcome") != "passes", F.col("outcome"))
        .when(F.col("_failed"), "insufficient_stock").otherwise("validated").alias("outcome"),
        F.coalesce("lines_posted", F.lit(0)).cast("int").alias("lines_posted")), "tried")

    # One outcome per request.
    creates = created.outcomes.select("seq", "operation_id", "outcome",
                                      F.lit(None).cast("int").alias("lines_posted"))
    statuses = status_done.select("seq", "operation_id", "outcome",
                                  F.lit(None).cast("int").alias("lines_posted"))
    tried_rows = tried_out.select("seq", "operation_id", "outcome", "lines_posted")
    repeats = validations.join(tried.select("seq"), "seq", "left_anti").select(
        "seq", "operation_id", F.lit("repeated").alias("outcome"),
        F.lit(None).cast("int").alias("lines_posted"))
    known = creates.unionByName(statuses).unionByName(tried_rows).unionByName(repeats)
    outcomes = (requests.select("seq", "action", F.col("operation_id").alias("_req_op"))
                .join(known, "seq", "left")
                .select("seq", "action",
                        F.when(F.col("action") == "create", F.col("operation_id"))
                        .otherwise(F.col("_req_op")).alias("operation_id"),
                        F.coalesce("outcome", F.lit("unknown_action")).alias("outcome"),
                        "lines_posted"))

    # New state: statuses follow the last event (status change or successful validation).
    done = tried_out.where(F.col("outcome") == "validated").select(
        "operation_id", F.col("seq").alias("_eseq"), F.lit("done").alias("_estatus"),
        F.col("ts").alias("_vts"))
    events_by_op = applied.select("operation_id", "_sseq", "_sstatus").withColumnRenamed(
        "_sseq", "_eseq").withColumnRenamed("_sstatus", "_estatus") \
        .withColumn("_vts", F.lit(None).cast("timestamp_ntz")).unionByName(done)
    final = events_by_op.groupBy("operation_id").agg(
        F.max_by("_estatus", "_eseq").alias("_final_status"),
        F.max("_vts").alias("_validated_at"))
    ops_out = all_ops.join(final, all_ops["id"] == final["operation_id"], "left").select(*[
        F.coalesce("_final_status", "status").alias(c) if c == "status" else
        F.coalesce("_validated_at", "validated_at").alias(c) if c == "validated_at" else
        all_ops[c] for c in ops.columns])

    posted_ids = settled.where("applied").select(F.col("op").alias("operation_id"),
                                                 F.col("line").alias("line_id"))
    line_values = all_lines.select(F.col("id").alias("line_id"), "product_id", "quantity")
    posted = posted_ids.join(line_values, "line_id").join(
        tried_out.select("operation_id", "seq", "ts", "user_id", "operation_type",
                         "from_location_id", "to_location_id"), "operation_id")
    new_ledger = materialize(ledger_rows(posted, ledger), "new-entries")
    new_balances = updated_balances(balances, ledger_legs(new_ledger))
    return LogResult(outcomes, ops_out, created.lines, new_ledger, new_balances)
