"""Ordered stock folds with long chains split into chunks, so one hot key is not one task.

A chain is the ordered list of events of one (product, location) pair.  An
event may need stock (a delivery needs its quantity, a negative adjustment
its size) and fails when the balance before it is smaller; it is applied
when it does not fail and is not after its operation's cut-off, and then
moves the balance by its delta.  That rule is not associative, so a chain
cannot be summed in parallel directly.  But each chunk of a chain has a
threshold: the smallest opening balance at which no event of the chunk fails
(the largest "need minus the deltas applied before it").  From an opening at
or above the threshold the chunk is closed-form: nothing fails, exactly the
events up to their cut-offs apply, and the balance after each is the opening
plus the running sum.  Only chunks opened below their threshold are folded
one event at a time.

Keys with at most ``chunk_rows`` events are folded whole.  Hot keys are cut
into ``seq`` ranges of ``chunk_rows``; their per-chunk sums and thresholds
are computed in parallel (bounded windows), and a walk over the small per-key
chunk summaries resolves every closed-form chunk, stopping at the first chunk
that needs folding.  Each round folds those chunks (one per hot key, all keys
in parallel) and resumes the walk from their closing balances.

Events use the columns of ``stockroom.operators.folds``; events of a split
chain touch only their own group's location (receipts, deliveries,
adjustments).  Groups flagged ``whole`` (locations of a product that transfers
link) are folded whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.operators.folds import run_fold
from stockroom.session import materialize

_WALK = "g1 long, g2 long, chunk long, opening long, closed_form boolean"
_FAR = 9223372036854775807  # no cut-off: every line may apply


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For one key: resolve chunks in order until one is opened below its threshold."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values("chunk")
    balance = int(rows["start"].iloc[0])
    out = []
    for chunk, total, threshold in zip(rows["chunk"], rows["total"], rows["threshold"]):
        if pd.isna(threshold) or balance >= int(threshold):
            out.append((chunk, balance, True))
            balance += int(total)
        else:
            out.append((chunk, balance, False))
            break
    g1, g2 = int(rows["g1"].iloc[0]), int(rows["g2"].iloc[0])
    yield pd.DataFrame([(g1, g2, c, b, f) for c, b, f in out],
                       columns=["g1", "g2", "chunk", "opening", "closed_form"])


def _with_terms(events: DataFrame) -> DataFrame:
    """Add the opening, delta, need and applicability of each event at its own key."""
    k, q = F.col("kind"), F.col("q")
    return events.select(
        "*",
        F.coalesce(F.when(k == "out", F.col("src0")).otherwise(F.col("dst0")), F.lit(0))
        .cast("bigint").alias("_open"),
        F.when(k == "out", -q).otherwise(q).alias("_d"),
        F.when(k == "out", q).when((k == "adj") & (q < 0), -q).alias("_need"),
        (F.col("line") <= F.coalesce("cutoff", F.lit(_FAR))).alias("_ok"))


def hot_groups(events: DataFrame, chunk_rows: int) -> DataFrame | None:
    """Keys whose chains hold more than ``chunk_rows`` events, or None when there are none.

    Groups flagged ``whole`` span several locations and are never split.
    """
    if events.count() <= chunk_rows:  # read from the file's statistics
        return None
    splittable = ~F.col("whole") if "whole" in events.columns else F.lit(True)
    sizes = events.where(splittable).groupBy("g1", "g2").agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > chunk_rows).select("g1", "g2")
    return None if hot.isEmpty() else materialize(hot, "hot-groups")


def chunked_fold(events: DataFrame, chunk_rows: int = 1 << 20, hot: DataFrame | None = None) -> DataFrame:
    """The ordered fold of ``events`` (with cut-offs), splitting chains over ``chunk_rows``.

    ``hot`` may pass the result of ``hot_groups`` computed once for several
    folds of the same groups.  Returns the fold's output columns; equal to
    folding every chain whole.
    """
    if hot is None:
        hot = hot_groups(events, chunk_rows)
        if hot is None:
            return run_fold(events)
    plain = run_fold(events.join(hot, ["g1", "g2"], "left_anti"))

    earlier = (Window.partitionBy("g1", "g2", "chunk").orderBy("ord1", "ord2")
               .rowsBetween(Window.unboundedPreceding, -1))
    hot_rows = materialize(
        _with_terms(events.join(hot, ["g1", "g2"], "left_semi"))
        .withColumn("chunk", F.floor(F.col("ord1") / chunk_rows).cast("bigint"))
        .withColumn("_before", F.coalesce(
            F.sum(F.when(F.col("_ok"), F.col("_d")).otherwise(0)).over(earlier), F.lit(0))),
        "chain-chunks")
    summary = materialize(hot_rows.groupBy("g1", "g2", "chunk").agg(
        F.sum(F.when(F.col("_ok"), F.col("_d")).otherwise(0)).alias("total"),
        F.max(F.col("_need") - F.col("_before")).alias("threshold"),
        F.first("_open").alias("_key_open")), "chain-summary")
    frontier = summary.groupBy("g1", "g2").agg(
        F.min("chunk").alias("from_chunk"), F.min_by("_key_open", "chunk").alias("start"))

    walked, folded = [], []
    while True:
        todo = summary.join(frontier, ["g1", "g2"]).where(F.col("chunk") >= F.col("from_chunk"))
        step = materialize(todo.groupBy("g1", "g2").applyInPandas(_walk, _WALK), "chain-walk")
        walked.append(step.where("closed_form").drop("closed_form"))
        slow = step.where(~F.col("closed_form")).select("g1", "g2", "chunk", "opening")
        if slow.limit(1).count() == 0:
            break
        rows = hot_rows.join(slow, ["g1", "g2", "chunk"])
        # The chunk is folded from its resolved opening balance.
        chunk_events = rows.select(*[F.col("opening").alias(c) if c in ("src0", "dst0")
                                     else F.col(c) for c in events.columns])
        done = materialize(run_fold(chunk_events), "chain-fold")
        folded.append(done)
        closing = (rows.select("g1", "g2", "chunk", "op", "line", "opening", "_d")
                   .join(done.select("op", "line", "applied"), ["op", "line"])
                   .groupBy("g1", "g2", "chunk")
                   .agg(F.first("opening").alias("_o"),
                        F.sum(F.when(F.col("applied"), F.col("_d")).otherwise(0)).alias("_s")))
        frontier = closing.select("g1", "g2", (F.col("chunk") + 1).alias("from_chunk"),
                                  (F.col("_o") + F.col("_s")).alias("start"))

    result = plain
    for resolved in walked:
        rows = hot_rows.join(resolved, ["g1", "g2", "chunk"])
        after = F.col("opening") + F.col("_before") + F.col("_d")
        result = result.unionByName(rows.select(
            "g1", "g2", "op", "line", F.lit(False).alias("failed"), F.col("_ok").alias("applied"),
            F.when(F.col("_ok"), after).alias("after")))
    for done in folded:
        result = result.unionByName(done)
    return result
