"""Stock posting: screening, dry runs, validations and manual adjustments.

Posting rules per operation type (q is the line quantity):

* receipt: +q at the destination; never fails; ledger (NULL, to, q)
* delivery: needs stock(from) >= q; -q at the source; ledger (from, NULL, -q)
* internal: needs stock(from) >= q; -q at the source, +q at the destination;
  ledger (from, to, q), one row
* adjustment: needs stock(to) >= -q when q < 0; +q at the destination;
  ledger (NULL, to, q)

Validation is not atomic: lines before an operation's first failing line stay
posted and later lines are skipped.  Requests are served serially in ``seq``
order, which is what the fixed-point rounds below reproduce in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.numbers import parse_id, parse_quantity
from stockroom.functions.text import char_len, trim_ws
from stockroom.operators.chains import chunked_fold, hot_groups
from stockroom.operators.folds import cents, from_cents, run_fold
from stockroom.operators.keys import largest_id, number_rows
from stockroom.operators.ledger import ledger_legs, updated_balances
from stockroom.operators.stock import PENDING, zero_qty
from stockroom.session import materialize

NOTES = {
    "receipt": "Receipt validated",
    "delivery": "Delivery validated",
    "internal": "Internal transfer validated",
    "adjustment": "Stock adjustment validated",
}
MANUAL_NOTE = "Manual stock update from product page"


def needed_locations_present(op_type: Column) -> Column:
    """True when the locations the type needs are set (unknown types need none)."""
    to_ok = F.col("to_location_id").isNotNull()
    from_ok = F.col("from_location_id").isNotNull()
    return (F.when(op_type.isin("receipt", "adjustment"), to_ok)
            .when(op_type == "delivery", from_ok)
            .when(op_type == "internal", to_ok & from_ok)
            .otherwise(F.lit(True)))


def screen_operations(requests: DataFrame, ops: DataFrame, lines: DataFrame) -> DataFrame:
    """First reason each validation request cannot be posted, or 'passes'.

    Returns seq, operation_id, outcome plus the operation's fields used later.
    """
    has_lines = lines.select(F.col("operation_id").alias("_lop")).distinct()
    header = ops.select(F.col("id").alias("operation_id"), "operation_type", "status",
                        "from_location_id", "to_location_id", F.lit(True).alias("_found"))
    joined = (requests.select("seq", "ts", "user_id", "operation_id")
              .join(header, "operation_id", "left")
              .join(has_lines, F.col("operation_id") == F.col("_lop"), "left"))
    outcome = (F.when(F.col("_found").isNull(), "not_found")
               .when(F.col("status") == "done", "already_done")
               .when(F.col("status") == "canceled", "canceled")
               .when(F.col("_lop").isNull(), "no_lines")
               .when(~needed_locations_present(F.col("operation_type")), "missing_location")
               .otherwise("passes"))
    return joined.select("seq", "ts", "user_id", "operation_id", outcome.alias("outcome"),
                         "operation_type", "from_location_id", "to_location_id")


def check_operations(ops: DataFrame, lines: DataFrame, balances: DataFrame) -> DataFrame:
    """Dry run of each pending operation alone: stock before each line and failures."""
    pending = ops.where(F.col("status").isin(*PENDING)
                        & F.col("operation_type").isin("receipt", "delivery", "internal",
                                                       "adjustment")
                        & needed_locations_present(F.col("operation_type")))
    header = pending.select(F.col("id").alias("operation_id"), "operation_type",
                            "from_location_id", "to_location_id")
    ln = lines.select(F.col("id").alias("line_id"), "operation_id", "product_id", "quantity")
    t = F.col("operation_type")
    guard = F.when(t.isin("delivery", "internal"), F.col("from_location_id")) \
        .otherwise(F.col("to_location_id"))
    q = F.col("quantity")
    effect = (F.when(t.isin("receipt", "adjustment"), q)
              .when(t == "delivery", -q)
              .otherwise(F.when(F.col("from_location_id") == F.col("to_location_id"),
                                F.lit(0).cast("decimal(14,2)")).otherwise(-q)))
    rows = ln.join(header, "operation_id").dropDuplicates(["line_id"]).withColumn("location_id", guard)
    stored = (balances.groupBy("product_id", "location_id")
              .agg(F.sum("quantity").alias("_stored")))
    rows = rows.join(stored, ["product_id", "location_id"], "left")
    earlier = (Window.partitionBy("operation_id", "product_id").orderBy("line_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (F.coalesce("_stored", zero_qty())
              + F.coalesce(F.sum(effect).over(earlier), zero_qty())).cast("decimal(24,2)")
    rows = rows.withColumn("available_before", before)
    fails = (F.when(t.isin("delivery", "internal"), F.col("available_before") < q)
             .when(t == "adjustment", (q < 0) & (F.col("available_before") < -q))
             .otherwise(F.lit(False)))
    rows = rows.withColumn("would_fail", fails)
    first = F.min(F.when(F.col("would_fail"), F.col("line_id"))).over(
        Window.partitionBy("operation_id"))
    return rows.select("line_id", "operation_id", "product_id", "location_id",
                       "available_before", "would_fail",
                       (F.col("would_fail") & (F.col("line_id") == first)).alias("first_failure"))


@dataclass
class Posting:
    """Results of posting a batch of validation requests.

    New tables are worked out when they are asked for, so a report of outcomes numbers no ledger rows.
    """

    outcomes: DataFrame  # seq, operation_id, outcome, lines_posted
    posted_lines: DataFrame  # one row per posted line with its ledger values
    validated: DataFrame  # outcomes with the request's ts
    stored_ledger: DataFrame
    stored_balances: DataFrame
    stored_operations: DataFrame

    @cached_property
    def ledger(self) -> DataFrame:
        """New ledger rows."""
        return ledger_rows(self.posted_lines, self.stored_ledger)

    @cached_property
    def balances(self) -> DataFrame:
        """The new stock_balances."""
        return updated_balances(self.stored_balances, ledger_legs(self.ledger))

    @cached_property
    def operations(self) -> DataFrame:
        """The operations table with validated ones set to done."""
        return mark_validated(self.stored_operations, self.validated)

    @property
    def changed_balances(self) -> DataFrame:
        """The rows of stock_balances that are new or changed."""
        moved = ledger_legs(self.ledger)
        pair = ["product_id", "location_id"]
        return updated_balances(self.stored_balances.join(moved.select(*pair), pair, "left_semi"), moved)

    @property
    def changed_operations(self) -> DataFrame:
        """The operations that are newly done."""
        done = self.validated.where(F.col("outcome") == "validated").select(F.col("operation_id").alias("id"))
        return mark_validated(self.stored_operations.join(done, "id", "left_semi"), self.validated)


def _first_requests(requests: DataFrame) -> DataFrame:
    """The lowest-seq validation request per operation."""
    valid = requests.where((F.col("action") == "validate") & F.col("operation_id").isNotNull())
    return (valid.groupBy("operation_id")
            .agg(F.min_by(F.struct("seq", "ts", "user_id"), "seq").alias("r"))
            .select("operation_id", "r.seq", "r.ts", "r.user_id"))


def _label(pairs: pd.DataFrame) -> pd.DataFrame:
    """The smallest location that each location of a product reaches over its transfers."""
    keys, products = np.unique(pairs["product_id"], return_inverse=True)
    sites, ends = np.unique(pairs[["src", "dst"]], return_inverse=True)
    nodes, ends = np.unique(products[:, None] * len(sites) + ends.reshape(-1, 2), return_inverse=True)
    ends = ends.reshape(-1, 2)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = label[ends].min(axis=1)
        np.minimum.at(label, ends[:, 0], least)
        np.minimum.at(label, ends[:, 1], least)
        label = label[label]
    return pd.DataFrame({"product_id": keys[nodes // len(sites)], "location_id": sites[nodes % len(sites)],
                         "linked": sites[nodes[label] % len(sites)]})


def _label_products(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label the products of a sorted partition; the last product of a batch may go on in the next."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch])
        over = (rest["product_id"] != rest["product_id"].iloc[-1]).to_numpy()
        if over.any():
            yield _label(rest[over])
            rest = rest[~over]
    if rest is not None:
        yield _label(rest)


def linked_locations(moves: DataFrame) -> DataFrame:
    """(product_id, location_id, linked) for the locations between which ``moves`` (product_id, src, dst) shift stock.

    Locations that are linked, directly or over others, share ``linked``.  A product has at most
    as many pairs as there are pairs of locations, so each is labelled in one task.
    """
    pairs = moves.select("product_id", "src", "dst").distinct()
    return (pairs.repartition("product_id").sortWithinPartitions("product_id")
            .mapInPandas(_label_products, "product_id long, location_id long, linked long"))


def _events(screened: DataFrame, lines: DataFrame, balances: DataFrame, transfers: bool = True) -> DataFrame:
    """Fold events for the lines of requests that pass screening.

    Events are grouped by product and location.  Where ``transfers`` link locations of a
    product, those locations form one group (``whole``); its other locations stay apart.
    """
    # An operation of an unknown type moves no stock.
    ok = screened.where((F.col("outcome") == "passes") & F.col("operation_type").isin(*NOTES))
    ln = lines.select(F.col("id").alias("line"), "operation_id", "product_id", "quantity")
    ev = ok.join(ln, "operation_id").dropDuplicates(["line"])
    t = F.col("operation_type")
    kind = (F.when(t == "receipt", "in").when(t == "delivery", "out")
            .when(t == "internal", "move").otherwise("adj"))
    src = F.when(t.isin("delivery", "internal"), F.col("from_location_id"))
    dst = F.when(t.isin("receipt", "internal", "adjustment"), F.col("to_location_id"))
    ev = ev.select("seq", "operation_id", "line", "product_id", kind.alias("kind"),
                   src.alias("src"), dst.alias("dst"), F.coalesce(src, dst).alias("location_id"),
                   cents("quantity").alias("q"))
    if transfers:
        ev = materialize(ev, "lines")
        ev = ev.join(linked_locations(ev.where("kind = 'move'")), ["product_id", "location_id"], "left")
    else:
        ev = ev.withColumn("linked", F.lit(None).cast("bigint"))
    stored = (balances.groupBy("product_id", "location_id")
              .agg(cents(F.sum("quantity")).alias("b")))
    s = stored.select("product_id", F.col("location_id").alias("src"), F.col("b").alias("src0"))
    d = stored.select("product_id", F.col("location_id").alias("dst"), F.col("b").alias("dst0"))
    ev = ev.join(s, ["product_id", "src"], "left").join(d, ["product_id", "dst"], "left")
    return ev.select(F.col("product_id").alias("g1"), F.coalesce("linked", "location_id").alias("g2"),
                     F.col("seq").alias("ord1"), F.col("line").alias("ord2"),
                     F.col("operation_id").alias("op"), "line", "kind", "src", "dst", "q", "src0", "dst0",
                     F.col("linked").isNotNull().alias("whole"))


def settle(events: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Run the fold until every operation's cut-off (first failing line) is stable.

    Round r folds the events with the cut-offs found in round r - 1; a line
    after its operation's cut-off is tested but not applied.  The earliest
    wrong decision in (seq, line) order is corrected in every round, so the
    rounds end at the serial result.

    A group's fold depends only on the cut-offs of the operations in it, so
    after the first round only groups holding an operation whose cut-off
    changed are folded again; the other groups keep their results.  Results
    are checkpointed each round.  With ``chunk_rows`` (events that each touch
    one location), long chains are split as in ``stockroom.operators.chains``.
    """
    events = materialize(events)
    hot = hot_groups(events, chunk_rows) if chunk_rows else None
    fold = (lambda e: chunked_fold(e, chunk_rows, hot)) if hot is not None else run_fold
    spark = events.sparkSession
    cut = spark.createDataFrame([], "op long, cutoff long")
    result = materialize(fold(events.join(cut, "op", "left")))
    while True:
        # Written, because it is small and read several times below.
        found = result.where("failed").groupBy("op").agg(F.min("line").alias("_found"))
        cut = materialize(found.join(cut, "op", "full").select(
            "op", F.col("_found").alias("cutoff"), (~F.col("_found").eqNullSafe(F.col("cutoff"))).alias("changed")), "cut-offs")
        changed, cut = cut.where("changed").select("op"), cut.where("cutoff is not null").select("op", "cutoff")
        if changed.isEmpty():
            return result.join(cut, "op", "left")
        groups = events.join(changed, "op", "left_semi").select("g1", "g2").distinct()
        again = fold(events.join(groups, ["g1", "g2"], "left_semi").join(cut, "op", "left"))
        kept = result.join(groups, ["g1", "g2"], "left_anti")
        result = materialize(kept.unionByName(again))


def post_validations(requests: DataFrame, ops: DataFrame, lines: DataFrame,
                     balances: DataFrame, ledger: DataFrame,
                     types: tuple[str, ...] | None = None,
                     chunk_rows: int = 1 << 20) -> Posting:
    """Post the first validation request per operation, in seq order.

    With ``types`` only operations of those types are posted and reported;
    without, every request is reported, unknown operations as 'not_found'.
    """
    first = _first_requests(requests)
    screened = screen_operations(first, ops, lines)
    if types:
        screened = screened.where(F.col("operation_type").isin(*types))
    events = _events(screened, lines, balances, transfers=types is None or "internal" in types)
    if types is not None and set(types) <= {"receipt"}:
        settled = events.select("op", "line", F.lit(False).alias("failed"),
                                F.lit(True).alias("applied"),
                                F.lit(None).cast("bigint").alias("cutoff"))
    else:
        settled = settle(events, chunk_rows=chunk_rows)
    per_op = settled.groupBy("op").agg(
        F.count_if("applied").cast("int").alias("lines_posted"),
        F.max("failed").alias("_failed"))
    outcomes = (screened.join(per_op, screened["operation_id"] == per_op["op"], "left")
                .select("seq", "operation_id",
                        F.when(F.col("outcome") != "passes", F.col("outcome"))
                        .when(F.col("_failed"), "insufficient_stock")
                        .otherwise("validated").alias("outcome"),
                        F.coalesce("lines_posted", F.lit(0)).cast("int").alias("lines_posted"),
                        "ts", "user_id", "operation_type", "from_location_id",
                        "to_location_id"))
    applied = settled.where("applied").select(F.col("op").alias("operation_id"),
                                              F.col("line").alias("line_id"))
    ln = lines.select(F.col("id").alias("line_id"), "product_id", "quantity")
    posted = applied.join(ln, "line_id").dropDuplicates(["line_id"]).join(
        outcomes.select("operation_id", "seq", "ts", "user_id", "operation_type",
                        "from_location_id", "to_location_id"), "operation_id")
    return Posting(outcomes.select("seq", "operation_id", "outcome", "lines_posted"),
                   posted, outcomes, ledger, balances, ops)


def ledger_rows(posted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger entries for posted lines, with new ids in (seq, line) order."""
    t, q = F.col("operation_type"), F.col("quantity")
    rows = posted.select(
        "seq", "line_id", "operation_id", "product_id", F.col("operation_type").alias("move_type"),
        F.when(t.isin("delivery", "internal"), F.col("from_location_id"))
        .alias("from_location_id"),
        F.when(t != "delivery", F.col("to_location_id")).alias("to_location_id"),
        F.when(t == "delivery", -q).otherwise(q).cast("decimal(14,2)").alias("quantity"),
        F.element_at(F.create_map(*[F.lit(x) for kv in NOTES.items() for x in kv]), t)
        .alias("notes"),
        F.col("user_id").alias("created_by"), F.col("ts").alias("created_at"))
    numbered = number_rows(rows, [F.col("seq"), F.col("line_id")], "id", largest_id(ledger))
    return numbered.select("id", "operation_id", "product_id", "move_type", "from_location_id",
                           "to_location_id", "quantity", "notes", "created_by", "created_at")


def mark_validated(ops: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set status 'done' and validated_at on operations whose validation succeeded."""
    done = outcomes.where(F.col("outcome") == "validated").select(
        F.col("operation_id").alias("_vid"), F.col("ts").alias("_vts"))
    joined = ops.join(done, ops["id"] == done["_vid"], "left")
    return joined.select(*[
        F.when(F.col("_vid").isNotNull(), F.lit("done")).otherwise(F.col("status")).alias(c)
        if c == "status" else
        F.when(F.col("_vid").isNotNull(), F.col("_vts")).otherwise(F.col("validated_at")).alias(c)
        if c == "validated_at" else F.col(c)
        for c in ops.columns])


def parse_adjustment_requests(requests: DataFrame, products: DataFrame,
                              locations: DataFrame) -> DataFrame:
    """Parsed adjustment requests with their static outcome (NULL when still open)."""
    loc_ok = parse_id(F.col("location_id"))
    delta = parse_quantity(F.col("delta"))
    parsed = requests.select(
        "seq", "ts", "user_id", parse_id(F.col("product_id")).alias("product_id"),
        loc_ok.alias("location_id"), delta.alias("delta"),
        (char_len(F.col("notes")) <= 200).alias("_notes_ok"),
        trim_ws(F.col("notes")).alias("notes"))
    prods = products.select(F.col("id").alias("_pid")).distinct()
    locs = locations.select(F.col("id").alias("_lid")).distinct()
    joined = (parsed.join(prods, parsed["product_id"] == prods["_pid"], "left")
              .join(locs, parsed["location_id"] == locs["_lid"], "left"))
    outcome = (F.when(F.col("location_id").isNull() | F.col("delta").isNull()
                      | ~F.col("_notes_ok"), "invalid_payload")
               .when(F.col("delta") == 0, "zero_delta")
               .when(F.col("_pid").isNull(), "product_not_found")
               .when(F.col("_lid").isNull(), "location_not_found"))
    return joined.select("seq", "ts", "user_id", "product_id", "location_id", "delta", "notes",
                         outcome.alias("outcome"))


@dataclass
class Adjustments:
    """Results of manual adjustments; new tables are worked out when they are asked for."""

    decided: DataFrame  # every request with its outcome, current_quantity, ts, user_id and notes
    stored_ledger: DataFrame
    stored_balances: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """One row per request."""
        return self.decided.select("seq", "outcome", "product_id", "location_id", "delta", "current_quantity")

    @property
    def accepted(self) -> DataFrame:
        return self.decided.where(F.col("outcome") == "accepted")

    @cached_property
    def ledger(self) -> DataFrame:
        """New ledger rows."""
        rows = self.accepted.select(
            "seq", F.lit(None).cast("bigint").alias("operation_id"), "product_id",
            F.lit("adjustment").alias("move_type"), F.lit(None).cast("bigint").alias("from_location_id"),
            F.col("location_id").alias("to_location_id"), F.col("delta").alias("quantity"),
            F.coalesce(F.nullif(F.col("notes"), F.lit("")), F.lit(MANUAL_NOTE)).alias("notes"),
            F.col("user_id").alias("created_by"), F.col("ts").alias("created_at"))
        return number_rows(rows, [F.col("seq")], "id", largest_id(self.stored_ledger)) \
            .select("id", "operation_id", "product_id", "move_type", "from_location_id",
                    "to_location_id", "quantity", "notes", "created_by", "created_at")

    @cached_property
    def balances(self) -> DataFrame:
        """The new stock_balances."""
        return updated_balances(self.stored_balances, self.accepted.select(
            "product_id", "location_id", F.col("delta").alias("quantity"), F.col("ts").alias("created_at")))


def adjust_stock(requests: DataFrame, products: DataFrame, locations: DataFrame,
                 balances: DataFrame, ledger: DataFrame,
                 chunk_rows: int = 1 << 20) -> Adjustments:
    """Apply manual adjustments in seq order; only 'below_zero' depends on order.

    The guard runs per (product, location) chain; chains longer than
    ``chunk_rows`` are split into chunks (``stockroom.operators.chains``).
    """
    parsed = parse_adjustment_requests(requests, products, locations)
    open_rows = parsed.where(F.col("outcome").isNull())
    stored = (balances.groupBy("product_id", "location_id")
              .agg(cents(F.sum("quantity")).alias("dst0")))
    ev = open_rows.join(stored, ["product_id", "location_id"], "left").select(
        F.col("product_id").alias("g1"), F.col("location_id").alias("g2"),
        F.col("seq").alias("ord1"), F.col("seq").alias("ord2"), F.col("seq").alias("op"),
        F.col("seq").alias("line"), F.lit(None).cast("bigint").alias("cutoff"),
        F.lit("adj").alias("kind"),
        F.lit(None).cast("bigint").alias("src"), F.col("location_id").alias("dst"),
        cents("delta").alias("q"), F.lit(None).cast("bigint").alias("src0"), "dst0")
    folded = chunked_fold(ev, chunk_rows).select(F.col("op").alias("_seq"), "applied", "after")
    joined = parsed.join(folded, parsed["seq"] == folded["_seq"], "left")
    outcome = F.coalesce(F.col("outcome"),
                         F.when(F.col("applied"), "accepted").otherwise("below_zero"))
    decided = joined.select(
        "seq", outcome.alias("outcome"), "product_id", "location_id", "delta",
        F.when(F.col("applied"), from_cents("after")).alias("current_quantity"),
        "ts", "user_id", "notes")
    return Adjustments(decided, ledger, balances)
