"""Ordered, guarded stock folds over sorted partitions.

A stock guard ("is there enough stock at the source?") depends on every
earlier decision for the same product and location, so it cannot be a plain
running sum: a rejected line must not move stock.  But between two rejected
lines it is one.  A run of lines is therefore summed up at once as if all of
them passed, the first line of every group that lacks stock is rejected, its
quantity is taken out of the sums behind it, and only what follows is looked
at again.  All groups of a batch go through this side by side in arrays, so
the work is counted in rejections of the busiest group, not in lines.

Events are hash-partitioned by the group key and sorted by (group key, order).
Balances are kept only for the group that runs on into the next batch, so
memory stays bounded by one batch however large a group is.

Quantities travel as integer hundredths (BIGINT), so the fold is exact.

Event columns (all BIGINT except ``kind``):
  ``g1``, ``g2``    group key: a product and what tells its groups apart
  ``ord1``, ``ord2`` order inside the group (request seq, line id)
  ``op``, ``line``   operation and line ids; ``cutoff`` the operation's first
                     failing line from the previous round (NULL: none)
  ``kind``           'in' (no guard, +q at dst), 'out' (guard and -q at src),
                     'move' (guard at src, -q at src, +q at dst),
                     'adj' (guard when q < 0, +q at dst)
  ``src``, ``dst``, ``q``, ``src0``, ``dst0`` (opening balances)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLD_OUTPUT = "g1 long, g2 long, op long, line long, failed boolean, applied boolean, after long"
RUN_LINES = 512

_FAR = 9223372036854775807  # no cut-off: every line may apply
_NOWHERE = -9223372036854775808  # no second location, or no guard


def settle_run(group: np.ndarray, place: np.ndarray, other: np.ndarray, need: np.ndarray, amount: np.ndarray,
               balances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which lines lack stock, and the balance each one finds; ``balances`` is brought up to date.

    Lines are in order; ``group`` rises.  Each adds ``amount`` to the balance at ``place`` and takes it
    from ``other`` (-1: nowhere) if the balance at ``place`` is at least ``need``.  No place has two groups.
    """
    moved = np.flatnonzero(other >= 0)
    places = np.append(place, other[moved])
    amounts = np.append(amount, -amount[moved])
    order = np.lexsort((np.append(np.arange(len(place)), moved), places))
    sums = np.cumsum(amounts[order]) - amounts[order]
    first = np.append(True, places[order][1:] != places[order][:-1])
    sums -= np.repeat(sums[first], np.diff(np.append(np.flatnonzero(first), len(order))))
    before = np.empty(len(order), dtype=np.int64)
    before[order] = sums  # if every line passes
    found, failed = np.empty(len(place), dtype=np.int64), np.zeros(len(place), dtype=bool)
    left = np.arange(len(place))
    stop = np.full(group[-1] + 1, _FAR)
    while len(left):
        have = before[left] + balances[place[left]]
        short = left[have < need[left]]
        fails, at = np.unique(group[short], return_index=True)
        at = short[at]
        stop[:] = _FAR
        stop[fails] = at
        decided = left <= stop[group[left]]
        found[left[decided]] = have[decided]
        failed[at] = True
        balances[place[at]] -= amount[at]
        both = at[other[at] >= 0]
        balances[other[both]] += amount[both]
        left = left[~decided]
    np.add.at(balances, places, amounts)
    return failed, found


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, held = None, {}
    for batch in batches:
        if not len(batch):
            continue
        row = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names}
        new = np.append(True, (row["g1"][1:] != row["g1"][:-1]) | (row["g2"][1:] != row["g2"][:-1]))
        group = np.cumsum(new) - 1
        moves = np.flatnonzero(row["other"] != _NOWHERE)
        # One slot for every location of every group, with its balance.
        sites, site = np.unique(np.append(row["place"], row["other"][moves]), return_inverse=True)
        slots, first, slot = np.unique(np.append(group, group[moves]) * len(sites) + site, return_index=True, return_inverse=True)
        balances = np.append(row["opening"], row["other_opening"][moves])[first]
        own = sites[slots % len(sites)]
        if (row["g1"][0], row["g2"][0]) == key:
            for at in np.flatnonzero(slots < len(sites)):
                balances[at] = held.get(own[at], balances[at])
        else:
            held = {}
        place, other = slot[:len(batch)], np.full(len(batch), -1)
        other[moves] = slot[len(batch):]

        failed, found = np.empty(len(batch), dtype=bool), np.empty(len(batch), dtype=np.int64)
        run = (np.arange(len(batch)) - np.flatnonzero(new)[group]) // RUN_LINES
        order = np.argsort(run, kind="stable")
        for lines in np.split(order, np.flatnonzero(np.diff(run[order])) + 1):
            failed[lines], found[lines] = settle_run(group[lines], place[lines], other[lines], row["need"][lines],
                                                     row["amount"][lines], balances)
        if group[-1]:
            held = {}
        key = (row["g1"][-1], row["g2"][-1])
        last = slots // len(sites) == group[-1]
        held |= dict(zip(own[last], balances[last]))
        applied = ~failed & row["allowed"]
        yield pa.RecordBatch.from_arrays(
            [batch["g1"], batch["g2"], batch["op"], batch["line"], pa.array(failed), pa.array(applied),
             pa.array(found + row["amount"], mask=~applied)],
            names=["g1", "g2", "op", "line", "failed", "applied", "after"])


def run_fold(events: DataFrame) -> DataFrame:
    """Apply the ordered fold to events that carry a ``cutoff`` column.

    ``after`` is the balance that a line leaves at the location it guards or fills (NULL: not applied).
    """
    kind, q = F.col("kind"), F.col("q")
    takes, allowed = kind.isin("out", "move"), F.col("line") <= F.coalesce("cutoff", F.lit(_FAR))
    # NULLs are filled here so every column reaches numpy as an exact int64.
    filled = events.select(
        "g1", "g2", "ord1", "ord2", "op", "line", allowed.alias("allowed"),
        F.coalesce(F.when(takes, F.col("src")).otherwise(F.col("dst")), F.lit(-1)).cast("bigint").alias("place"),
        F.coalesce(F.when(kind == "move", F.col("dst")), F.lit(_NOWHERE)).cast("bigint").alias("other"),
        F.when(takes, q).when((kind == "adj") & (q < 0), -q).otherwise(F.lit(_NOWHERE)).alias("need"),
        F.when(~allowed, 0).when(takes, -q).otherwise(q).cast("bigint").alias("amount"),
        F.coalesce(F.when(takes, F.col("src0")).otherwise(F.col("dst0")), F.lit(0)).cast("bigint").alias("opening"),
        F.coalesce("dst0", F.lit(0)).cast("bigint").alias("other_opening"))
    arranged = (filled.repartition("g1", "g2")
                .sortWithinPartitions("g1", "g2", "ord1", "ord2"))
    return arranged.mapInArrow(_fold, FOLD_OUTPUT)


def cents(c) -> F.Column:
    """DECIMAL quantity as integer hundredths."""
    return (F.col(c) * 100).cast("bigint") if isinstance(c, str) else (c * 100).cast("bigint")


def from_cents(c: str, scale: str = "decimal(24,2)") -> F.Column:
    return (F.col(c).cast("decimal(24,0)") / 100).cast(scale)
