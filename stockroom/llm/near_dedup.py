"""Near duplicates by an inverted join over MinHash signature coordinates.

Texts are linked when their sets of word shingles have a Jaccard similarity of at
least ``percent``.  Every set is reduced to ``COORDINATES`` minimum hashes and is
posted under each (coordinate, value) pair.  Two sets of the wanted similarity
share at least ``MATCHES`` pairs but for a chance of about 1 in 30,000 right at
the limit (far less above it), which gives two ways to leave work out without
losing a link:

* prefix: a set posts only its rarest shared pairs, as many as are needed for two
  sets with ``MATCHES`` common pairs to meet.  Sets with fewer shared pairs can
  have no partner and drop out at once, and so do almost all clean texts.
* skip: sets that meet in some list, directly or through others, form one
  neighbourhood, in which each is compared once instead of once per list.  Sets
  already connected by confirmed links are skipped, so a group of n copies takes
  about n comparisons.

A neighbourhood too large for one task is dealt into blocks, and every pair of
blocks is compared in a task of bounded size.  Pairs with ``MATCHES`` equal
coordinates are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.links import components
from stockroom.llm.text_arrays import LOWER, flat_text, gather, mix, spaced_words, text_slices, word_runs
from stockroom.session import marked_rows, materialize, materialize_alone, row_marks, with_row_keys

COORDINATES = 64
MATCHES = 38
BLOCK_ROWS = 2_048
BLOCK_SHINGLES = 2_000_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z."""
    data, offsets = flat_text(part["text"])
    words, bounds = spaced_words(LOWER[data], offsets)
    for run in word_runs(words, bounds, size):
        run = np.sort(run)
        yield run[np.append(True, run[1:] != run[:-1])] if len(run) else run


def signature(shingles: np.ndarray) -> np.ndarray:
    """The upper halves of the smallest value of each hash function over a set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for first in range(0, len(shingles), 4096):
        values = shingles[first:first + 4096, None] * _FACTORS
        np.minimum(least, values.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lists(values: list[np.ndarray], kind: np.dtype) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, kind), *values])))


def _sign(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = list(shingle_sets(part, size))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(found) for found in sets], pa.int64()),
                 pa.array([hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets], pa.binary()),
                 _lists([signature(found) if len(found) else np.empty(0, np.int32) for found in sets],
                        np.dtype(np.int32))],
                names=["doc_id", "n_shingles", "set_key", "coords"])


def _full_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], _lists([found.view(np.int64) for found in shingle_sets(part, size)],
                                        np.dtype(np.int64))], names=["id", "shingles"])


def linked_rows(sides: np.ndarray, coords: np.ndarray, shingles: np.ndarray, bounds: np.ndarray,
                percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar rows of one group; row i has ``shingles[bounds[i]:bounds[i + 1]]``.

    Rows of one side other than 0 are compared elsewhere.
    """
    count = len(sides)
    labels = np.arange(count)
    sizes = np.diff(bounds)
    found = None
    for row in range(count - 1):
        apart = labels[row + 1:] != labels[row]
        if sides[row]:
            apart &= sides[row + 1:] != sides[row]
        other = np.flatnonzero(apart) + row + 1
        other = other[(coords[other] == coords[row]).sum(axis=1) >= MATCHES]
        if not len(other):
            continue
        if found is None:
            # Rows by shingle, to count what a row has in common with every other at once.
            _, found, holders = np.unique(shingles, return_inverse=True, return_counts=True)
            rows = np.repeat(np.arange(count), sizes)[np.argsort(found, kind="stable")]
            begins = np.cumsum(holders) - holders
        own = found[bounds[row]:bounds[row + 1]]
        common = np.bincount(gather(rows, begins[own], holders[own]), minlength=count)[other]
        similar = other[100 * common >= percent * (sizes[row] + sizes[other] - common)]
        for label, first in zip(*np.unique(labels[similar], return_index=True)):
            yield row, similar[first]
            labels[labels == label] = labels[row]


def _links(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each run of rows that have the same ``task``."""
    rest: list[pa.RecordBatch] = []

    def within(table: pa.Table) -> pa.RecordBatch:
        rows = table.combine_chunks().to_batches()[0]
        ids = rows["id"].to_numpy()
        shingles, bounds = rows["shingles"], rows["shingles"].offsets.to_numpy()
        pairs = list(linked_rows(rows["side"].to_numpy(), rows["coords"].flatten().to_numpy().reshape(-1, COORDINATES),
                                 shingles.flatten().to_numpy(), bounds - bounds[0], percent))
        left, right = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids[list(left)]), pa.array(ids[list(right)])], names=["a", "b"])

    for batch in batches:
        task = batch["task"].to_numpy()
        if not len(task):
            continue
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(task)]
        if rest and rest[0]["task"][0].as_py() != task[0]:
            yield within(pa.Table.from_batches(rest))
            rest = []
        for first, last in zip(cuts[:-1], cuts[1:]):
            rest.append(batch.slice(first, last - first))
            if last < len(task):
                if len(rest) > 1 or last - first > 1:
                    yield within(pa.Table.from_batches(rest))
                rest = []
    if rest:
        yield within(pa.Table.from_batches(rest))


def group_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included; ``kept`` marks that document.  Texts shorter than a shingle are
    one shingle as a whole.  NULL, empty and blank texts have no shingles and are
    linked with nothing.  An empty table gives an empty result, and other columns
    of ``docs`` are ignored.
    """
    return _grouped(docs, shingle_words, percent, lambda texts, ids: texts.join(ids, "doc_id", "left_semi"))


def _grouped(docs: DataFrame, shingle_words: int, percent: int,
             only: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The result of ``group_near_copies``; ``only`` gives the texts whose doc_id is in a table."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(
        lambda batches: _sign(batches, shingle_words),
        "doc_id bigint, n_shingles bigint, set_key binary, coords array<int>"), "signatures")
    filled = signed.where("n_shingles > 0")
    # Equal sets form one class; its smallest document stands for it from here on.
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("id"))
    single = materialize(filled.join(classes, (filled["doc_id"] == classes["id"])).select("id", "coords"), "classes")

    postings = single.select("id", F.posexplode("coords").alias("place", "value"))
    lists = (postings.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
             .where("n > 1"))
    # A set posts its rarest shared pairs; the sets of one list are tied to the first of them.
    shared = F.array_sort(F.collect_list(F.struct("n", "place", "value", "first")))
    ties = materialize(
        postings.join(lists, ["place", "value"]).groupBy("id").agg(shared.alias("shared"))
        .where(F.size("shared") >= MATCHES)
        .select("id", F.explode(F.array_distinct(F.transform(
            F.slice("shared", F.lit(1), F.size("shared") - (MATCHES - 1)), lambda entry: entry["first"]))).alias("first")),
        "ties")
    near = materialize(components(ties.select(F.col("id").alias("a"), F.col("first").alias("b"))), "neighbourhoods")
    near = near.withColumnRenamed("component_id", "near_id")
    sets = materialize(
        only(texts, near.select(F.col("id").alias("doc_id"))).mapInArrow(
            lambda batches: _full_sets(batches, shingle_words), "id bigint, shingles array<bigint>")
        .join(near, "id"), "shingles")

    rows = sets.groupBy("near_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("shingles")).alias("held"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("held") / BLOCK_SHINGLES)).cast("int")
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    dealt = (sets.join(rows.select("near_id", blocks.alias("blocks")), "near_id").join(single, "id")
             .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("near_id", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "id",
                     F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1)
                     .otherwise(2).alias("side"), "coords", "shingles"))
    found = components(dealt.repartition("task").sortWithinPartitions("task").mapInArrow(
        lambda batches: _links(batches, percent), "a bigint, b bigint"))
    members = classes.join(found, "id", "left").select(
        "set_key", F.coalesce("component_id", "id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(members, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Of each group of near copies the row with the smallest doc_id (NULL last) stays,
    and one row only where several share it.
    """
    rows, key = with_row_keys(docs)
    ids = rows.select(F.col(key).alias("row"), F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")

    def kept() -> DataFrame:
        groups = _grouped(rows.select(F.col(key).alias("doc_id"), "text"), shingle_words, percent,
                          lambda texts, found: marked_rows(texts, "doc_id", materialize(row_marks(found), "candidates")))
        return row_marks(groups.join(ids, groups["doc_id"] == ids["row"]).groupBy("component_id")
                         .agg(F.min(order)["row"].alias("row")).select("row"))

    return marked_rows(rows, key, materialize_alone(kept, "kept")).select(*docs.columns)
