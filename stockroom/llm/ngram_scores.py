"""Stupid-backoff scores of documents under the bigram counts of their own corpus.

The score of a word w after v is ``count(v w) / count(v)`` where the bigram occurs
at least twice, else ``BACKOFF`` times the share of w.  A document's score is the
mean of the logarithms over its words.

Every count is the true one.  The counts of frequent words (a share above
``1 / LEAST_PART``, so at most that many) are sent to every task.  All other words are
partitioned by hash, each occurrence with its two neighbours: a partition then holds
all occurrences of a rare word and so all bigrams that it is part of, and counts both.
Bigrams of two frequent words are partitioned by their own hash.

The sum is split accordingly.  Frequent words are scored as if they backed off, where
the text lies; the partitions return what rare words add and what the bigrams found
twice or more change in each document's sum.  Words travel packed, one row for those of
a slice of texts in a partition, and the changes go back packed to the same slice: what
is moved is bounded by the number of words at every size.

A bigram too frequent for one partition is not partitioned.  Only two words that are
that frequent themselves can form one, so these bigrams are counted beforehand with
a combined count per task and scored where the text lies; there are at most
``LEAST_BIGRAM_PART`` of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import LOWER, flat_text, mix, spaced_words, text_slices
from stockroom.session import materialize

BACKOFF = 0.4
LEAST_PART = 100_000
BUCKET_BIGRAMS = 1_000_000
LEAST_BIGRAM_PART = 1_000_000
NO_ID = -(1 << 63)

#: Words as codes: a frequent one is its place in the table, a rare one its hash with this bit set.
RARE = np.uint64(1 << 31)
ABSENT = RARE - np.uint64(1)


def _counted(batches: Iterable[pa.RecordBatch],
             keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of what ``keys`` makes of the words of some texts, combined within the task."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray]:
        found, slot = np.unique(np.concatenate([part[0] for part in held]), return_inverse=True)
        return found, np.bincount(slot, np.concatenate([part[1] for part in held])).astype(np.int64)

    def written(found: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["key", "n"])

    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = flat_text(part["text"])
            held.append(np.unique(keys(*spaced_words(LOWER[data], offsets)), return_counts=True))
            if sum(len(found) for found, _ in held) > 2_000_000:
                held = [summed()]
                if len(held[0][0]) > 1_000_000:
                    yield written(*held.pop())
    if held:
        yield written(*summed())


def find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted array ``known``, and its place there (any place if not)."""
    if not len(known):
        return np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def coded(words: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words and of the words before and after them in their text (``ABSENT`` at its ends)."""
    is_known, at = find(words, known)
    codes = np.where(is_known, at.astype(np.uint64), words | RARE)
    before, after = np.append(ABSENT, codes), np.append(codes, ABSENT)
    before[bounds] = after[bounds] = ABSENT
    return codes, before[:-1], after[1:]


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of bigrams."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _packed_codes(codes: np.ndarray, before: np.ndarray, after: np.ndarray) -> bytes:
    """Codes with the words before them, and after them where they are rare; frequent words take half the room."""
    held = np.concatenate([codes, before, after[codes & RARE > 0]])
    return held.astype(np.uint32).tobytes() + (held[held & RARE > 0] >> np.uint64(32)).astype(np.uint32).tobytes()


def _unpacked_codes(packed: bytes, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = np.frombuffer(packed, np.uint32).astype(np.uint64)
    rare = parts[:count] & RARE > 0
    size = 2 * count + np.count_nonzero(rare)
    held = parts[:size]
    held[held & RARE > 0] |= parts[size:] << np.uint64(32)
    after = np.full(count, ABSENT)
    after[rare] = held[2 * count:]
    return held[:count], held[count:2 * count], after


def partition_scores(codes: np.ndarray, before: np.ndarray, after: np.ndarray, logs: np.ndarray,
                     log_total: float) -> np.ndarray:
    """What each word of a partition adds to its document's sum, in which frequent words are backed off already.

    ``logs`` has the logarithms of the counts of frequent words.  A bigram of two rare
    words is met at both: the second adds the bigram's count, the first takes off its own.
    """
    def log_counts(keys: np.ndarray) -> np.ndarray:
        _, slot, count = np.unique(keys, return_inverse=True, return_counts=True)
        return np.log(count)[slot]

    def frequent(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are frequent, and the logarithms of their counts (0 for others)."""
        held = np.flatnonzero(words < ABSENT)
        found = np.zeros(len(words))
        found[held] = logs[words[held].astype(np.int64)]
        return words < ABSENT, found

    back = np.log(BACKOFF) - log_total
    is_frequent, count = frequent(codes)
    rare = np.flatnonzero(~is_frequent)
    count[rare] = log_counts(codes[rare])
    added = np.where(is_frequent, 0, count + back)

    second = np.flatnonzero(before != ABSENT)
    pairs = log_counts(pair_keys(before[second], codes[second]))
    second, pairs = second[pairs > 0], pairs[pairs > 0]
    added[second] = pairs - frequent(before[second])[1] - np.where(is_frequent[second], count[second] + back, 0)

    first = np.flatnonzero(after != ABSENT)
    pairs = log_counts(pair_keys(codes[first], after[first]))
    first, pairs = first[pairs > 0], pairs[pairs > 0]
    next_frequent, next_count = frequent(after[first])
    added[first] += np.where(next_frequent, pairs - next_count - back, 0) - count[first]
    return added


def _runs(batches: Iterable[pa.RecordBatch], combine: Callable[[list], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``combine`` applied to the other columns of every run of rows with the same first column."""
    held: list = []
    current = None
    for batch in batches:
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if key != current and held:
                yield combine(held)
                held = []
            current = key
            held.append(row)
    if held:
        yield combine(held)


def _packed_ids(ids: np.ndarray) -> bytes:
    """Ids as steps, which are mostly small and so compress well."""
    return np.diff(ids, prepend=np.int64(0)).tobytes()


def _unpacked_ids(packed: list[bytes]) -> np.ndarray:
    return np.concatenate([np.cumsum(np.frombuffer(one, np.int64)) for one in packed])


def _document_sums(rows: list) -> pa.RecordBatch:
    """Changes of one slice of texts, summed per document."""
    owners, changes = zip(*rows)
    ids, place = np.unique(_unpacked_ids(owners), return_inverse=True)
    sums = np.bincount(place, np.frombuffer(b"".join(changes), np.float32), len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums, pa.float64())], names=["doc_id", "log_score"])


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, log_score (sum) and mean_log_score.

    Words are lower-cased and lie between ASCII white space.  NULL and blank texts
    have no words, a sum of 0 and no mean.  Rows that share a doc_id, or have none, are
    scored as one document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))

    def count(keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
        return (texts.select("text").mapInArrow(lambda batches: _counted(batches, keys), "key bigint, n bigint")
                .groupBy("key").agg(F.sum("n").alias("n")))

    def table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys and the logarithms of their counts."""
        held = rows.toPandas()
        keys = held["key"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], np.log(held["n"].to_numpy(dtype=float)[order])

    counts = materialize(count(lambda words, bounds: words), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    log_total = float(np.log(max(total, 1)))
    buckets = total // BUCKET_BIGRAMS + 1
    known = spark.sparkContext.broadcast(table(counts.where(F.col("n") * LEAST_PART > total)))
    most = max(total // LEAST_BIGRAM_PART, BUCKET_BIGRAMS)

    def common_pairs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        codes, before, _ = coded(words, bounds, known.value[0])
        both = np.flatnonzero((codes < ABSENT) & (before < ABSENT))
        common = known.value[1] > np.log(most)
        both = both[common[codes[both].astype(np.int64)] & common[before[both].astype(np.int64)]]
        return pair_keys(before[both], codes[both])

    frequent = spark.sparkContext.broadcast(table(count(common_pairs).where(F.col("n") > most)))

    def backed_off(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's number of words and the sum of its frequent words, all but the frequent bigrams backed off."""
        logs = known.value[1]
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = flat_text(part["text"])
                found, bounds = spaced_words(LOWER[data], offsets)
                codes, before, _ = coded(found, bounds, known.value[0])
                held = np.flatnonzero(codes < ABSENT)
                added = np.zeros(len(codes))
                added[held] = logs[codes[held].astype(np.int64)] + np.log(BACKOFF) - log_total
                often, at = find(pair_keys(before, codes), frequent.value[0])
                added[often] = frequent.value[1][at[often]] - logs[before[often].astype(np.int64)]
                sizes = np.diff(bounds)
                sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), added, len(sizes))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), pa.array(sums, pa.float64())],
                                                 names=["doc_id", "n_words", "log_score"])

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of packed words per bucket, for a slice of texts at a time."""
        task = TaskContext.get().partitionId() << 32
        slices = (part for batch in batches for part in text_slices(batch, "text"))
        for number, part in enumerate(slices, task):
            data, offsets = flat_text(part["text"])
            found, bounds = spaced_words(LOWER[data], offsets)
            ids = np.repeat(part["doc_id"].to_numpy(), np.diff(bounds))
            codes, before, after = coded(found, bounds, known.value[0])
            rare, pairs = codes & RARE > 0, pair_keys(before, codes)
            rest = np.flatnonzero(rare | (before < ABSENT) & ~find(pairs, frequent.value[0])[0])
            bucket = (np.where(rare, mix(codes), pairs)[rest] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            order = rest[order]
            rows = [(one, number, _packed_ids(ids[at]), _packed_codes(codes[at], before[at], after[at]))
                    for one in np.flatnonzero(np.diff(cuts)) for at in [order[cuts[one]:cuts[one + 1]]]]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["bucket", "slice", "owners", "words"])

    def counted_back(rows: list) -> pa.RecordBatch:
        """Count the words and bigrams of a bucket; per slice, what they change in its documents."""
        slices, owners, words = zip(*rows)
        sizes = [len(one) // 8 for one in owners]
        row = np.repeat(np.arange(len(rows)), sizes)
        ids = _unpacked_ids(owners)
        codes = (np.concatenate(column) for column in zip(*map(_unpacked_codes, words, sizes)))
        change = partition_scores(*codes, known.value[1], log_total)
        # Each document's words lie together in a row.
        first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (row[1:] != row[:-1])))
        sums = np.add.reduceat(change, first).astype(np.float32)
        first, sums = first[sums != 0], sums[sums != 0]
        cuts = np.searchsorted(row[first], np.arange(len(rows) + 1))
        spans = list(zip(cuts[:-1], cuts[1:]))
        filled = [(slices[place], _packed_ids(ids[first[a:b]]), sums[a:b].tobytes())
                  for place, (a, b) in enumerate(spans) if a < b]
        columns = zip(*filled) if filled else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                           zip(columns, (pa.int64(), pa.binary(), pa.binary()))],
                                          names=["slice", "owners", "changes"])

    # Going over the texts again is cheaper than storing all words beside their shuffle.
    first = texts.mapInArrow(backed_off, "doc_id bigint, n_words bigint, log_score double")
    changed = (texts.mapInArrow(spread, "bucket bigint, slice bigint, owners binary, words binary")
               .repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(lambda batches: _runs(batches, counted_back), "slice bigint, owners binary, changes binary")
               .repartition("slice").sortWithinPartitions("slice")
               .mapInArrow(lambda batches: _runs(batches, _document_sums), "doc_id bigint, log_score double"))
    return (first.unionByName(changed.withColumn("n_words", F.lit(0).cast("bigint")))
            .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_words", "log_score",
                    F.try_divide("log_score", "n_words").alias("mean_log_score")))
