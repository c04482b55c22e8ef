"""Groups of spelling variants: words one edit apart, each led to its far more frequent form.

Words one edit apart share their first half or their second half, so every word is posted
under both halves, and only words of one half and of lengths that differ by one at most meet.
The words of a half are scanned as a sorted list.  A word is compared with the list by rows
of an edit matrix, three cells wide because one edit shifts letters by one place at most.  A
row belongs to a prefix: neighbours in the list that begin alike share its rows, and a range
of the list whose common prefix is more than one edit away is skipped whole.  All words of a
half go through the list side by side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import gather, text_slices
from stockroom.session import materialize

LETTERS = "A-Za-zÀ-ÿ"  # one byte each in Latin-1
HELD_WORDS = 500_000
LIST_WORDS = 20_000
QUERIES = 4_096


def _count(batches: Iterable[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    """Words of a partition with their counts; a word may come back in several parts."""
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")  # greedy, so always a maximal run
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                           names=["word", "n"])
        counts.clear()
        return found

    for batch in batches:
        for part in text_slices(batch, "text"):
            for text in part["text"].to_pylist():
                # Bytes have no letters beyond A-Z to lower.
                counts.update(word.findall((text or "").encode().lower().decode()))
            if len(counts) > HELD_WORDS:
                yield flush()
    yield flush()


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of all words of at least ``least_length`` letters that occur ``least_count`` times or more.

    Words are maximal runs of ``LETTERS`` in ``text``; A-Z count as a-z.  NULL texts have none.
    """
    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _count(batches, least_length), "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def common_prefixes(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Letters that each word shares with the one before it; -1 for the first of a list."""
    common = np.where(np.append(-1, lists[:-1]) == lists, 0, -1)
    going = np.flatnonzero(common == 0)
    depth = 0
    while len(going):
        going = going[np.minimum(lengths[going], lengths[going - 1]) > depth]
        going = going[letters[starts[going] + depth] == letters[starts[going - 1] + depth]]
        depth += 1
        common[going] = depth
    return common


def one_edit_apart(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                   lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (place, later place) of words of one list with exactly one edit between them.

    Words are sorted inside their list and distinct; ``lists`` holds one number per list,
    rising.  ``letters`` ends with two spare zeros.
    """
    common = common_prefixes(letters, starts, lengths, lists)
    ends = np.searchsorted(lists, lists, side="right")
    for first in range(0, len(starts), QUERIES):
        # Each state: a word, a range of the list with a common prefix, and three cells of that prefix's row.
        word = np.arange(first, min(first + QUERIES, len(starts)))
        begin, end = word + 1, ends[word]
        cells = np.tile(np.array([[2], [0], [1]], dtype=np.int8), len(word))
        depth = 0
        while len(word):
            alive = begin < end
            word, begin, end, cells = word[alive], begin[alive], end[alive], cells[:, alive]
            # A list word that ends here is the first of its range.
            whole = np.flatnonzero(lengths[begin] == depth)
            off = lengths[word[whole]] - depth
            near = np.abs(off) <= 1
            near[near] = cells[off[near] + 1, whole[near]] == 1
            if near.any():
                yield word[whole[near]], begin[whole[near]]
            begin = begin + (lengths[np.minimum(begin, len(lengths) - 1)] == depth)
            # The range splits wherever a word leaves the common prefix.
            breaks = np.flatnonzero(common <= depth)
            low, high = np.searchsorted(breaks, begin, side="right"), np.searchsorted(breaks, end)
            parts = np.where(begin < end, np.maximum(high - low, 0) + 1, 0)
            state = np.repeat(np.arange(len(word)), parts)
            place = np.arange(len(state)) - np.repeat(np.cumsum(parts) - parts, parts)
            opening = np.where(place == 0, begin[state], breaks[np.minimum(low[state] + place - 1, len(breaks) - 1)])
            closing = np.where(place == parts[state] - 1, end[state],
                               breaks[np.minimum(low[state] + place, len(breaks) - 1)])
            word, before = word[state], cells[:, state]
            letter, base, size = letters[starts[opening] + depth], starts[word] + depth, lengths[word]
            left = np.minimum(before[0] + (letter != letters[np.maximum(base - 1, 0)]), before[1] + 1)
            left = np.where((depth > 0) & (depth <= size), left, 2 if depth else 1)
            same = np.minimum(np.minimum(before[1] + (letter != letters[base * (depth < size)]), before[2] + 1), left + 1)
            same = np.where(depth + 1 <= size, same, 2)
            right = np.minimum(before[2] + (letter != letters[(base + 1) * (depth + 1 < size)]), same + 1)
            right = np.where(depth + 2 <= size, right, 2)
            cells = np.minimum(np.stack([left, same, right]), 2).astype(np.int8)
            alive = cells.min(axis=0) <= 1
            word, begin, end, cells = word[alive], opening[alive], closing[alive], cells[:, alive]
            depth += 1


def _nearest(table: pa.Table) -> pa.RecordBatch:
    """Per word with near words in the same half: their number and the most frequent of them."""
    rests = table["rest"].to_pylist()
    lengths = np.array([len(rest) for rest in rests])
    letters = np.frombuffer("".join(rests).encode("latin-1") + b"\0\0", dtype=np.uint8)
    starts = np.cumsum(lengths) - lengths
    half = table["half"].combine_chunks()
    changed = pc.not_equal(half[1:], half[:-1]).to_numpy(zero_copy_only=False)
    pairs = list(one_edit_apart(letters, starts, lengths, np.cumsum(np.append(False, changed))))
    one, other = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*pairs) if pairs else ((), ())))
    # Two words with the added letter meet under their own length.
    added = table["added"].to_numpy()
    own = ~(added[one] & added[other])
    one, other = one[own], other[own]
    # A letter added right between the halves: the first halves are equal as well, and the pair is known from them.
    back = table["back"].to_numpy()[one]
    longer, shorter = np.where(lengths[one] > lengths[other], one, other), np.where(lengths[one] > lengths[other], other, one)
    check = np.flatnonzero(back & (lengths[one] != lengths[other]))
    sizes = lengths[shorter[check]]
    unequal = gather(letters, starts[longer[check]] + 1, sizes) != gather(letters, starts[shorter[check]], sizes)
    keep = np.ones(len(one), dtype=bool)
    keep[check] = np.bincount(np.repeat(np.arange(len(check)), sizes), unequal, len(check)) > 0
    one, other = np.append(one[keep], other[keep]), np.append(other[keep], one[keep])

    words, counts = table["word"].combine_chunks(), table["n"].to_numpy()
    rank = np.empty(len(words), dtype=np.int64)
    rank[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[other], -counts[other], one))
    one, other = one[order], other[order]
    own, first, near = np.unique(one, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(own)), pa.array(near), words.take(pa.array(other[first])), pa.array(counts[other[first]])],
        names=["word", "n_near", "form", "form_n"])


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feed whole halves, many at a time, to the list scan."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        rest.append(batch)
        if sum(map(len, rest)) >= LIST_WORDS:
            table = pa.Table.from_batches(rest)
            last = table["half"][-1]
            cut = pc.index(table["half"], last).as_py()
            if cut:
                yield _nearest(table.slice(0, cut))
                rest = table.slice(cut).to_batches()
    if rest:
        yield _nearest(pa.Table.from_batches(rest))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): how many words of ``vocabulary`` (word, n) are one edit away, and the most frequent.

    Of equally frequent ones the first in code-point order counts.  Words without a near one are left out.
    """
    # A half is the first size // 2 or the last size - size // 2 letters, for words of `size` or one more letters.
    posted = vocabulary.select("word", "n", F.explode(F.expr(
        "flatten(transform(array(length(word), length(word) - 1), size -> array(struct(size, false as back), "
        "struct(size, true as back))))")).alias("post")).select("word", "n", "post.*")
    cut = F.expr("case when back then length(word) - size + size div 2 else size div 2 end").cast("int")
    first, last = F.expr("substring(word, 1, cut)"), F.expr("substring(word, cut + 1)")
    halves = posted.withColumn("cut", cut).select(
        "word", "n", "back", (F.length("word") > F.col("size")).alias("added"), F.concat_ws(" ", "size", "back", F.when(F.col("back"), last).otherwise(first)).alias("half"),
        F.when(F.col("back"), F.reverse(first)).otherwise(last).alias("rest"))
    found = (halves.repartition("half").sortWithinPartitions("half", "rest")
             .mapInArrow(_scan, "word string, n_near bigint, form string, form_n bigint"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for a table of links (word, form), following them to the last; links lead to ever more frequent words."""
    reached = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = materialize(reached.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        reached = step.drop("moved")
        if not step.where("moved").limit(1).count():
            return reached


def group_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """One row per word of ``docs`` (text): word, n, n_near, form, form_n, root.

    ``form`` is the most frequent word one inserted, deleted or replaced letter away, if it
    occurs at least ``times`` as often; ``root`` is where the forms lead in the end (the word
    itself without one).  Other columns of ``docs`` are ignored; no texts give no rows.
    """
    vocabulary = materialize(count_words(docs, least_length, least_count), "vocabulary")
    near = near_words(vocabulary)
    led = F.col("form_n") >= times * F.col("n")
    found = materialize(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(led, F.col("form")).alias("form"),
        F.when(led, F.col("form_n")).alias("form_n")), "variants")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
