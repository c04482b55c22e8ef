"""Text quality rules as one projection.

The rules are rows of a table: a ratio of two measures and the range it may have.
They are compiled into a single Spark projection, so adding a rule means adding a
row, and every text is read once, inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "der", "die", "das", "und", "zu", "ist", "le", "la", "les", "de",
              "et", "est", "el", "los", "en", "y", "que", "un"]
#: Name, measure, measure to divide by, least and most allowed ratio.
THRESHOLDS = [
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols", "n_symbols", "n_words", 0.0, 0.5),
    ("stop_words", "n_stop_words", "n_words", 0.005, 1.0),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three words that occur twice or more.

    Runs are sorted by their hash, which makes repeated ones neighbours, and carry their position.
    """
    def count(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
        runs = F.transform(starts, lambda value, place: F.struct(
            F.xxhash64(value, F.get(hashes, place + 1), F.get(hashes, place + 2)).alias("run"), place.alias("place")))

        def repeated(ordered: Column) -> Column:
            hits = F.filter(ordered, lambda one, at: F.coalesce(one["run"] == F.get(ordered, at - 1)["run"], F.lit(False))
                            | F.coalesce(one["run"] == F.get(ordered, at + 1)["run"], F.lit(False)))
            return F.sort_array(F.transform(hits, lambda one: one["place"].cast("bigint")))

        start = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("total"))
        return F.aggregate(bind(F.sort_array(runs), repeated), start, lambda state, place: F.struct(
            place.alias("last"), (state["total"] + F.least(F.lit(3), place - state["last"])).alias("total")),
            lambda state: state["total"])
    return bind(F.transform(words, lambda word: F.xxhash64(word)), count)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text; a NULL text has none of anything."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = bind(words, lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_words"),
        F.size(F.filter(found, lambda word: F.lower(word).isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        _repeated_words(found).alias("n_repeat_words")))
    of_lines = bind(lines, lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines")))
    return docs.select(
        "doc_id", F.length(F.regexp_replace(text, SPACE, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        of_words.alias("_words"), of_lines.alias("_lines")).select(
        "doc_id", "_words.n_words", "word_chars", "n_symbols", "_lines.n_dup_lines", "_words.n_repeat_words",
        "_words.n_stop_words", "_lines.n_lines")


def judge(docs: DataFrame, thresholds: list[tuple] = THRESHOLDS, least_words: int = 50,
          most_repeated: int = 50) -> DataFrame:
    """The measures of every document, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated runs of three.  A ratio whose
    divisor is 0 breaks no rule.
    """
    found = measure(docs)
    broken = []
    for name, part, whole, least, most in thresholds:
        ratio = F.try_divide(F.col(part), F.col(whole))
        broken.append(F.when((ratio < least) | (ratio > most), F.lit(name)))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    fine = reduce(lambda one, other: one & other, [rule.isNull() for rule in broken], ~failed)
    return found.withColumns({"base_failed": failed, "broken_rules": F.array_compact(F.array(*broken)), "kept": fine})
