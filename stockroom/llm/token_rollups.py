"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a new document adds
its counts, a deleted one takes them away, and a revised one does both.  Every
batch of changes is summed on its own and committed once under its name; the
totals are the sum over all batches.  A batch that is run again adds nothing, and
if two runs of one batch finish, one of them counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.byte_bpe import default_vocabulary, load_bpe
from stockroom.llm.text_arrays import flat_text, text_slices
from stockroom.session import scratch_path

KEYS = ["source", "lang", "tokenizer_version"]
_BATCHES = "batch string, run string, source string, lang string, tokenizer_version string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_version: str, vocabulary: str | None = None) -> DataFrame:
    """doc_id, source, lang, tokenizer_version and tokens of every document; a NULL text has 0 tokens."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, bounds = load_bpe(path).encode(*flat_text(part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["source"], part["lang"], pa.array(np.diff(bounds))],
                    names=["doc_id", "source", "lang", "tokens"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        *(F.col(name).cast("string").alias(name) for name in ("source", "lang", "text")))
    return texts.mapInArrow(run, "doc_id bigint, source string, lang string, tokens bigint") \
        .withColumn("tokenizer_version", F.lit(tokenizer_version))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that lead from the counts ``before`` to those ``after``; either may be None."""
    signed = [counts.select(*KEYS, F.lit(sign).cast("bigint").alias("documents"), (sign * F.col("tokens")).alias("tokens"))
              for counts, sign in ((before, -1), (after, 1)) if counts is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionAll(signed[1])


def read_batches(spark: SparkSession, store: str) -> DataFrame:
    """One finished run of every committed batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(store)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], _BATCHES)
    rows = spark.read.schema(_BATCHES).option("recursiveFileLookup", "true").parquet(store)
    return rows.join(rows.groupBy("batch").agg(F.min("run").alias("run")), ["batch", "run"])


def commit(store: str, batch: str, changed: DataFrame) -> None:
    """Add the signed rows of ``changed`` to the totals, unless ``batch`` is committed already."""
    spark = changed.sparkSession
    if read_batches(spark, store).where(F.col("batch") == batch).limit(1).count():
        return
    run = uuid.uuid4().hex
    sums = changed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.select(F.lit(batch).alias("batch"), F.lit(run).alias("run"), *KEYS, "documents", "tokens") \
        .write.parquet(f"{store}/{run}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version; emptied groups are left out."""
    return (read_batches(spark, store).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))


def load_totals(docs: DataFrame, tokenizer_version: str = "byte_bpe_50k") -> DataFrame:
    """Commit all documents as the first batch of a new store and return its totals."""
    store = scratch_path(docs.sparkSession, "token-totals")
    commit(store, "first load", changes(None, count_tokens(docs, tokenizer_version)))
    return totals(docs.sparkSession, store)
