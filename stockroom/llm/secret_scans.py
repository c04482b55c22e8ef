"""Secret scans with a ledger of scanned contents.

Every version of a file is addressed by the digest of its content.  A scan looks
up which (content, rule version) pairs the ledger already holds, scans one copy of
each of the others, adds the result to the ledger and joins the findings back to
every version by the digest of its own content.  Reverts, moves and copies therefore cost
nothing, and a new rule version scans everything again.

The ledger is a folder with one Parquet table per scan.  A scan that is repeated
after a stop finds the missing pairs and adds only those; a content without
findings is recorded as well.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.text_arrays import text_slices
from stockroom.session import marked_rows, materialize, row_marks, scratch_path, with_row_keys

RULES_VERSION = 1
#: Kind, pattern, the group whose length counts, and its least length.
RULES = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)

_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                   T.StructField("end", T.LongType())]))
_LEDGER = T.StructType([T.StructField("blob", T.StringType()), T.StructField("rules_version", T.LongType()),
                        T.StructField("findings", _SPANS)])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points by start, then in the order of ``RULES``.

    Matches of one kind do not overlap, and one that is too short still uses up its text.
    """
    found = [(match.start(), place, match.end()) for place, (_, pattern, group, least) in enumerate(RULES)
             for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least]
    return [(RULES[place][0], start, end) for start, place, end in sorted(found)]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for part in text_slices(batch, "text"):
            findings = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text)]
                        for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["blob"], pa.array(findings, kind)], names=["blob", "findings"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All scans of a ledger folder: blob, rules_version, findings.  A new folder gives no rows."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], _LEDGER)
    return spark.read.schema(_LEDGER).option("recursiveFileLookup", "true").parquet(ledger)


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def _one_each(versions: DataFrame, known: DataFrame) -> DataFrame:
    """One copy of each content that is not ``known``: blob, text."""
    return (versions.select(_digest(F.col("text")).alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .groupBy("blob").agg(F.first("text").alias("text")).join(known, "blob", "left_anti"))


def _scan_contents(spark: SparkSession, unseen: Callable[[DataFrame], DataFrame], ledger: str, rules_version: int) -> DataFrame:
    """Scan the contents (blob, text) that ``unseen`` gives for those the ledger holds; all with findings: blob, findings.

    These are few, and written once so that Spark knows their size: if they are small, they are
    sent to the versions, and copies of one content need not meet in one task.
    """
    known = read_ledger(spark, ledger).where(F.col("rules_version") == rules_version).select("blob")
    scanned = (unseen(known).select("blob", "text").mapInArrow(_scan, T.StructType([_LEDGER[0], _LEDGER[2]]))
               .select("blob", F.lit(rules_version).cast("bigint").alias("rules_version"), "findings"))
    scanned.write.parquet(f"{ledger}/scan-{uuid.uuid4().hex}")
    found = read_ledger(spark, ledger).where((F.col("rules_version") == rules_version) & (F.size("findings") > 0))
    return materialize(found.groupBy("blob").agg(F.first("findings").alias("findings")), "findings")


def scan_versions(versions: DataFrame, ledger: str, rules_version: int = RULES_VERSION) -> DataFrame:
    """One row per version: path, blob, findings (array of kind, start, end).

    ``versions`` has the ``path`` of each version, which may repeat or be NULL, and its
    ``text``.  A NULL text is an empty one.  Texts of any length are scanned whole.
    """
    paths = versions.select("path", _digest(F.col("text")).alias("blob"))
    found = _scan_contents(versions.sparkSession, lambda known: _one_each(versions, known), ledger, rules_version)
    return paths.join(found, "blob", "left").select(
        "path", "blob", F.coalesce("findings", F.array().cast(_SPANS)).alias("findings"))


def secrets_by_document(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Findings per document: doc_id, counts per kind, the spans as text and their digest.

    Without a ``ledger`` folder a new one is begun in the shared checkpoint folder.
    """
    found = scan_versions(docs.select(F.col("doc_id").alias("path"), "text"),
                          ledger or scratch_path(docs.sparkSession, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")
    counts = [F.expr(f"cast(size(filter(findings, one -> one.kind = '{kind}')) as bigint) as n_{kind}")
              for kind, *_ in RULES]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(spans, 256).alias("base_sha256"),
                        spans.alias("spans"))


def mask_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``[secret]``; all rows and columns stay.

    Contents are compared by digest and row number, so only texts with findings are shuffled.
    """
    rows, key = with_row_keys(docs)
    blobs = materialize(rows.select(F.col(key).alias("row"), _digest(F.col("text")).alias("blob")), "blobs")

    def unseen(known: DataFrame) -> DataFrame:
        first = blobs.groupBy("blob").agg(F.min("row").alias("row")).join(known, "blob", "left_anti").select("row")
        return marked_rows(rows, key, materialize(row_marks(first), "unseen")).select(
            _digest(F.col("text")).alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    contents = _scan_contents(docs.sparkSession, unseen, ledger or scratch_path(docs.sparkSession, "secret-ledger"), RULES_VERSION)
    found = materialize(blobs.join(contents, "blob").select("row", "findings"), "found")
    marks = materialize(row_marks(found.select("row")), "to-mask")
    # Overlapping findings are masked as one: text is copied only from beyond the last masked end.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("upto"))
    text = rows["text"]

    def add(state, one):
        fresh = F.when(one["start"] >= state["upto"], F.concat(
            state["done"], F.substring(text, (state["upto"] + 1).cast("int"), (one["start"] - state["upto"]).cast("int")),
            F.lit("[secret]"))).otherwise(state["done"])
        return F.struct(fresh.alias("done"), F.greatest(state["upto"], one["end"]).alias("upto"))

    masked = F.aggregate(found["findings"], start, add, lambda state: F.concat(
        state["done"], F.substring(text, (state["upto"] + 1).cast("int"), F.length(text))))
    hits = marked_rows(rows, key, marks).join(found, rows[key] == found["row"]).select(
        *[masked.alias(name) if name.lower() == "text" else rows[name] for name in docs.columns])
    return marked_rows(rows, key, marks, marked=False).select(*docs.columns).unionByName(hits)
