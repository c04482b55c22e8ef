"""Exact duplicates by Grace hashing over complete contents.

Two texts are equal when they are identical after every ASCII white-space
character is removed.  The work runs in two steps:

1. Every input task collapses the copies it holds itself, so a text that fills
   a third of the corpus leaves each task once.  The staged table keeps one row
   per document, and the content only on the first row of each local group.
2. The remaining contents are partitioned by hash.  A task fills a hash table
   (a dict: open addressing, complete keys compared) up to a byte budget and
   sends contents that no longer fit to spill files, split by further hash bits;
   each file is then resolved the same way, so memory stays within the budget
   however large a partition is.

Copies always land in the same table, since a content is either in the table
when it arrives again or was spilled by the same hash before.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import SPACES, text_slices
from stockroom.session import marked_rows, materialize, materialize_alone, row_marks, with_row_keys

_LOCAL = "row bigint, doc_id bigint, n_points bigint, digest binary, local_id string, content binary"


def _collapse(batches: Iterable[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """Give every document the id of its local group; the first row of a group carries the content."""
    run, groups, held = uuid.uuid4().hex, {}, 0
    serial = 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows: list[tuple] = []
            for row, doc_id, text in zip(*(part[name].to_pylist() for name in ("row", "doc_id", "text"))):
                text = text or ""
                content = text.encode().translate(None, SPACES)
                known = groups.get(content)
                if known is None:
                    if held > budget:
                        groups, held = {}, 0
                    serial += 1
                    known = groups[content] = (f"{run}-{serial}", hashlib.sha256(content).digest())
                    held += len(content) + 200
                    rows.append((row, doc_id, len(text), known[1], known[0], content))
                else:
                    rows.append((row, doc_id, len(text), known[1], known[0], None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.binary()))],
                names=["row", "doc_id", "n_points", "digest", "local_id", "content"])


def resolve_groups(rows: Iterable[tuple[str, bytes]], budget: int, level: int = 0,
                   fan_out: int = 16) -> Iterator[tuple[str, str]]:
    """(local_id, group_id) for rows (local_id, content); equal contents share a group_id.

    Contents are compared whole.  Those beyond ``budget`` bytes go to
    ``fan_out`` unnamed spill files by hash and are resolved one file at a time.
    """
    groups: dict[bytes, str] = {}
    spills: list = []
    held = 0
    with ExitStack() as files:
        for local_id, content in rows:
            group_id = groups.get(content)
            if group_id is None and held > budget:
                if not spills:
                    spills = [files.enter_context(tempfile.TemporaryFile()) for _ in range(fan_out)]
                mark = hashlib.blake2b(content, digest_size=8, salt=level.to_bytes(4, "little"))
                pickle.dump((local_id, content), spills[int.from_bytes(mark.digest(), "little") % fan_out])
                continue
            if group_id is None:
                group_id = groups[content] = local_id
                held += len(content) + 200
            yield local_id, group_id
        groups.clear()
        for spill in spills:
            spill.seek(0)
            yield from resolve_groups(_spilled(spill), budget, level + 1, fan_out)


def _spilled(file) -> Iterator[tuple[str, bytes]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _resolve(batches: Iterable[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for part in text_slices(batch, "content")
            for row in zip(part["local_id"].to_pylist(), part["content"].to_pylist()))
    groups = resolve_groups(rows, budget)
    while found := list(islice(groups, 10_000)):
        local_ids, group_ids = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(local_ids), pa.array(group_ids)],
                                         names=["local_id", "group_id"])


def group_copies(docs: DataFrame, budget: int = 64 << 20) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the document that stays for its content: the longest original
    text (in code points), then the smallest doc_id (NULL last).  ``kept`` marks one
    row of each content, also where rows share a doc_id or have none.  ``text_sha256`` is the
    digest of the text without white space.  NULL and empty texts are equal, and
    so are texts of white space only; an empty table gives an empty result.
    Other columns of ``docs`` are ignored.  ``budget`` bounds the content bytes
    that a task holds at once.
    """
    return _grouped(docs, F.monotonically_increasing_id(), budget).drop("row")


def _grouped(docs: DataFrame, row: Column, budget: int) -> DataFrame:
    """The result of ``group_copies`` with the number ``row`` of each row."""
    local = materialize(
        docs.select(row.alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda batches: _collapse(batches, budget), _LOCAL), "copies")
    found = (local.where(F.col("content").isNotNull()).select("local_id", "content", "digest")
             .repartition(F.col("digest")).drop("digest")
             .mapInArrow(lambda batches: _resolve(batches, budget), "local_id string, group_id string"))
    # The staying row is the smallest (-length, doc_id, row), first per task and then per group.
    order = F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                     F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    parts = materialize(local.groupBy("local_id").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("n"))
                        .join(found, "local_id"), "copy-groups")
    whole = (parts.groupBy("group_id").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
             .select("group_id", "best.keep_id", "best.keep_row", "group_size"))
    labels = parts.select("local_id", "group_id").join(whole, "group_id")
    return (local.select("row", "doc_id", "local_id", "digest").join(labels, "local_id")
            .select("row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, budget: int = 64 << 20) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows, key = with_row_keys(docs)
    kept = materialize_alone(
        lambda: row_marks(_grouped(rows, F.col(key), budget).where("kept").select("row")), "kept")
    return marked_rows(rows, key, kept).select(*docs.columns)
