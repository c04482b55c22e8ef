"""Concatenate and cut: all documents as one token stream, cut into windows of fixed length.

First pass: every task encodes its documents, numbers their tokens from its own
start and writes both.  The prefix sum over the token totals of these tasks (one
row per task) gives each its place in the stream.  Second pass: every task cuts
its part at the global window limits.  Windows that lie within one part are
finished there; only the pieces of windows that cross a limit between parts, at
most two per part, are shuffled and joined.

No token is dropped or repeated, and only the last window can be shorter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.byte_bpe import default_vocabulary, load_bpe
from stockroom.llm.text_arrays import flat_text, text_slices
from stockroom.session import materialize

END_ID = 0
_PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                              ("doc_tokens", pa.int64())]))
_FRAGMENT = ("sequence_id bigint, offset bigint, ids binary, "
             "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint>>")


def _encode(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer, part, before = load_bpe(path), TaskContext.get().partitionId(), 0
    # Two bytes hold an id of most vocabularies.
    width = np.uint16 if len(tokenizer.token_bytes) <= 1 << 16 else np.uint32
    for batch in batches:
        for rows in text_slices(batch, "text"):
            ids, bounds = tokenizer.encode(*flat_text(rows["text"]))
            ids = np.insert(ids, bounds[1:], END_ID).astype(width)
            bounds = bounds + np.arange(len(bounds))
            cuts = (bounds * ids.itemsize).astype(np.int32)
            texts = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(np.full(len(rows), part)), pa.array(before + bounds[:-1]),
                 pa.array(np.diff(bounds)), texts], names=["doc_id", "part", "begin", "doc_tokens", "ids"])
            before += int(bounds[-1])


def _cut(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Pieces of windows, joined as far as they follow each other."""
    rows: list[tuple] = []
    current, upto, ids, pieces = -1, 0, [], []

    def written() -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary(), _PIECES))],
            names=["sequence_id", "offset", "ids", "pieces"])

    def close() -> None:
        if pieces:
            rows.append((current, upto - sum(map(len, ids)) // 4, b"".join(ids), list(pieces)))

    for batch in batches:
        for doc_id, begin, count, text in zip(*(batch[name].to_pylist()
                                                for name in ("doc_id", "begin", "doc_tokens", "ids"))):
            wide = np.frombuffer(text, dtype=f"u{len(text) // count}").astype("<u4").tobytes()
            start = 0
            while start < count:
                window, offset = divmod(begin + start, size)
                length = min(size - offset, count - start)
                if window != current or offset != upto:
                    close()
                    current, upto, ids, pieces = window, offset, [], []
                ids.append(wide[4 * start:4 * (start + length)])
                pieces.append({"doc_id": doc_id, "start": start, "length": length, "doc_tokens": count})
                start, upto = start + length, upto + length
            if len(rows) >= 2_000:
                yield written()
                rows = []
    close()
    yield written()


def pack_documents(docs: DataFrame, size: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """One row per sequence: sequence_id, ids (little-endian 32-bit), pieces (doc_id, start, length, doc_tokens).

    Each document is encoded with the byte-level ``vocabulary`` file and closed by
    id 0.  The pieces follow each other without gaps.  A NULL or empty text is its
    closing id alone; an empty table gives no sequences; other columns of ``docs``
    are ignored.
    """
    path = vocabulary or default_vocabulary()
    encoded = materialize(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda batches: _encode(batches, path),
                    "doc_id bigint, part bigint, begin bigint, doc_tokens bigint, ids binary"), "token-ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    # One row per task of the first pass, so this side stays small at any input size.
    placed = encoded.join(F.broadcast(parts), "part").withColumn("begin", F.col("begin") + F.col("before"))
    fragments = materialize(placed.select("doc_id", "begin", "doc_tokens", "ids")
                            .mapInArrow(lambda batches: _cut(batches, size), _FRAGMENT), "windows")
    whole = F.octet_length("ids") == 4 * size
    joined = (fragments.where(~whole).groupBy("sequence_id")
              .agg(F.array_sort(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("parts"))
              .select("sequence_id",
                      F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
                      F.flatten(F.transform("parts", lambda part: part["pieces"])).alias("pieces")))
    return fragments.where(whole).select("sequence_id", "ids", "pieces").union(joined)


def packed_pieces(docs: DataFrame, size: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in its sequence and the CRC-32 of its ids."""
    offset = F.aggregate(F.slice("pieces", F.lit(1), F.col("place")), F.lit(0).cast("bigint"),
                         lambda total, piece: total + piece["length"])
    return (pack_documents(docs, size, vocabulary).select("sequence_id", "ids", "pieces", F.posexplode("pieces"))
            .withColumnsRenamed({"pos": "place", "col": "piece"})
            .withColumn("offset", offset)
            .select("piece.doc_id", "piece.start", "piece.length",
                    F.crc32(F.substring("ids", (4 * F.col("offset") + 1).cast("int"),
                                        (4 * F.col("piece.length")).cast("int"))).alias("ids_crc32"),
                    "piece.doc_tokens", "sequence_id", "offset"))
