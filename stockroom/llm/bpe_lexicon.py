"""BPE encoding with a lexicon of frequent words, and decoding.

The words of a corpus are counted, and those with at least a share of
``1 / LEAST_PART`` of all occurrences are compiled with their ids into a minimal
acyclic transducer: words share their beginnings and their endings, and the
numbers met on the way through it add up to the word's place in the id list.
There can be at most ``LEAST_PART`` such words, so the lexicon stays small for any
corpus.  Tasks map it into memory from an unnamed file.  All other words are
merged exactly, so the lexicon never changes a result.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.byte_bpe import ByteBpe, default_vocabulary
from stockroom.llm.text_arrays import flat_text, gather, hash_pieces, text_slices
from stockroom.session import materialize

LEAST_PART = 100_000
_COUNTED = 1_000_000


def compile_lexicon(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of sorted distinct words.

    ``edges`` holds state * 256 + byte in order, ``targets`` and ``skipped`` belong
    to them: ``skipped`` counts the words that sort before all words over this edge.
    """
    known: dict[tuple, int] = {}
    below: list[int] = []
    edges: list[tuple[int, int, int]] = []

    def close(node: list) -> int:
        """Number of an equal state seen before, or of this one."""
        final, ways = node
        key = (final, tuple(ways))
        if key not in known:
            known[key] = state = len(below)
            passed = int(final)
            for byte, target in ways:
                edges.append((state * 256 + byte, target, passed))
                passed += below[target]
            below.append(passed)
        return known[key]

    path: list[list] = [[False, []]]
    before = b""
    for word in [*words, b""]:
        common = next((place for place, (one, other) in enumerate(zip(before, word)) if one != other),
                      min(len(before), len(word)))
        while len(path) > common + 1:
            state = close(path.pop())
            path[-1][1].append((before[len(path) - 1], state))
        path += [[False, []] for _ in word[common:]]
        path[-1][0] = path[-1][0] or bool(word)
        before = word
    root = close(path[0])
    finals = np.zeros(len(below), dtype=np.int64)
    finals[[state for (final, _), state in known.items() if final]] = 1
    table = np.array(sorted(edges), dtype=np.int64).reshape(-1, 3)
    return {"edges": table[:, 0], "targets": table[:, 1], "skipped": table[:, 2], "finals": finals,
            "root": np.array([root])}


def find_words(lexicon: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray,
               lengths: np.ndarray) -> np.ndarray:
    """The place of each piece in the sorted word list, or -1."""
    places = np.full(len(starts), -1)
    edges = lexicon["edges"]
    if not len(edges):
        return places
    rows = np.arange(len(starts))
    state, passed = np.full(len(starts), lexicon["root"][0]), np.zeros(len(starts), dtype=np.int64)
    step = 0
    while len(rows):
        ended = lengths[rows] == step
        over = ended & (lexicon["finals"][state] == 1)
        places[rows[over]] = passed[over]
        rows, state, passed = rows[~ended], state[~ended], passed[~ended]
        wanted = state * 256 + data[starts[rows] + step]
        at = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
        there = edges[at] == wanted
        rows, at = rows[there], at[there]
        state, passed = lexicon["targets"][at], passed[there] + lexicon["skipped"][at]
        step += 1
    return places


class LexiconBpe(ByteBpe):
    """BPE that looks words up in a lexicon and merges only the others."""

    def __init__(self, path: str, arrays: dict[str, np.ndarray]):
        super().__init__(path)
        self._lexicon = {name: _mapped(values) for name, values in arrays.items()}

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = find_words(self._lexicon, data, starts, lengths)
        held = places >= 0
        begins = self._lexicon["id_begins"]
        merged, merged_counts = super().merge(data, starts[~held], lengths[~held])
        counts = np.empty(len(starts), dtype=np.int64)
        counts[held], counts[~held] = begins[places[held] + 1] - begins[places[held]], merged_counts
        ids = np.empty(int(counts.sum()), dtype=np.int64)
        looked_up = np.repeat(held, counts)
        ids[looked_up] = gather(self._lexicon["ids"], begins[places[held]], counts[held])
        ids[~looked_up] = merged
        return ids, counts


def _mapped(values: np.ndarray) -> np.ndarray:
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes())
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


def _count_pieces(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Pieces and their counts, added up over as many texts as a bounded table holds."""
    tokenizer = ByteBpe(path)
    totals: dict[bytes, int] = {}

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.binary()), pa.array(totals.values(), pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = flat_text(part["text"])
            starts, lengths, special = tokenizer.pieces(data, offsets)
            keys, text = hash_pieces(data, starts)[special < 0], data.tobytes()
            starts, lengths = starts[special < 0], lengths[special < 0]
            _, chosen, counts = np.unique(keys, return_index=True, return_counts=True)
            for start, length, count in zip(starts[chosen].tolist(), lengths[chosen].tolist(), counts.tolist()):
                word = text[start:start + length]
                totals[word] = totals.get(word, 0) + count
            if len(totals) > _COUNTED:
                yield counted()
                totals.clear()
    yield counted()


def build_lexicon(docs: DataFrame, vocabulary: str | None = None, least_part: int = LEAST_PART) -> dict[str, np.ndarray]:
    """Compile the frequent words of all texts with their ids."""
    path = vocabulary or default_vocabulary()
    words = materialize(docs.select(F.col("text").cast("string").alias("text"))
                        .mapInArrow(lambda batches: _count_pieces(batches, path), "word binary, n bigint")
                        .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = words.agg(F.sum("n")).scalar()
    # At most ``least_part`` words can have this share, so the driver may hold them.
    frequent = sorted(bytes(row["word"]) for row in words.where(F.col("n") * least_part >= total).select("word").collect())
    lexicon = compile_lexicon(frequent)
    lengths = np.array([len(word) for word in frequent], dtype=np.int64)
    ids, counts = ByteBpe(path).merge(np.frombuffer(b"".join(frequent), dtype=np.uint8),
                                      np.cumsum(lengths) - lengths, lengths)
    return {**lexicon, "ids": ids.astype(np.int32), "id_begins": np.concatenate([[0], np.cumsum(counts)])}


def decode(tokenizer: ByteBpe, ids: np.ndarray) -> bytes:
    """The bytes that ids stand for; special tokens are written out."""
    return b"".join(map(tokenizer.token_bytes.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, least_part: int = LEAST_PART) -> DataFrame:
    """One row per document: doc_id, ids (little-endian 32-bit) and the text decoded from them.

    NULL and empty texts have no ids; an empty table gives an empty result.
    """
    path = vocabulary or default_vocabulary()
    sent = docs.sparkSession.sparkContext.broadcast(build_lexicon(docs, path, least_part))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = LexiconBpe(path, sent.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, bounds = tokenizer.encode(*flat_text(part["text"]))
                rows = [ids[first:last] for first, last in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([row.astype("<u4").tobytes() for row in rows], pa.binary()),
                     pa.array([decode(tokenizer, row).decode("utf-8", "replace") for row in rows], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, ids binary, decoded string"))


def encoded_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, per document."""
    return encode_documents(docs, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
