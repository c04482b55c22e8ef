"""Toxicity scores by a factorization machine over hashed terms.

The terms of a text are its distinct lower-case words and their first letters,
so that inflected forms of an insult count together.  Besides a weight per term
the model learns a short vector per term; the products of these vectors weigh
pairs of terms, such as an insult next to the mention of a group, which single
weights cannot express.

The model is fitted in one task on a bounded sample of the labelled rows
(``FIT_ROWS``).  Its size is bounded by the terms found in that sample, so it can
be sent to every task; all texts are then scored where they lie, without a
shuffle.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text_arrays import LOWER, flat_text, hash_pieces, text_slices, word_starts
from stockroom.session import materialize

FIT_ROWS = 8_000
LEAST_TEXTS = 5
DEVIATIONS = 6.0
PAIR_BLOCK = 1_000
BEGINNINGS = (4, 5, 7)
FACTORS = 4
EPOCHS = 20
BATCH = 128
TOXIC_FROM = 0.3

_GAPS = np.array([not (97 <= byte <= 122 or byte >= 128) for byte in range(256)])


def text_terms(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The distinct term hashes of each text."""
    data, offsets = flat_text(part["text"])
    data = LOWER[data]
    starts = word_starts(data, offsets, _GAPS)
    hashes = hash_pieces(data, starts, _GAPS, BEGINNINGS)
    bounds = np.searchsorted(starts, offsets)
    for first, last in zip(bounds[:-1], bounds[1:]):
        yield np.unique(hashes[:, first:last])


@dataclass
class Machine:
    """Known terms (sorted hashes), their weights and vectors, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def known(self, found: np.ndarray) -> np.ndarray:
        """Positions of those of ``found`` that the model knows."""
        if not len(self.terms):
            return np.empty(0, dtype=np.int64)
        places = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        return places[self.terms[places] == found]

    def forward(self, places: np.ndarray, owner: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores of some texts and their summed vectors; ``owner`` names the text of each place."""
        count = len(scale)
        vectors = self.vectors[places]
        summed = np.stack([np.bincount(owner, column, count) for column in vectors.T], axis=1) * scale[:, None]
        squares = np.bincount(owner, (vectors ** 2).sum(axis=1), count) * scale ** 2
        linear = np.bincount(owner, self.weights[places], count) * scale
        return self.bias + linear + ((summed ** 2).sum(axis=1) - squares) / 2, summed

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        places = [self.known(text) for text in texts]
        raw, _ = self.forward(*_joined(places))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _joined(places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(text) for text in places])
    return (np.concatenate([np.empty(0, np.int64), *places]), np.repeat(np.arange(len(places)), sizes),
            1 / np.sqrt(np.maximum(sizes, 1)))


@dataclass
class Occurrences:
    """Which distinct terms lie in which texts; toxic texts come first, and texts with the same terms count once."""

    terms: np.ndarray
    slot: np.ndarray
    owner: np.ndarray
    toxic: int
    clean: int

    @classmethod
    def of(cls, texts: list[np.ndarray], labels: np.ndarray) -> Occurrences:
        own = np.array(sorted({hashlib.sha256(text).digest(): place for place, text in enumerate(texts)}.values()), np.int64)
        own = own[np.argsort(-labels[own], kind="stable")]
        terms, slot = np.unique(np.concatenate([np.empty(0, np.uint64), *(texts[place] for place in own)]),
                                return_inverse=True)
        owner = np.repeat(np.arange(len(own), dtype=np.int32), [len(texts[place]) for place in own])
        toxic = int((labels[own] > 0).sum())
        return cls(terms, slot.astype(np.int32), owner, toxic, len(own) - toxic)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Texts and toxic texts per term."""
        size = len(self.terms)
        return np.bincount(self.slot, minlength=size), np.bincount(self.slot[self.owner < self.toxic], minlength=size)


def telling_terms(found: Occurrences, share: float) -> np.ndarray:
    """Terms in whose texts the share of toxic ones lies ``DEVIATIONS`` standard deviations off the usual ``share``.

    The many neutral words of long texts would otherwise drown the few that tell.
    """
    count, toxic = found.counts()
    off = np.abs(toxic - share * count)
    return found.terms[(count >= LEAST_TEXTS) & (off >= DEVIATIONS * np.sqrt(count * share * (1 - share)))]


def _unlikely_many(found: np.ndarray, count: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Whether ``found`` toxic texts of ``count`` exceed ``share`` as unlikely as by ``DEVIATIONS`` standard deviations."""
    clean = count - found
    gain = found * np.log(found / count / share) + clean * np.log(np.maximum(clean, 1) / count / (1 - share))
    return (found > share * count) & (gain >= DEVIATIONS ** 2 / 2)


def _packed_rows(found: Occurrences, chosen: np.ndarray) -> np.ndarray:
    """One row of bits per chosen term: the toxic texts that hold it, padded to whole bytes, then the clean ones."""
    place = np.full(len(found.terms), -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen))
    inside = np.flatnonzero(place[found.slot] >= 0)
    row, text = place[found.slot[inside]], found.owner[inside]
    order = np.argsort(row, kind="stable")
    row, text = row[order], text[order] + np.where(text[order] >= found.toxic, -found.toxic % 8, 0)
    packed = []
    for first in range(0, len(chosen), PAIR_BLOCK):
        part = slice(*np.searchsorted(row, [first, first + PAIR_BLOCK]))
        held = np.zeros((min(PAIR_BLOCK, len(chosen) - first), found.toxic + -found.toxic % 8 + found.clean), dtype=bool)
        held[row[part] - first, text[part]] = True
        packed.append(np.packbits(held, axis=1))
    return np.concatenate(packed)


def jointly_telling_terms(found: Occurrences, share: float) -> np.ndarray:
    """Terms that make a text toxic together with another one, whatever each tells alone.

    The share of toxic texts among those with both terms must exceed the share of the
    more telling term and what the two shares add up to without an interaction.  Such a
    pair lies in ``LEAST_TEXTS`` toxic texts at least, and so do its terms; no others are
    paired.  Terms of the same texts are paired as one.  The table of terms by texts stays
    packed, one bit each, and is unpacked for two blocks of terms at a time.
    """
    count, toxic = found.counts()
    often = np.flatnonzero(toxic >= LEAST_TEXTS)
    if not len(often):
        return found.terms[:0]
    packed = _packed_rows(found, often)
    _, single, member = np.unique(np.array([hashlib.sha256(row).digest().hex() for row in packed]),
                                  return_index=True, return_inverse=True)
    packed, count, toxic = packed[single], count[often[single]], toxic[often[single]]

    # One more text with the usual share keeps the odds finite.
    shares = (toxic + share) / (count + 1)
    odds, usual = np.log(shares / (1 - shares)), np.log(share / (1 - share))
    least = (DEVIATIONS ** 2 / 2 / -np.log(shares)).astype(np.float32)  # toxic texts to exceed a share that much
    split = -(-found.toxic // 8)

    def texts_of(block: slice, columns: slice) -> np.ndarray:
        return np.unpackbits(packed[block, columns], axis=1).astype(np.float32)

    tells = np.zeros(len(packed), dtype=bool)
    blocks = [slice(first, first + PAIR_BLOCK) for first in range(0, len(tells), PAIR_BLOCK)]
    for number, left in enumerate(blocks):
        left_toxic, left_clean = texts_of(left, slice(split)), texts_of(left, slice(split, None))
        for right in blocks[number:]:
            hits = left_toxic @ texts_of(right, slice(split)).T
            a, b = np.nonzero(hits >= np.maximum(LEAST_TEXTS, np.minimum.outer(least[left], least[right])))
            if not len(a):
                continue
            both = hits[a, b] + (left_clean @ texts_of(right, slice(split, None)).T)[a, b]
            hits, both, a, b = hits[a, b].astype(float), both.astype(float), a + left.start, b + right.start
            more = np.where(np.abs(odds[a] - usual) > np.abs(odds[b] - usual), shares[a], shares[b])
            added = 1 / (1 + np.exp(usual - odds[a] - odds[b]))
            off = (a != b) & _unlikely_many(hits, both, more) & _unlikely_many(hits, both, added)
            tells[a[off]] = tells[b[off]] = True
    return found.terms[often[tells[member]]]


def fit_machine(texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.2, decay: float = 1e-4) -> Machine:
    """Fit by logistic loss with steps that shrink per weight; the same rows in the same order give the same model.

    Without rows of both labels the model gives every text the observed share.
    """
    random = np.random.default_rng(0)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    found = Occurrences.of(texts, labels)
    terms = np.union1d(telling_terms(found, share), jointly_telling_terms(found, share))
    del found
    model = Machine(terms, np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), FACTORS)),
                    float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        return model
    places = [model.known(text) for text in texts]
    seen, seen_vectors, seen_bias = np.full(len(terms), 1e-6), np.full((len(terms), FACTORS), 1e-6), 1e-6
    for _ in range(EPOCHS):
        order = random.permutation(len(places))
        for first in range(0, len(order), BATCH):
            rows = order[first:first + BATCH]
            at, owner, scale = _joined([places[row] for row in rows])
            raw, summed = model.forward(at, owner, scale)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]
            used, slot = np.unique(at, return_inverse=True)
            pull = (error * scale)[owner]
            step = np.bincount(slot, pull, len(used)) + decay * model.weights[used]
            seen[used] += step ** 2
            model.weights[used] -= rate * step / np.sqrt(seen[used])
            own = np.bincount(slot, pull * scale[owner], len(used))
            steps = np.stack([np.bincount(slot, pull * summed[owner, k], len(used)) for k in range(FACTORS)], axis=1)
            steps = steps + (decay - own[:, None]) * model.vectors[used]
            seen_vectors[used] += steps ** 2
            model.vectors[used] -= rate / 4 * steps / np.sqrt(seen_vectors[used])
            seen_bias += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += [np.frombuffer(terms, dtype=np.uint64) for terms in batch["terms"].to_pylist()]
        labels += batch["toxic"].to_pylist()
    model = fit_machine(texts, np.array(labels, dtype=float))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])


def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part["place"], pa.array([terms.tobytes() for terms in text_terms(part)], pa.binary()), part["toxic"]],
                names=["place", "terms", "toxic"])


def train(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Machine:
    """Fit on at most ``fit_rows`` documents of ``labelled`` (doc_id, text, toxic), picked by a hash of doc_id.

    Rows without a label are left out; NULL texts count as empty.  Of rows that share a
    doc_id one counts.  Without any row, every text gets the lowest score.
    """
    place = F.xxhash64("doc_id")
    sample = (labelled.where(F.col("toxic").isNotNull())
              .select(place.alias("place"), F.col("text").cast("string").alias("text"),
                      F.col("toxic").cast("double").alias("toxic")))
    # The sample is bounded, so its rows may be gathered in one task.
    limit = sample.select("place").distinct().orderBy("place").limit(fit_rows).agg(F.max("place")).scalar()
    sample = (sample.where(F.col("place") <= limit).groupBy("place").agg(F.min(F.struct("text", "toxic")).alias("row"))
              .select("place", "row.text", "row.toxic"))
    fitted = materialize(
        sample.mapInArrow(_terms, "place bigint, terms binary, toxic double")
        .repartition(1).sortWithinPartitions("place").mapInArrow(_fit, "model binary"), "machine")
    row = fitted.first()
    return pickle.loads(row["model"]) if row else fit_machine([], np.empty(0))


def score(docs: DataFrame, model: Machine) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher: likelier toxic) and predicted (1 from 0.3 on).

    NULL and empty texts get the score of a text without known terms.  Only the
    text is an input; other columns of ``docs`` are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = sent.value.scores(list(text_terms(part)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found), pa.array((found >= TOXIC_FROM).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, score double, predicted int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def train_outside_held_out(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Machine:
    """Fit on the labelled documents outside the held-out quarter."""
    known = labels.where(~held_out()).select(F.col("doc_id").alias("_labelled"), "toxic")
    return train(docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_labelled")), fit_rows)


def score_labelled(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Learn from the labelled documents and score all: doc_id, held_out, score, predicted."""
    model = train_outside_held_out(docs, labels, fit_rows)
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The rows of ``docs`` not predicted toxic, with all their columns; no row moves between tasks."""
    sent = docs.sparkSession.sparkContext.broadcast(train_outside_held_out(docs, labels, fit_rows))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.filter(pa.array(sent.value.scores(list(text_terms(part))) < TOXIC_FROM))

    return docs.mapInArrow(clean, docs.schema)
