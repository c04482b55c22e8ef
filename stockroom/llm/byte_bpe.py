"""Byte-level BPE over many texts at once, reading the vocabulary file of the ``tokenizers`` library.

The ids are those that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.
Texts are cut into pieces (words with their leading space, numbers, signs, white
space), and each distinct piece of a batch is merged once, all pieces side by side
in numpy arrays.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache

import numpy as np

from stockroom.llm.text_arrays import gather, hash_pieces

OTHER, LETTER, NUMBER, WHITE = range(4)
_NEVER = np.iinfo(np.int32).max
TABLE_BITS, POOL_IDS = 20, 8_000_000
_ENDINGS = [b"s", b"t", b"m", b"d", b"re", b"ve", b"ll"]


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    names = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((names.get(unicodedata.category(chr(point))[0], OTHER) for point in range(0x110000)),
                        dtype=np.uint8, count=0x110000)
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
           0x3000]] = WHITE
    return kinds


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(byte) if byte in own else chr(next(spare)) for byte in range(256)]


def _characters(data: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
    """Byte positions of the characters (None: all bytes) and their kinds."""
    if not len(data) or data.max() < 128:
        return None, _kinds()[data]
    places = np.flatnonzero((data & 0xC0) != 0x80)
    letters = data[places]
    points = letters.astype(np.int32)
    wide = np.flatnonzero(letters >= 0xC0)
    leads = letters[wide]
    for least, most, mask, more in ((0xC0, 0xDF, 0x1F, 1), (0xE0, 0xEF, 0x0F, 2), (0xF0, 0xFF, 0x07, 3)):
        at = wide[(leads >= least) & (leads <= most)]
        value = points[at] & mask
        for step in range(1, more + 1):
            value = (value << 6) | (data[places[at] + step] & 0x3F)
        points[at] = value
    return places, _kinds()[points]


def cut_pieces(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces begin.  No piece crosses one of ``edges`` (byte positions)."""
    if not len(data):
        return np.empty(0, dtype=np.int64)
    places, kind = _characters(data)
    count = len(kind)
    edges = edges[edges < len(data)]
    edges = edges if places is None else np.searchsorted(places, edges)
    first = np.zeros(count + 1, dtype=bool)
    first[edges] = True
    first[[0, count]] = True
    letters = data if places is None else data[places]
    white = kind == WHITE
    white_before = np.append(False, white[:-1])
    blank_before = np.append(False, letters[:-1] == 32)
    changed = np.append(True, kind[1:] != kind[:-1])
    # The last white character before a word stands alone, or leads the word if it is a blank.
    leads = white & ~first[1:] & ~np.append(white[1:], True)
    begins = first[:-1] | leads | np.where(white, changed, np.where(white_before, ~blank_before, changed))
    marks = np.flatnonzero((letters == 39) & begins)
    for ending in _ENDINGS:
        at = marks[marks + len(ending) < count]
        for step, letter in enumerate(ending, 1):
            at = at[(letters[at + step] == letter) & ~first[at + step]]
        begins[at + 1] = False
        after = at + len(ending) + 1
        begins[after[after < count]] = True
    starts = np.flatnonzero(begins)
    return starts if places is None else places[starts]


class ByteBpe:
    """Vocabulary and merges of one tokenizer file.

    Pieces seen before are remembered in a table of fixed size, in which a piece
    may push another out; that one is then merged again when it comes back.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {token["content"].encode(): token["id"] for token in spec["added_tokens"]}
        letters = _byte_letters()
        self.byte_ids = np.array([vocabulary[letter] for letter in letters], dtype=np.int64)
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        keys = np.array([vocabulary[left] << 32 | vocabulary[right] for left, right in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocabulary[left + right] for left, right in pairs], dtype=np.int64)
        known = {letter: byte for byte, letter in enumerate(letters)}
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(known[letter] for letter in token) \
                if all(letter in known for letter in token) else token.encode()
        for token, number in self.special.items():
            self.token_bytes[number] = token
        self._shift = np.uint64(64 - TABLE_BITS)
        self._seen = np.zeros(1 << TABLE_BITS, dtype=np.uint64)
        self._begins, self._sizes = (np.zeros(1 << TABLE_BITS, dtype=np.int64) for _ in range(2))
        self._pool, self._filled = np.zeros(1 << 20, dtype=np.int32), 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NEVER)

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces, one after another, and their number per piece.

        In every round each piece merges its pair of lowest rank, wherever it occurs.
        """
        ids = self.byte_ids[gather(data, starts, lengths)]
        owner = np.repeat(np.arange(len(starts)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        joined = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.empty(0, bool)
        ranks = np.where(joined, self._rank(ids, np.append(ids[1:], 0)), _NEVER) if len(ids) else ids
        while len(ids):
            firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(firsts, len(ids)))
            best = np.minimum.reduceat(ranks, firsts)
            if (best == _NEVER).any():
                over = np.repeat(best == _NEVER, sizes)
                done.append((owner[over], ids[over]))
                ids, owner, ranks = ids[~over], owner[~over], ranks[~over]
                sizes, best = sizes[best < _NEVER], best[best < _NEVER]
                if not len(ids):
                    break
            hits = np.flatnonzero(ranks == np.repeat(best, sizes))
            # In a run such as "aaaa" every second place starts a merge.
            run = np.flatnonzero(np.append(True, hits[1:] != hits[:-1] + 1))
            hits = hits[(hits - np.repeat(hits[run], np.diff(np.append(run, len(hits))))) % 2 == 0]
            ids[hits] = self._merged[ranks[hits]]
            keep = np.ones(len(ids), dtype=bool)
            keep[hits + 1] = False
            fresh = hits - np.arange(len(hits))
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            redo = np.concatenate([fresh, fresh[fresh > 0] - 1])
            after = np.minimum(redo + 1, len(ids) - 1)
            ranks[redo] = np.where((owner[redo] == owner[after]) & (after > redo),
                                   self._rank(ids[redo], ids[after]), _NEVER)
        owners = np.concatenate([np.empty(0, np.int64), *(part[0] for part in done)])
        order = np.argsort(owners, kind="stable")
        flat = np.concatenate([np.empty(0, np.int64), *(part[1] for part in done)])[order]
        return flat, np.bincount(owners, minlength=len(starts))

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and lengths of all pieces, and which of them are special tokens (by id, else -1)."""
        edges, whole = [offsets[:-1]], []
        for token, number in self.special.items():
            text, at = data.tobytes() if data.size else b"", -1
            while (at := text.find(token, at + 1)) >= 0:
                text_at = int(np.searchsorted(offsets, at, side="right"))
                if at + len(token) <= offsets[text_at]:
                    whole.append((at, at + len(token), number))
        edges.append(np.array([edge for at, end, _ in whole for edge in (at, end)], dtype=np.int64))
        starts = cut_pieces(data, np.unique(np.concatenate(edges)))
        for at, end, _ in whole:
            starts = np.delete(starts, slice(*np.searchsorted(starts, [at + 1, end])))
        special = np.full(len(starts), -1)
        for at, _, number in whole:
            special[np.searchsorted(starts, at)] = number
        return starts, np.diff(np.append(starts, len(data))), special

    def _merged_pieces(self, data: np.ndarray, starts: np.ndarray,
                       lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece lie in the pool, and how many they are."""
        if self._filled > POOL_IDS:
            self._seen[:], self._filled = 0, 0
        keys = hash_pieces(data, starts)
        slots = keys >> self._shift
        begins, sizes = self._begins[slots], self._sizes[slots]
        fresh = np.flatnonzero(self._seen[slots] != keys)
        if len(fresh):
            _, chosen, slot = np.unique(keys[fresh], return_index=True, return_inverse=True)
            chosen = fresh[chosen]
            flat, counts = self.merge(data, starts[chosen], lengths[chosen])
            after = self._filled + len(flat)
            if after > len(self._pool):
                self._pool = np.concatenate([self._pool, np.zeros(after, dtype=np.int32)])
            self._pool[self._filled:after] = flat
            places = self._filled + np.cumsum(counts) - counts
            self._filled = after
            begins[fresh], sizes[fresh] = places[slot], counts[slot]
            # Of pieces that share a slot the last one stays.
            own = slots[chosen]
            self._seen[own], self._begins[own], self._sizes[own] = keys[chosen], places, counts
        return begins, sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the offset at which each text's ids begin."""
        starts, lengths, special = self.pieces(data, offsets)
        begins, sizes = self._merged_pieces(data, starts, lengths)
        marked = special >= 0
        sizes[marked] = 1
        totals = np.concatenate([[0], np.cumsum(sizes)])
        ids = gather(self._pool, begins, sizes)
        ids[totals[:-1][marked]] = special[marked]
        return ids, totals[np.searchsorted(starts, offsets)]


@cache
def load_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, read once per process."""
    return ByteBpe(path)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
