"""Words and word hashes of whole Arrow text columns, computed with numpy.

Splitting and hashing work on the UTF-8 bytes of many texts at once, so no
Python object is made per word.  Hashes are 64 bits wide and depend only on the
word's bytes: every task and every run gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_factors = np.ones(1, dtype=np.uint64)


def _place_factors(count: int) -> np.ndarray:
    """An odd factor for each place in a piece.

    They have no pattern: with powers of one number, long words of a regular build would share a hash.
    """
    global _factors
    if len(_factors) < count:
        _factors = mix(np.arange(1, 2 * max(count, 2048), dtype=np.uint64) * _STEP) | np.uint64(1)
    return _factors


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows holding about ``limit`` bytes of text (always whole rows)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    filled = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(filled):
        done = filled[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(filled, done + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset at which each row begins (NULL: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return held[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_pieces(data: np.ndarray, starts: np.ndarray, skipped: np.ndarray | None = None,
                first: tuple[int, ...] = ()) -> np.ndarray:
    """One hash per piece; piece i runs from ``starts[i]`` to the next start.

    ``skipped`` flags byte values that do not count.  With ``first`` the result
    has one row for whole pieces and one for each given number of leading bytes.
    """
    if not len(starts):
        return np.empty((1 + len(first), 0) if first else 0, dtype=np.uint64)
    values = _BYTE_VALUES if skipped is None else np.where(skipped, np.uint64(0), _BYTE_VALUES)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = values[data[starts[0]:]] * _place_factors(int(lengths.max()) + 1)[place]
    whole = mix(np.add.reduceat(terms, starts - starts[0]))
    if not first:
        return whole
    return np.stack([whole, *(mix(np.add.reduceat(np.where(place < count, terms, np.uint64(0)), starts - starts[0]))
                              for count in first)])


def word_starts(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE) -> np.ndarray:
    """Positions at which words begin; ``gaps`` flags the byte values between words.

    No word runs from one text into the next.
    """
    letter = ~gaps[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = letter[edges]
    return np.flatnonzero(begins)


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, and where each text's words begin.

    The second array has one entry more than there are texts.
    """
    starts = word_starts(data, offsets)
    return hash_pieces(data, starts, IS_SPACE), np.searchsorted(starts, offsets)


def word_runs(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, hashes of its runs of ``size`` words; of all its words where it has fewer."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    full = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for place in range(size):
        full += words[place:place + len(full)] * factors[place]
    full = mix(full)
    for first, last in zip(bounds[:-1], bounds[1:]):
        count = last - first
        if count >= size:
            yield full[first:last - size + 1]
        elif count:
            short = (words[first:last] * factors[:count]).sum(dtype=np.uint64) + np.uint64(count)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield full[:0]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]
