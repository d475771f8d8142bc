"""Word and shingle hashes of many texts at once, computed on the raw bytes of an Arrow column.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Every word gets a
64-bit hash and every run of ``size`` words a 64-bit hash of its word hashes, so that equal words
and equal shingles have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES[_IS_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(CHUNK_BYTES)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's factor, from 1 up, and of its inverse, from 0 up."""
    back = np.full(length, _BACK, dtype=np.uint64)
    back[:1] = 1
    return np.cumprod(np.full(length, _STEP, dtype=np.uint64)), np.cumprod(back)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about CHUNK_BYTES.

    Yields the first row, the row after the last, the bytes and the row boundaries in them. A
    null text has no bytes.
    """
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, the byte where it starts, and each row's first word (one more at the end)."""
    filled = ~_IS_SPACE[data]
    starts = filled.copy()
    starts[1:] &= ~filled[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = filled[edges]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), first, np.zeros(len(bounds), dtype=np.int64)
    # Powers run on over the whole chunk; the inverse at a word's start makes them begin anew there.
    powers, back = _chunk_powers() if len(data) <= CHUNK_BYTES else _powers(len(data))
    sums = np.add.reduceat(_BYTE_VALUES[data] * powers[:len(data)], first)
    return mix(sums * back[first]), first, np.searchsorted(first, bounds)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words inside a row, and each row's first shingle.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(rows)
    if not len(words):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(rows), dtype=np.int64)
    padded = np.concatenate([words, np.zeros(size - 1, dtype=np.uint64)])
    hashes = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        hashes = mix(hashes * _STEP + padded[k:k + len(words)] + np.uint64(k + 1))
    keep = np.ones(len(words), dtype=bool)
    for k in range(1, size):
        last = rows[1:][counts >= k] - k
        keep[last] = False
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, dtype=np.uint64)
        for k, word in enumerate(words[rows[row]:rows[row + 1]]):
            value = mix(value * _STEP + word + np.uint64(k + 1))
        hashes[rows[row]] = value[0] ^ np.uint64(counts[row])
        keep[rows[row]] = True
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return hashes[keep], np.concatenate([[0], np.cumsum(sizes)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Sorting is several times faster here than ``np.unique``, which hashes."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles."""
    for _, _, data, bounds in text_chunks(texts):
        words, _, rows = word_hashes(data, bounds)
        hashes, firsts = shingle_hashes(words, rows, size)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            yield distinct(hashes[a:b])
