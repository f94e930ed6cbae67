"""NumPy views and hashes of whole Arrow text batches, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[LOWER]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary array and its row offsets, nulls as empty.

    The result has one offset more than there are rows and starts at 0.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def slice_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of every slice ``data[start:end]``, from running sums of a polynomial."""
    powers = np.full(len(data), _BASE, dtype=np.uint64)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    powers *= codes[data]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(powers, out=sums[1:])
    powers[:] = _BASE_INVERSE
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[end] - sums[start]) * powers[start])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (A-Z lower-cased, split at ASCII white space).

    Returns the hashes in text order and the first word's index of each row,
    with the total count at the end.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~WHITE_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = slice_hashes(data, start, end, _LOWER_CODES)
    return hashes, np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each row's word shingles, sorted by row.

    A row with fewer than ``size`` words, but at least one, has its whole
    sequence as the only shingle. Returns row numbers and hashes.
    """
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    if not len(words):
        return rows, words
    shingles = words.copy()
    for k in range(1, size):
        shingles[:-k] = mix(shingles[:-k] * np.uint64(3) + words[k:], k)
    position = np.arange(len(words)) - first[rows]
    whole = counts[rows] - position >= size
    short = (counts > 0) & (counts < size)
    for row in np.flatnonzero(short):
        value = words[first[row] : first[row] + 1]
        for k in range(1, counts[row]):
            value = mix(value * np.uint64(3) + words[first[row] + k], k)
        shingles[first[row]] = mix(value, 1000 + int(counts[row]))[0]
        whole[first[row]] = True
    rows, shingles = rows[whole], shingles[whole]
    order = np.lexsort((shingles, rows))
    rows, shingles = rows[order], shingles[order]
    fresh = np.ones(len(rows), dtype=bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
    return rows[fresh], shingles[fresh]
