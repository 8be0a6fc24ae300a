"""Vectorised hashing of words, shingles and substrings in Arrow string columns.

A prefix sum of byte codes times powers of an odd number gives the hash of any
substring from two array reads, so no Python code runs per word. All hashes
are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SubstringHasher:
    """Hashes of any byte range of a buffer; equal bytes hash equally wherever they stand."""

    _cache: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, data: np.ndarray, fold: np.ndarray | None = None):
        n = len(data) + 1
        if SubstringHasher._cache is None:
            SubstringHasher._cache = _powers(_BASE, 2 * _BLOCK), _powers(_INVERSE, 2 * _BLOCK)
        up, self._down = SubstringHasher._cache
        if len(up) < n:
            up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        terms = (codes if fold is None else codes[fold])[data]
        terms *= up[: n - 1]
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(raw + (end - start).astype(np.uint64))


def lower_case_table() -> np.ndarray:
    """Maps the bytes A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (nulls are empty)."""
    column = column.fill_null("").cast(pa.large_string())
    if column.offset:
        column = pa.concat_arrays([column])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = _BLOCK) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``size`` bytes of text, a megabyte by default, so that long texts don't add up in memory."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.maximum.accumulate((np.cumsum(sizes) - sizes // 2) // size) if len(sizes) else sizes
    cuts = np.concatenate([[0], np.flatnonzero(piece[1:] != piece[:-1]) + 1, [len(sizes)]])
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if end > start:
            yield batch.slice(start, end - start)


def _blocks(data: np.ndarray, offsets: np.ndarray, space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about a megabyte that cut no word, so memory stays bounded for long texts."""
    start = 0
    while start < len(data):
        end = min(start + _BLOCK, len(data))
        limit = int(offsets[np.searchsorted(offsets, end)])
        while end < limit:
            gap = np.flatnonzero(space[data[end : min(end + 4096, limit)]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + 4096, limit)
        yield start, end
        start = end


def word_hashes(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every row, in order, and the number of words per row; A-Z are lower-cased unless told otherwise."""
    data, offsets = text_bytes(column)
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    fold = lower_case_table() if fold_case else None
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _blocks(data, offsets, space):
        part = data[lo:hi]
        # An edge stands between two bytes where a word starts or ends; row limits are edges as well.
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~space[part]
        begin, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi, "right")] - lo
        both = cuts[inside[cuts] & inside[cuts + 1]]
        begin[both] = end[both] = True
        first, last = np.flatnonzero(begin), np.flatnonzero(end)
        hashes.append(SubstringHasher(part, fold)(first, last))
        starts.append(first + lo)
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), offsets))


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every row and how many each row has.

    A row with fewer words than ``size`` has its whole sequence as one
    shingle; a row without words has none.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    first = np.arange(len(words)) == np.repeat(ends - counts, counts)
    wanted = np.flatnonzero((left >= size) | first)
    length = np.minimum(left[wanted], size)
    total = np.zeros(len(wanted), np.uint64)
    for k in range(size):
        word = np.where(k < length, padded[wanted + k], np.uint64(k + 1))
        total = mix(total + word)
    per_row = np.bincount(row[wanted], minlength=len(counts))
    limits = np.concatenate([[0], np.cumsum(per_row)])
    for start, end in zip(limits[:-1], limits[1:]):
        total[start:end].sort()
    new = np.ones(len(total), bool)
    new[1:] = total[1:] != total[:-1]
    new[limits[:-1][per_row > 0]] = True
    return total[new], np.bincount(row[wanted][new], minlength=len(counts))
