"""Hashed word shingles of whole text columns, computed per Arrow batch with numpy.

Words are maximal runs of bytes other than space and TAB..CR, with A-Z lower-cased, so the
definition is ``[^\\x20\\x09-\\x0D]+`` on code points as well. A shingle is a sequence of
``size`` neighbouring words; a text with fewer words is one shingle of all its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_MASK = (1 << 64) - 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 4 << 20


def _byte_table() -> np.ndarray:
    """A fixed 64-bit value per byte; A-Z share the values of a-z, white space is 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser that spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACES = [0x20, *range(0x09, 0x0E)]
_BYTE_VALUES = _byte_table()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, row bounds) of a string column; a null counts as an empty text."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, spans=None, values=None) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every word in order, first word index of each row plus the total).

    ``spans`` may cut the text otherwise, as long as every byte but white space is in one span, and
    ``values`` gives the 64-bit value of each byte.
    """
    spans, values = spans or _word_spans, _BYTE_VALUES if values is None else values
    hashes, counts = [], np.zeros(len(bounds) - 1, dtype=np.int64)
    row = 0
    while row < len(bounds) - 1:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _BLOCK_BYTES, side="right")) - 1)
        block, cuts = data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        starts, ends = spans(block, cuts)
        if len(starts):
            hashes.append(_span_hashes(block, starts, ends, values))
            counts[row:stop] = np.diff(np.searchsorted(starts, cuts))
        row = stop
    first = np.concatenate([[0], np.cumsum(counts)])
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), first


def _word_spans(block: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _IS_WORD[block]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = cuts[:-1][cuts[:-1] < len(block)]
    starts[first] = inside[first]
    last = cuts[1:][cuts[1:] > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _span_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte span from running sums, mixed with its length."""
    length = int((ends - starts).max())
    offset = np.arange(len(block), dtype=np.int64)
    owner = np.repeat(starts, ends - starts)
    powers = np.cumprod(np.full(length + 1, _BASE, dtype=np.uint64))
    inside = _IS_WORD[block]
    terms = values[block[inside]] * powers[offset[inside] - owner]
    terms ^= terms >> np.uint64(29)
    sums = np.add.reduceat(terms, np.concatenate([[0], np.cumsum(ends - starts)[:-1]]))
    return mix(sums + (ends - starts).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every shingle in order, repeats included, row bounds into it)."""
    words, first = word_hashes(data, bounds)
    counts = np.diff(first)
    full = np.maximum(counts - size + 1, 0)
    n_shingles = np.where(counts > 0, np.maximum(full, 1), 0)
    cuts = np.concatenate([[0], np.cumsum(n_shingles)])
    out = np.empty(cuts[-1], dtype=np.uint64)
    if len(words) >= size:
        windows = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for k in range(size):
            windows = (windows ^ words[k:len(words) - size + 1 + k]) * np.uint64((0x9FB21C651E98DF25 + 2 * k) & _MASK)
            windows ^= windows >> np.uint64(32)
        rows = np.flatnonzero(full)
        source = np.arange(full.sum()) + np.repeat(first[:-1][rows] - np.cumsum(full[rows]) + full[rows], full[rows])
        target = np.arange(full.sum()) + np.repeat(cuts[:-1][rows] - np.cumsum(full[rows]) + full[rows], full[rows])
        out[target] = mix(windows[source])
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[row])
        for word in words[first[row]:first[row + 1]]:
            value = mix((value ^ word)[None] * np.uint64(0xA24BAED4963EE407))[0]
        out[cuts[row]] = value
    return out, cuts


def distinct_shingles(hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and de-duplicate the shingles of each row; returns (hashes, row bounds)."""
    rows = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    counts = np.bincount(rows[fresh], minlength=len(cuts) - 1)
    return hashes[fresh], np.concatenate([[0], np.cumsum(counts)])
