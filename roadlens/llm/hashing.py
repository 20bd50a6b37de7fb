"""Vectorised substring and word hashes over Arrow text columns.

Whole batches of documents are hashed at once with NumPy: prefix sums of
``byte * BASE**position`` (modulo 2**64) give the polynomial hash of any
substring from two lookups, so no Python loop runs over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 20

# Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LONG_WORD = 256
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def utf8_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes`` bytes.

    Yields (first row, UTF-8 bytes, row offsets into them). Null texts are
    empty; a single longer text forms a slice of its own.
    """
    column = texts.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, raw_offsets, raw_data = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw_data, dtype=np.uint8) if raw_data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """``base**0 .. base**(size-1)`` modulo 2**64; sizes are rounded up so tables are reused."""
    return _powers(base, max(SLICE_BYTES + 1, 1 << int(size).bit_length()))[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit counts."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def unmix(h: np.ndarray) -> np.ndarray:
    """The values that ``mix`` scrambled."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    h = (h ^ (h >> np.uint64(29)) ^ (h >> np.uint64(58))) * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return h ^ (h >> np.uint64(33))


def prefix_hashes(data: np.ndarray, base: int = BASE) -> np.ndarray:
    """Prefix sums from which ``substring_hashes`` reads any substring's hash."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(base, len(data)), out=out[1:])
    return out


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                     inverse: int = BASE_INVERSE) -> np.ndarray:
    """Hash of every substring [start, end), the same wherever it stands."""
    return mix((prefix[ends] - prefix[starts]) * powers(inverse, len(prefix))[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every word [start, end), eight bytes at a time. Unlike polynomial
    hashes, these don't coincide for long words built to a pattern."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64))
    going = np.flatnonzero(length <= _LONG_WORD)
    for at in range(0, _LONG_WORD, 8):
        going = going[length[going] > at]
        if not len(going):
            break
        part = eight[starts[going] + at] & _FIRST_BYTES[np.minimum(length[going] - at, 8)]
        out[going] = mix((out[going] ^ part) + np.uint64(BASE))
    for i in np.flatnonzero(length > _LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end byte, hash) of every word of the rows; no word crosses rows."""
    inside = _IS_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, word_hashes(_LOWER[data], starts, ends)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every distinct ``size``-word shingle, sorted by both.

    A row with fewer words gives its whole sequence as one shingle, a row
    without words gives none.
    """
    starts, _, hashes = words(data, offsets)
    first = np.searchsorted(starts, offsets[:-1])
    count = np.diff(np.append(first, len(starts)))
    row = np.repeat(np.arange(len(count)), count)
    padded = np.append(hashes, np.zeros(size - 1, np.uint64))
    rows_padded = np.append(row, np.full(size - 1, -1))
    whole = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        same = rows_padded[j:j + len(row)] == row
        whole = whole * np.uint64(BASE) + np.where(same, padded[j:j + len(row)], np.uint64(0))
    place = np.arange(len(row)) - first[row]
    keep = (place + size <= count[row]) | (place == 0)
    row, value = row[keep], mix(whole[keep])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    distinct = np.ones(len(row), dtype=bool)
    distinct[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[distinct], value[distinct]
