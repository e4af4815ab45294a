"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A column of texts lies in one Arrow buffer.  Every byte of a multi-byte UTF-8 character is
128 or higher, so word rules stated on ASCII characters can be applied to the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Separators: all ASCII characters but letters and digits, or only white space.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

CHUNK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
# Plain, since functions with a cache of their own don't reach workers without this package.
_POWERS: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Hashes of the words of several texts; text i owns words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    """The first powers of ``base``, at least ``size``; kept for the next call."""
    if len(_POWERS.get(base, ())) < size:
        table = np.full(1 << int(size).bit_length(), base, dtype=np.uint64)
        table[0] = 1
        _POWERS[base] = np.multiply.accumulate(table)
    return _POWERS[base]


def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    codes = np.arange(256, dtype=np.uint64)
    codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return inside, mix(codes + np.uint64(1))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string column and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text stands alone."""
    if batch.num_rows == 0:
        return
    _, offsets = text_buffer(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Hash every word of every text, A to Z lower-cased."""
    raw, offsets = text_buffer(texts)
    n = len(raw)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside, codes = _tables(separators)
    word = inside[raw]
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    starts[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes[raw] * _powers(_BASE, n)[:n], out=sums[1:])
    hashes = (sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), n)[start]
    return Words(mix(hashes), np.searchsorted(start, offsets))
