"""Words of whole Arrow text columns as 64-bit hashes, without making Python strings.

A text column is one buffer of UTF-8 bytes with row offsets. Words are runs of
bytes of a given class, so their borders, hashes and counts come from a few
numpy passes over the buffer. A word's hash is a polynomial over its bytes
(A-Z lower-cased) modulo 2**64, finished by a mixing step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20


def byte_class(separators: bytes | range | list[int]) -> np.ndarray:
    """Table of 256 flags: true for bytes that belong to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words between white space: space and the controls from tab to carriage return.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Letters, digits and everything beyond ASCII; other ASCII characters separate.
ALPHANUMERIC = byte_class([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the finishing step of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_values() -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    return mix((letters + np.uint64(1)) * np.uint64(_MULTIPLIER))


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, for n exponents at least."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, _BLOCK) + 1
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Hashes of all words of a column, in order; row i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a text column; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return ends, raw


def _block_words(raw: np.ndarray, ends: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the rows between ``ends`` (offsets into raw, the first is 0) and the rows' word bounds."""
    up, down = _power_tables(len(raw) + 1)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = word_bytes[raw]
    change = inside[1:] != inside[:-1]
    borders = np.flatnonzero(change)
    starts, stops = borders[::2], borders[1::2]
    inner = np.unique(ends[1:-1])
    inner = inner[(inner > 0) & (inner < len(raw))]
    cut = inner[inside[inner] & inside[inner + 1]] if len(inner) else inner  # a word that runs over a row's end
    if len(cut):
        starts, stops = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([stops, cut]))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[raw] * up[:len(raw)], out=total[1:])
    hashes = mix((total[stops] - total[starts]) * down[starts])
    return hashes, np.searchsorted(starts, ends)


def column_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of every row; rows are taken in blocks of about a megabyte."""
    ends, raw = text_buffers(texts)
    n = len(ends) - 1
    hashes, bounds, row, total = [], [np.zeros(1, dtype=np.int64)], 0, 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + _BLOCK, side="right")) - 1)
        last = min(last, n)
        got, at = _block_words(raw[ends[row]:ends[last]], ends[row:last + 1] - ends[row], word_bytes)
        hashes.append(got)
        bounds.append(at[1:] + total)
        total += len(got)
        row = last
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64), np.concatenate(bounds))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; shorter sequences are one shingle of all their words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += hashes[k:k + n]
        total ^= total >> np.uint64(29)
    return mix(total)


def column_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the row of each; shorter rows have none."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    whole = np.flatnonzero(rows[:n] == rows[size - 1:])
    return shingles(words.hashes, size)[whole], rows[whole]


class HashSet:
    """A fixed set of hashes that most queries miss: a small table of flags answers those."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.flags = np.zeros(1 << 20, dtype=bool)
        self.flags[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` of the members of the set, and which member each is."""
        maybe = np.flatnonzero(self.flags[hashes >> np.uint64(44)])
        at = np.searchsorted(self.hashes, hashes[maybe])
        at[at == len(self.hashes)] = 0
        sure = self.hashes[at] == hashes[maybe] if len(self.hashes) else np.zeros(0, dtype=bool)
        return maybe[sure], at[sure]
