"""Words and hashes of whole Arrow text columns, as numpy arrays.

Tasks read UTF-8 text straight from the Arrow buffers, about a megabyte at a time, so memory is
bounded by the longest single text and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

#: Byte tables: the byte itself where it belongs to a word, else 0. The first splits at white space;
#: the second lower-cases A-Z and keeps ASCII letters, digits and everything beyond ASCII.
NOT_SPACE = np.arange(256, dtype=np.uint8)
NOT_SPACE[[32, *range(9, 14)]] = 0
PLAIN_WORD = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0
                       for b in range(256)], dtype=np.uint8)
NOT_NEWLINE = np.arange(256, dtype=np.uint8)
NOT_NEWLINE[0], NOT_NEWLINE[10] = 1, 0

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """The step's powers 0..n, and those of its inverse."""
    global _powers
    if _powers.shape[1] <= n:
        p = np.full((2, max(n + 1, CHUNK_BYTES + 1)), 1, dtype=np.uint64)
        p[0, 1:], p[1, 1:] = _STEP, _STEP_BACK
        _powers = np.cumprod(p, axis=1, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Texts:
    """Neighbouring texts of one column: their bytes, and where each text starts (one more at the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Words:
    """Pieces of ``Texts``: byte range and hash of each, and the first word of each text (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of each word's text within the chunk."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``k`` words inside one text."""
        n = max(len(self.hash) - k + 1, 0)
        h = np.zeros(n, dtype=np.uint64)
        for j in range(k):
            h = h * np.uint64(0xD1342543DE82EF95) + self.hash[j:j + n]
        text = self.text
        inside = np.flatnonzero(text[:n] == text[k - 1:k - 1 + n])
        return inside, mix(h[inside])


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Texts]:
    """``column`` in runs of texts of about ``most`` bytes; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(column):
        j = max(int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1, i + 1)
        yield Texts(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def split_words(texts: Texts, table: np.ndarray) -> Words:
    """The words of each text: runs of bytes that ``table`` doesn't map to 0."""
    b = table[texts.data]
    inside = np.concatenate(([False], b != 0, [False]))
    cut = np.zeros(len(b) + 1, dtype=bool)
    cut[texts.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    up, down = _powers_to(len(b))
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[b] * up[:len(b)], dtype=np.uint64)))
    return Words(start, end, mix((total[end] - total[start]) * down[start]), np.searchsorted(start, texts.offsets))
