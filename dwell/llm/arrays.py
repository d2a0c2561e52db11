"""Words of many texts at once as NumPy arrays: where they are, which row has them, and their hashes.

Texts are read as the UTF-8 bytes that Arrow already holds, so no Python
string is made for a word.  Hashes have 64 bits and depend on the bytes only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled so many bytes at a time; a longer text is handled alone.
SLICE_BYTES = 500_000

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: A random number for each byte value, and the same with A-Z as a-z.
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """All words of some texts in order: row, first byte, end, and hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of consecutive texts and the offset of each; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def runs(data: np.ndarray, inside: np.ndarray, offsets: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> Words:
    """The longest runs of marked bytes within each text, hashed."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    opens[edges] |= inside[edges]
    at = np.flatnonzero(inside)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    start = np.flatnonzero(opens)
    first = np.flatnonzero(opens[at])
    length = np.diff(first, append=len(at))
    place = at - np.repeat(start, length)
    powers = np.multiply.accumulate(np.full(int(length.max()), _STEP))
    hashes = np.add.reduceat(codes[data[at]] * powers[place], first)
    return Words(np.searchsorted(offsets, start, "right") - 1, start, start + length, mix(hashes))


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> Words:
    """Words of the texts; with ``fold``, A-Z hash like a-z."""
    return runs(data, ~_BLANK[data], offsets, _FOLDED_CODES if fold else _BYTE_CODES)


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of all ``width`` consecutive words within one text."""
    n = len(found.row) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(found.row[:n] == found.row[width - 1 :])
    hashes = np.zeros(len(first), np.uint64)
    for k in range(width):
        hashes = hashes * _STEP + found.hash[first + k]
    return first, mix(hashes)
