"""Words of whole texts as numpy arrays of positions and 64-bit codes.

The operators of this package look at every word of every text.  Splitting
text into Python strings costs more than all later work, so words are found on
the UTF-8 bytes of an Arrow column at once and stand as 64-bit codes.  Equal
words have equal codes; two different words share one with a chance of 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text scanned at once; temporary arrays take about 40 times as much.
SLICE_BYTES = 1 << 19

_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, set for the bytes in the inclusive ``ranges``."""
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


#: Bytes of words that end at ASCII white space.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Words:
    """The words of some texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, where text ``i`` begins at byte
    ``text_start[i]``.
    """

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def string(self, i: int) -> bytes:
        """The bytes of word ``i`` as they stand in the text."""
        return self.data[self.start[i]:self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct stays distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int, _kept: dict = {}) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    have = _kept.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        have = _kept[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts.

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if len(offsets) == 0:
        offsets = np.zeros(1, np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, dtype=np.uint8)[low:high] if data and high > low else np.zeros(0, np.uint8)
    return data, offsets - low


def scan(column: pa.Array, letters: np.ndarray = SPACED, lower: bool = True,
         split: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """Find every word of every text; ``lower`` makes A-Z equal to a-z.

    ``split`` takes all bytes and gives places where another word begins at once.
    """
    data, text_start = text_bytes(column)
    n = len(data)
    codes = _BYTE_CODES.copy()
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    inner = text_start[(text_start > 0) & (text_start < n)]
    if split:
        inner = np.concatenate([inner, split(data)])
    starts, ends, found = [], [], []
    at = 0
    while at < n:
        to = min(n, at + SLICE_BYTES)
        while to < n and letters[data[to - 1]] and letters[data[to]]:
            more = np.flatnonzero(~letters[data[to:to + SLICE_BYTES]])
            to = to + int(more[0]) if len(more) else min(n, to + SLICE_BYTES)
        part = data[at:to]
        word = letters[part]
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        cuts = inner[(inner > at) & (inner < to)] - at
        begins[cuts] = word[cuts]
        stops[cuts - 1] = word[cuts - 1]
        a, b = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * _powers(_BASE, len(part)), out=total[1:])
        found.append(mix((total[b] - total[a]) * _powers(_INVERSE, len(part))[a]))
        starts.append(a + at)
        ends.append(b + at)
        at = to
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    code = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return Words(data, text_start, np.searchsorted(start, text_start), start, end, code)


def windows(code: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` words, one for each first word.

    The runs don't heed the borders of texts; ``whole_windows`` does.
    """
    n = len(code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = code[:n].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += code[i:i + n]
    return mix(total)


def runs(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Codes of the runs ``start:end`` of any length."""
    total = np.zeros(len(code) + 1, dtype=np.uint64)
    np.cumsum(code * _powers(_BASE, len(code)), out=total[1:])
    return mix((total[end] - total[start]) * _powers(_INVERSE, len(code) + 1)[start])


def whole_windows(words: Words, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that lie within one text."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    left = np.repeat(words.first[1:], words.counts())[:n] - np.arange(n)
    return np.flatnonzero(left >= size)


def give_back() -> None:
    """Return freed memory to the system; Python workers live on and would keep it from others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    column = batch.column(batch.schema.get_field_index(text))
    if not len(column):
        return
    sizes = np.diff(text_bytes(column)[1])
    group = np.cumsum(sizes) // limit
    at = 0
    for to in [*(np.flatnonzero(np.diff(group)) + 1), len(sizes)]:
        yield batch.slice(at, to - at)
        at = to
    give_back()
