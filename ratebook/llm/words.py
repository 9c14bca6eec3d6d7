"""Words, their hashes and their shingles, for whole Arrow columns of text at once.

Texts are split on bytes with numpy; A-Z count as a-z. Hashes have 64 bits.
Work goes in blocks of a few megabytes of text, so memory follows the longest
single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

#: Bytes that end a word: the ASCII white space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that end a word made of ASCII letters, digits and all non-ASCII characters.
SYMBOLS = np.ones(256, dtype=bool)
SYMBOLS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


class Words(NamedTuple):
    """The words of a block: ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A hash of each word's bytes, by default with A-Z as a-z."""
        data = LOWER[self.data] if lower else self.data
        up, down = _power("up", len(self.data), BASE), _power("down", len(self.data), pow(BASE, -1, 1 << 64))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def _power(name: str, size: int, base: int) -> np.ndarray:
    """base ** 0, base ** 1, … modulo 2 ** 64, kept for the next block."""
    if len(_powers[name]) < size:
        factors = np.full(max(size, BLOCK_BYTES // 4), base, dtype=np.uint64)
        factors[0] = 1
        _powers[name] = np.cumprod(factors)
    return _powers[name][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``size`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right"))
        stop = max(start + 1, stop)
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Find the words of each text; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # words don't run on into the next text
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def shingles(words: Words, length: int = 5) -> list[np.ndarray]:
    """The distinct runs of ``length`` words of each text, as sorted hashes.

    A shorter text is one shingle, its whole word sequence; a text without words has none.
    """
    hashes, first = words.hashes(), words.first
    weights = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(len(hashes) - length + 1, 0), dtype=np.uint64)
    for i, weight in enumerate(weights):
        runs += hashes[i : i + len(runs)] * weight
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= length:
            out.append(np.unique(runs[a : b - length + 1]))
        elif b > a:
            whole = (hashes[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
