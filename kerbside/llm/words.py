"""Words of many texts at once, as 64-bit hashes computed on Arrow's text buffers.

A text column arrives from Spark as one buffer of UTF-8 bytes with offsets.
Finding word bounds and hashing words are array operations on that buffer,
so no Python object is made per word. A word's hash is the sum of a random
number per byte times a power that depends on the byte's place in the word;
running sums over the buffer give it for any span in constant time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes handled at a time: large enough to amortise calls, small enough that the
# eight-byte arrays made for each byte stay within the processor's cache.
BLOCK_BYTES = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2**64."""
    if len(_powers[factor]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps, dtype=np.uint64)
    return _powers[factor][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all of its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of ``texts`` consecutive texts: bounds in ``data`` and the text each belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    texts: int

    @functools.cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * powers(_FACTOR, len(self.data)), out=sums[1:])
        return sums

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash per word, or per leading ``longest`` bytes of it."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        total = self._sums[end] - self._sums[self.start]
        return mixed(total * powers(_INVERSE, len(self.data) + 1)[self.start])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        return np.bincount(self.text, values, self.texts)


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and offsets of runs of texts that hold about ``BLOCK_BYTES`` together; null is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Words of the texts in ``data``.

    ``kinds`` gives each byte a class, 0 for separators; a word is a run of
    one class. By default every byte but ASCII white space is one class.
    """
    kind = (~SPACE).astype(np.uint8)[data] if kinds is None else kinds[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    bounds = np.append(np.flatnonzero(begins), len(data))
    word = kind[bounds[:-1]] > 0 if len(data) else np.zeros(0, bool)
    start, end = bounds[:-1][word], bounds[1:][word]
    return Words(data, start, end, np.searchsorted(offsets, start, "right") - 1, len(offsets) - 1)
