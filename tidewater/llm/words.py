"""Words of whole texts as 64-bit hashes, computed for many texts at once.

The hash of a word is a polynomial over its bytes, and the hash of a run of
words is a polynomial over the hashes of its words. Prefix sums make every
run's hash one subtraction and one product, so shingles and rolling windows
of any length cost the same per word. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; the working arrays take about 40 times as much.
SLICE_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class _Powers:
    """Powers of the base and of its inverse, kept as long as ever needed."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self._up):
            size = max(n, 2 * len(self._up))
            factors = np.full(size, _BASE, dtype=np.uint64)
            factors[0] = 1
            self._up = np.multiply.accumulate(factors)
            factors[1:] = _BASE_INVERSE
            self._down = np.multiply.accumulate(factors)
        return self._up[:n], self._down[:n]


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    up, _ = _powers.get(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return sums


def _run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = _powers.get(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


@dataclass
class Words:
    """Word hashes of several texts, one after another."""

    offsets: np.ndarray  # text i has the words offsets[i] to offsets[i + 1]
    hashes: np.ndarray
    #: All texts' bytes, lower-cased if the words are, and where each word begins and ends in them.
    data: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint8))
    start: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    end: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __post_init__(self) -> None:
        self._sums = _prefix_sums(self.hashes)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and per text where its runs begin."""
        per_text = np.maximum(self.counts() - size + 1, 0)
        offsets = np.concatenate(([0], np.cumsum(per_text)))
        start = np.arange(offsets[-1]) + np.repeat(self.offsets[:-1] - offsets[:-1], per_text)
        return _run_hashes(self._sums, start, start + size), offsets

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``windows``; a text of fewer words, but not none, is one run."""
        counts = self.counts()
        per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        offsets = np.concatenate(([0], np.cumsum(per_text)))
        start = np.arange(offsets[-1]) + np.repeat(self.offsets[:-1] - offsets[:-1], per_text)
        end = np.minimum(start + size, np.repeat(self.offsets[1:], per_text))
        return _run_hashes(self._sums, start, end), offsets


def hash_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _IS_SPACE) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of each text (null: none); ``lower`` folds A-Z.

    ``between`` marks other byte values that separate words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return Words(np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    is_word = ~between[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = is_word[heads]  # words never run on into the next text
    last = is_word.copy()
    last[:-1] &= first[1:] | ~is_word[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    data = _LOWER[data] if lower else data
    return Words(np.searchsorted(start, bounds), _run_hashes(_prefix_sums(_BYTE_VALUES[data]), start, end), data, start, end)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each, or one longer text alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    begin = total = 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > max_bytes:
            yield begin, i
            begin, total = i, 0
        total += int(size)
    if begin < len(sizes):
        yield begin, len(sizes)
