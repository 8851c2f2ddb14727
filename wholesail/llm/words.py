"""Words and word hashes of whole Arrow batches of texts, without a Python
loop over documents.

A word is a run of bytes outside the separator set; ASCII separators never
occur inside a multi-byte UTF-8 character, so this equals splitting the
decoded text. Word hashes are differences of one running polynomial sum over
the bytes, which makes any word, or any beginning of a word, one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed this many bytes at a time; a longer text goes alone.
SLICE_BYTES = 1 << 18
SLICE_TEXTS = 30_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# White space and ASCII punctuation: what is left are letters, digits and all
# bytes of non-ASCII characters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value per byte, and the same with A-Z as a-z.
_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x1234567)) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    size = 1 << bits
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base & _MASK, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """The words of some texts: word ``i`` covers bytes ``starts[i]`` to
    ``ends[i]`` of ``data``; text ``d`` has words ``first[d]`` to
    ``first[d + 1]`` and bytes ``bounds[d]`` to ``bounds[d + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    fold: bool = True

    def __post_init__(self) -> None:
        self._power, self._inverse = _powers(max(19, int(len(self.data) + 1).bit_length()))
        self._sum = np.zeros(len(self.data) + 1, np.uint64)
        values = _FOLDED_VALUES if self.fold else _BYTE_VALUES
        np.cumsum(values[self.data] * self._power[: len(self.data)], out=self._sum[1:])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return self.span_hashes(self.starts, ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each run of bytes."""
        return mix((self._sum[ends] - self._sum[starts]) * self._inverse[starts])

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: bool = True) -> Iterator[tuple[int, Words]]:
    """``(position of the first text, Words)`` for runs of texts. Null texts
    have no words. With ``fold``, hashes take A-Z as a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        upto = min(max(upto, at + 1), at + SLICE_TEXTS, len(texts))
        yield at, _split(data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at], separators, fold)
        at = upto


def _split(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray, fold: bool) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), fold)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every run of ``size`` words. A text with fewer
    words gives its whole sequence once; one without words gives nothing."""
    hashes = words.hashes()
    per_text = np.diff(words.first)
    n = len(hashes)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        total += hashes[k : k + len(total)] * factors[k]
    text_of = words.text_of
    whole = text_of[: len(total)] == text_of[size - 1 :] if len(total) else np.zeros(0, bool)
    short = np.flatnonzero((per_text > 0) & (per_text < size))
    sums = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = per_text[short] > k
        sums[has] += hashes[words.first[short[has]] + k] * factors[k]
    sums += per_text[short].astype(np.uint64)
    texts = np.concatenate([text_of[: len(total)][whole], short])
    return texts, mix(np.concatenate([total[whole], sums]))
