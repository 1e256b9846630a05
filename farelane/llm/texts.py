"""Word boundaries and rolling hashes of Arrow text columns, in numpy.

A column is handled as one byte buffer, so the cost per document is small
and long texts need no special case. Words are runs of bytes other than
ASCII white space; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers = {_BASE: np.ones(1, np.uint64), _UNBASE: np.ones(1, np.uint64)}


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column with about `limit` bytes each, one text at least; nulls become empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        base = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(begin, end - begin).cast(pa.large_string()).fill_null("")
        begin = end


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


class Rolling:
    """Hashes of any stretches of a sequence from one running sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power(_UNBASE, len(self.sums))[starts]
        return mix((self.sums[ends] - self.sums[starts]) * back + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of one slice of texts. `doc` is each word's text, `first` each text's first word.

    With `lower`, A-Z are taken in lower case.
    """

    texts: pa.Array
    lower: bool = False

    def __post_init__(self) -> None:
        offsets = _offsets(self.texts)
        buffer = self.texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        if self.lower:
            self.data = _LOWER[self.data]
        self.offsets = offsets - offsets[0]
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = ~_SPACE[self.data]
        self.solid = solid[1:-1]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        self.starts = np.flatnonzero(solid[1:] & (cut | ~solid[:-1]))
        self.ends = np.flatnonzero(solid[:-1] & (cut | ~solid[1:]))
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def bytes_rolling(self) -> Rolling:
        return Rolling(_BYTE[self.data])

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.bytes_rolling.hashes(self.starts, self.ends)

    @cached_property
    def words_rolling(self) -> Rolling:
        return Rolling(self.hashes)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words inside one text."""
        at = np.arange(max(0, len(self.starts) - n + 1))
        at = at[self.doc[at] == self.doc[at + n - 1]] if len(at) else at
        return at, self.words_rolling.hashes(at, at + n)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])


def repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of entries equal to an earlier one, and to any other one, of the same text."""
    keys = hashes + doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    values = np.sort(keys)
    values = np.unique(values[1:][values[1:] == values[:-1]])
    later, some = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    if len(values):
        some = values[np.minimum(np.searchsorted(values, keys), len(values) - 1)] == keys
        at = np.flatnonzero(some)
        later[at] = True
        later[at[np.unique(keys[at], return_index=True)[1]]] = False
    return later, some
