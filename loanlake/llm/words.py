"""Word spans and hashes of whole batches of texts, computed on Arrow's own buffers.

Texts are handled as UTF-8 bytes: both word rules below separate words by ASCII characters
only, so a byte table decides them exactly and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
CHUNK_BYTES = 2 << 20

_U64 = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words of letters and digits: ASCII letters, ASCII digits and every non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True
#: Words between white space: everything but space and the characters 9 to 13.
NON_SPACE = np.ones(256, bool)
NON_SPACE[9:14] = NON_SPACE[32] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Consecutive texts: their bytes and where each starts and ends in them."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of rows of about ``chunk_bytes``; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    n = len(column)
    if n == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + chunk_bytes, "right")) - 1)
        yield Texts(slice(i, j), data[at[i] : at[j]], at[i:j] - at[i], at[i + 1 : j + 1] - at[i])
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of shifts and odd multiplications)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n``, modulo 2**64."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, CHUNK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which :func:`span_hash` hashes any span."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[values] * powers(_BASE, len(values))[: len(values)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``starts`` to ``ends``; equal bytes give equal hashes."""
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def words(t: Texts, rule: np.ndarray) -> Words:
    """Hashes of the words of each text, A-Z taken as a-z."""
    inside = np.zeros(len(t.data) + 2, bool)
    inside[1:-1] = rule[t.data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    if len(t.data):  # a word never reaches across texts
        edge = t.starts[t.starts < len(t.data)]
        begins[edge] = inside[1:-1][edge]
        edge = t.ends[t.ends > 0] - 1
        stops[edge] = inside[1:-1][edge]
    a, b = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.append(np.searchsorted(a, t.starts), len(a))
    return Words(span_hash(prefix_sums(_LOWER[t.data]), a, b), first)


def grams(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words, and whether they lie within one text."""
    n = len(w.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * _U64(0xD6E8FEB86659FD93) + w.hashes[j : j + n]
    last = np.repeat(w.first[1:], w.counts)[:n]
    return mix(total), np.arange(n) + k <= last


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``bigint``."""
    return x.view(np.int64)


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose rows take ``counts`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), values)
