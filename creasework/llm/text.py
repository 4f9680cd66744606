"""Words and word shingles of Arrow string columns, computed on whole batches with numpy.

A word's hash depends on its bytes alone, so equal words hash alike on every executor. Two
different words, or shingles, share one of the 64-bit hashes with a chance of about
5e-20 a pair; sets of hashes therefore stand for sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: True for bytes of words that white space (space and tab to carriage return) separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = 1 << max(20, (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of some texts: byte ranges in ``data`` (as given), a hash each, and for text i
    the word numbers first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's position in its text, and the word count of that text."""
        counts = self.counts
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], counts), np.repeat(counts, counts)


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of rows with about ``most_bytes`` of text (one row may hold more)."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    row, before = 0, 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield row, texts.slice(row, stop - row)
        row, before = stop, int(ends[stop - 1])


def words(texts: pa.Array, in_word: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Split texts into maximal runs of ``in_word`` bytes; hashes ignore the case of A-Z if ``lower``."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = in_word[data]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[offsets[1:] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _power_table(len(data))
    codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_sets(found: Words, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted signed hashes.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    place, count = found.places()
    sums = np.zeros(len(place), np.uint64)
    for j in range(min(size, len(place))):
        ahead = np.zeros(len(place), np.uint64)
        ahead[:len(place) - j] = found.hashes[j:]
        ahead[place + j >= count] = 0
        sums += ahead * _PLACES[j]
    starts_one = (place + size <= count) | ((place == 0) & (count < size))
    hashes = mix(sums[starts_one]).view(np.int64)
    bounds = np.concatenate(([0], np.cumsum(starts_one)))[found.first]
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from numpy rows."""
    ends = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, kind.to_pandas_dtype())
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
