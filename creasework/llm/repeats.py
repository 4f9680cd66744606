"""Periodic runs of words: passages that come three times or more in a row.

A run is a stretch of words with a smallest period q (words q apart are equal) that no neighbouring word extends. Runs of
long periods are found by minimizers at several scales. At each scale every word starts a block of L words, and of each window of
neighbouring blocks the one with the smallest hash is picked. A scale serves periods from L/1.5 to L. Inside a run of such a
period the windows one period apart are equal, so their picks are one period apart and equal too. No equal pick lies between
them: two equal blocks closer than the period would give the run a smaller one. So neighbouring equal picks of a text name the period,
and the run is extended from there word by word. Periods too short for blocks are scanned directly, word against word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.llm.text import Words, mix, slices, words

#: A run has so many words and so many periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods up to this are scanned directly: three of them are no longer than the shortest run.
SHORT = LEAST_WORDS // LEAST_PERIODS
_ODD = np.uint64(0xD6E8FEB86659FD93)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places on, 0 beyond the end."""
    out = np.zeros_like(values)
    out[:len(values) - by] = values[by:]
    return out


def _smallest(blocks: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest value of every ``width`` neighbours, the first of equal ones."""
    bits = np.uint64((1 << len(blocks).bit_length()) - 1)
    least = (blocks & ~bits) | np.arange(len(blocks), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    places = (least & bits).astype(np.int64)
    return places[np.concatenate(([True], places[1:] != places[:-1]))]


def _short_runs(found: Words, left: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of runs with periods up to ``SHORT``, found by comparing each word with the one a period on."""
    for period in range(1, min(SHORT, len(left) - 1) + 1):
        same = (found.hashes[period:] == found.hashes[:-period]) & (left[:-period] > period)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= LEAST_WORDS
        yield from ((int(a), int(b), period) for a, b in zip(starts[long], ends[long], strict=True))


def _seeds(found: Words, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each scale the places of equal neighbouring picks and their distances, by distance and then place."""
    at, name, total = np.arange(len(left)), found.hashes, np.repeat(found.counts, found.counts)
    size, shortest = 1, SHORT + 1
    while True:
        enough = total >= LEAST_PERIODS * shortest
        at, name, total, left = at[enough], name[enough], total[enough], left[enough]
        if not len(at):
            return
        length = 3 * shortest // 2
        while 2 * size <= length:
            name, size = mix(name * _ODD + _ahead(name, size)), 2 * size
        blocks = mix(name * _ODD + _ahead(name, length - size))
        blocks[left < length] = np.uint64(2**64 - 1)
        picks = _smallest(blocks, 2 * shortest - length + 1)
        picks = picks[left[picks] >= length]
        keys = mix(blocks[picks] + (at[picks] + left[picks]).astype(np.uint64) * _ODD)
        order = np.argsort(keys, kind="stable")
        first, second = order[:-1], order[1:]
        distance = at[picks[second]] - at[picks[first]]
        fits = (keys[first] == keys[second]) & (distance >= shortest) & (distance <= length)
        places, periods = at[picks[first[fits]]], distance[fits]
        order = np.lexsort((places, periods))
        yield places[order], periods[order]
        shortest = length + 1


def _reach(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two stretches have in common from their start."""
    done, step = 0, 64
    most = min(len(one), len(other))
    while done < most:
        same = one[done:done + step][:most - done] == other[done:done + step][:most - done]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), 2 * step
    return most


def runs_of(found: Words) -> list[list[tuple[int, int, int]]]:
    """Each text's runs as (start, length, period) in words, by start and then period."""
    place, total = found.places()
    left = total - place
    periods: dict[tuple[int, int], int] = {}
    for start, end, period in _short_runs(found, left):
        periods.setdefault((start, end), period)
    for places, distances in _seeds(found, left):
        known, covered = 0, 0
        for at, period in zip(places.tolist(), distances.tolist(), strict=True):
            if period == known and at < covered:
                continue
            low, high = at - int(place[at]), at + int(left[at])
            end = at + period + _reach(found.hashes[at:high - period], found.hashes[at + period:high])
            start = at - _reach(found.hashes[low:at][::-1], found.hashes[low:at + period][::-1])
            known, covered = period, end - period
            if end - start >= LEAST_PERIODS * period:
                # A multiple of the smallest period spans the same stretch.
                periods[start, end] = min(period, periods.get((start, end), period))
    out: list[list[tuple[int, int, int]]] = [[] for _ in found.counts]
    texts = np.searchsorted(found.first, [start for start, _ in periods], side="right") - 1
    for text, ((start, end), period) in zip(texts.tolist(), periods.items(), strict=True):
        out[text].append((start - int(found.first[text]), end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def _collapsed(texts: pa.Array, found: Words, runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    """The texts without the words that a run repeats after its first period; one space between words."""
    change = np.zeros(len(found.starts) + 1, np.int64)
    for first, of_text in zip(found.first.tolist(), runs, strict=False):
        for start, length, period in of_text:
            change[first + start + period] += 1
            change[first + start + length] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = np.searchsorted(found.first, kept, side="right")
    # A word that isn't a text's last is followed by white space; its first byte becomes the one space that stays.
    spaced = np.concatenate((text[1:] == text[:-1], np.zeros(min(len(kept), 1), bool)))
    data = found.data.copy()
    data[found.ends[kept[spaced]]] = 32
    inside = np.zeros(len(data) + 2, np.int8)
    inside[found.starts[kept]] += 1
    inside[found.ends[kept] + spaced] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:len(data)].astype(bool)
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate(([0], np.cumsum(inside)))[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]
    out = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))
    return out.cast(pa.string())


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every run of every text: doc_id, runs (start, length and period, in words) and collapsed, one row per input row.

    Words are separated by white space and compared exactly. Runs come by start, then period. ``collapsed`` has what is left when only the
    first period of each run stays, with single spaces between words. Null and empty texts have no runs and collapse to an
    empty text. Rows may repeat and ids may be null; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                found = words(texts, lower=False)
                runs = runs_of(found)
                values = [dict(zip(("start", "length", "period"), r, strict=True)) for of_text in runs for r in of_text]
                ends = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values, _RUN)),
                     _collapsed(texts, found, runs)], ["key", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).cast("long").alias("key"), F.col(text))
    found = rows.mapInArrow(run, "key long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("key", doc_id)
