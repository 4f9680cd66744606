"""Token ids packed into rows of equal length, ready for a training loader.

A document longer than a row is split into full rows and a rest; nothing is lost. Rests are packed
by best-fit decreasing: the longest first, each into the fullest row that still has room, which a
segment tree over remaining capacities finds in logarithmic time. Every task packs its own
documents in windows of a fixed number of tokens, so no text or id is shuffled, memory is
bounded whatever the table's size, and a lost task repeats only its own share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.llm.text import lists, slices

WINDOW_TOKENS = 2_000_000
#: How byte-level tokenizers of this family split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = ("ids binary, n_tokens int, doc_ids array<long>, doc_offsets array<long>, cu_seqlens array<int>, "
          "position_resets array<int>")


class CapacityTree:
    """A segment tree over capacities 0 to ``most``, which finds the smallest one in use from a given size on."""

    def __init__(self, most: int):
        self.width = 1 << most.bit_length()
        self.used = [0] * (2 * self.width)

    def change(self, capacity: int, by: int) -> None:
        node = capacity + self.width
        while node:
            self.used[node] += by
            node >>= 1

    def smallest_from(self, size: int) -> int | None:
        node = size + self.width
        if self.used[node]:
            return size
        while node > 1:
            if not node & 1 and self.used[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node + (not self.used[2 * node])
                return node - self.width
            node >>= 1
        return None


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items (1 to ``capacity`` large) into bins; returns the item numbers of each bin."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    tree = CapacityTree(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room = tree.smallest_from(sizes[item])
        if room is None:
            room, at = capacity, len(bins)
            bins.append([])
        else:
            at = with_room[room].pop()
            tree.change(room, -1)
        bins[at].append(item)
        if left := room - sizes[item]:
            with_room.setdefault(left, []).append(at)
            tree.change(left, 1)
    return bins


def _rows(parts: list[tuple[int | None, int, bytes]], length: int, width: int) -> pa.RecordBatch:
    """Pack (doc_id, offset, ids) parts into rows."""
    bins = best_fit_decreasing([len(p[2]) // width for p in parts], length)
    ids, counts, ends = [], [], []
    for one in bins:
        row = b"".join(parts[i][2] for i in one)
        ids.append(row.ljust(length * width, b"\0"))
        counts.append(len(row) // width)
        ends.append(np.cumsum([0, *(len(parts[i][2]) // width for i in one)]).astype(np.int32))
    at = pa.array(np.cumsum([0, *map(len, bins)]).astype(np.int32))
    flat = [parts[i] for one in bins for i in one]
    resets = [e if e[-1] < length else e[:-1] for e in ends]
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.binary()), pa.array(counts, pa.int32()),
        pa.ListArray.from_arrays(at, pa.array([p[0] for p in flat], pa.int64())),
        pa.ListArray.from_arrays(at, pa.array([p[1] for p in flat], pa.int64())),
        lists(ends, pa.int32()), lists(resets, pa.int32())],
        ["ids", "n_tokens", "doc_ids", "doc_offsets", "cu_seqlens", "position_resets"])


@lru_cache(maxsize=1)
def byte_encoding(ranks: bytes):
    """The tokenizer of a rank file (a base64 token and its id on each line), one for all tasks of a Python worker."""
    import tiktoken

    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})


def _pack(ranks: bytes, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks)
        width = 2 if encoding.n_vocab <= 1 << 16 else 4
        full = length * width
        parts, held = [], 0
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                for doc, text in zip(batch.column(0).slice(row, len(texts)).to_pylist(), texts.to_pylist(), strict=True):
                    ids = np.array(encoding.encode_ordinary(text or ""), f"<u{width}").tobytes()
                    parts += [(doc, at // width, ids[at:at + full]) for at in range(0, len(ids), full)]
                    held += len(ids)
                if held >= WINDOW_TOKENS * width:
                    yield _rows(parts, length, width)
                    parts, held = [], 0
        if parts:
            yield _rows(parts, length, width)
    return run


def packed_rows(docs: DataFrame, ranks_path: str, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all documents with a byte-level rank file and pack them into rows of ``length`` tokens.

    Columns: row_id; ids, the row of the id matrix as little-endian unsigned integers (two bytes each, or four
    for vocabularies over 65,536), zero-padded to ``length``; n_tokens before padding; doc_ids and doc_offsets,
    the document of each segment and the segment's first token in it; cu_seqlens, cumulative segment lengths from
    0 to n_tokens; position_resets, where position ids start again from 0 (the padding, if any, included).
    Special strings inside a text are ordinary text. Documents without a token (null or empty text) have no
    segment; repeated rows have one each. Write the result as Parquet to store it.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    packed = rows.mapInArrow(_pack(Path(ranks_path).read_bytes(), length), SCHEMA)
    return packed.select(F.monotonically_increasing_id().alias("row_id"), "*")
