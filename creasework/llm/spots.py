"""Document fingerprints from spot signatures, and their likeness.

Common words are anchors. Each anchor with the next two content words after it is a spot signature: anchors are spread
through running text and rare in menus and lists, so there are few signatures in prose. Where no anchor is near, as in
menus, lists and other languages, every word starts a signature too. That depends on the words around alone, so an edit
changes the signatures beside it and no others. The fingerprint is the sorted set of signatures; likeness is the Jaccard similarity, and a pair whose
set lengths alone keep it under a bound needs no comparison.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.llm.neardup import linked_sets, set_keys
from creasework.llm.text import lists, mix, slices, words
from creasework.llm.work import saved

CHAIN = 2
#: A word with no anchor among so many words on either side starts a signature itself.
REACH = 4
#: Common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was were with
der die das den dem des ein eine ist und zu von mit auf für im nicht sich auch
le la les un une des du de et est en que qui dans pour par sur au aux
el los las una y es por para con del se su al no lo""".split()
_LETTERS = np.zeros(256, bool)
_LETTERS[48:58] = _LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct spot signatures (32 bits each) of every text; none without words."""
    found = words(texts, _LETTERS)
    n = len(found.hashes)
    anchor = np.isin(found.hashes, words(pa.array(ANCHORS)).hashes)
    doc = np.repeat(np.arange(len(texts)), found.counts)
    near = anchor.copy()
    for step in range(1, min(REACH + 1, n)):
        same = doc[step:] == doc[:-step]
        near[step:] |= anchor[:-step] & same
        near[:-step] |= anchor[step:] & same
    content, starts = np.flatnonzero(~anchor), np.flatnonzero(anchor | ~near)
    chains = found.hashes[starts]
    after = np.searchsorted(content, starts, side="right")
    for step in range(CHAIN):
        at = after + step
        there = at < len(content)
        word = content[np.minimum(at, max(len(content) - 1, 0))] if len(content) else np.zeros(len(starts), np.int64)
        there &= doc[word] == doc[starts] if len(content) else False
        chains = mix(chains + np.where(there, found.hashes[word] if n else 0, np.uint64(0)) + np.uint64(step + 1))
    short = (chains >> np.uint64(32)).astype("<u4")
    bounds = np.searchsorted(starts, found.first)
    return [np.unique(short[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; 0 where their lengths rule out ``least``. Two empty sets are alike."""
    small, large = sorted((a, b), key=len)
    if not len(large):
        return 1.0
    if len(small) < least * len(large) or not len(small):
        return 0.0
    both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return both / (len(a) + len(b) - both)


def fingerprint_text(one: np.ndarray) -> str:
    return base64.b64encode(one.tobytes()).decode()


def compare_fingerprints(rows: DataFrame, key: str, text: str, others: dict[str, str], keep: Sequence[str] = (),
                         least: float = 0.0) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    ``others`` maps a text column to the name of its comparison. Columns: key, the columns of ``keep``, fingerprint, and for
    each comparison NAME NAME_fingerprint and near_NAME (0 to 1). Whole texts are used; null is an empty text, whose fingerprint is empty.
    Equal texts have equal fingerprints and a likeness of 1.
    """
    names = list(others.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1), 1 << 19):
                own = signatures(texts)
                columns = [batch.column(i).slice(row, len(texts)) for i in (0, *range(2 + len(names), batch.num_columns))]
                columns += [pa.array(map(fingerprint_text, own), pa.string())]
                for i in range(len(names)):
                    other = signatures(batch.column(2 + i).slice(row, len(texts)))
                    columns += [pa.array(map(fingerprint_text, other), pa.string()),
                                pa.array([likeness(a, b, least) for a, b in zip(own, other, strict=True)], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", *keep, "fingerprint", *[x for n in names for x in (f"{n}_fingerprint", f"near_{n}")]])

    rows = rows.select(F.col(key).cast("long").alias("key"), text, *others, *keep)
    schema = "key long, " + "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in keep) + "fingerprint string" + "".join(f", {n}_fingerprint string, near_{n} double" for n in names)
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


#: Leading bits of a signature that name its bin in the table of frequencies.
_BINS = 18


def _bin_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many signatures of a batch's fingerprints fall into each bin."""
    for batch in batches:
        values = pc.list_flatten(batch.column(0)).to_numpy(zero_copy_only=False)
        bins, counts = np.unique(values >> (32 - _BINS), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(counts)], ["bin", "n"])


def length_class(n: int, percent: int) -> int:
    """Sets that are ``percent`` alike lie in one class of lengths or in neighbouring ones."""
    return int(math.log(n) / -math.log(percent / 100) + 1e-9)


def buckets_of(one: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The buckets of a fingerprint: its rarest signatures, in its class of lengths and the next.

    Two fingerprints that are ``percent`` alike share so many signatures that one of their rarest is among them, in the same order of rarity.
    The shorter one finds the longer one's class as its next.
    """
    rarest = one[np.lexsort((one, frequency[one >> (32 - _BINS)]))][:len(one) - -(-percent * len(one) // 100) + 1]
    own = length_class(len(one), percent)
    return np.concatenate([mix(rarest.astype(np.uint64) + np.uint64((own + step) << 32)) for step in (0, 1)]).view(np.int64)


def similar_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents that a chain of similar fingerprints joins: doc_id, n_signatures and group_id (the group's smallest doc_id).

    Fingerprints are linked if 100 * shared signatures >= percent * all of both. They meet by class of set length and
    rare signature only, and every link is confirmed on the whole sets. One row per input row. A text without words has no
    signature and stays alone; a null doc_id never names a group that has another id. Other columns are ignored.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1), 1 << 19):
                sets = [one.astype(np.int64) for one in signatures(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(set_keys(sets), pa.binary()), lists(sets, pa.int64())],
                                                 ["doc_id", "node", "shingles"])

    rows = saved(docs.select(F.col(doc_id).cast("long"), text).mapInArrow(sketch, "doc_id long, node binary, shingles array<long>"))
    sets = saved(rows.where("node is not null").groupBy("node").agg(F.any_value("shingles").alias("shingles"), F.min("doc_id").alias("doc_id")))
    frequency = np.zeros(1 << _BINS, np.int64)
    # At most one row for each bin, whatever the number of documents.
    counts = sets.select("shingles").mapInArrow(_bin_counts, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    frequency[counts["bin"].to_numpy(np.int64)] = counts["n"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            values, at = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            found = [buckets_of(values[a:b], frequency, percent) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(found, pa.int64())], ["node", "buckets"])

    members = sets.select("node", "shingles").mapInArrow(place, "node binary, buckets array<long>").select("node", F.explode("buckets").alias("bucket"))
    roots = linked_sets(members, lambda _: sets, percent)
    grouped = sets.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.join(grouped.groupBy("root").agg(F.min("doc_id").alias("group_id")), "root").select("node", "group_id")
    return (rows.select("doc_id", "node", F.size("shingles").cast("long").alias("n_signatures")).join(names, "node", "left")
            .select("doc_id", "n_signatures", F.coalesce("group_id", "doc_id").alias("group_id")))
