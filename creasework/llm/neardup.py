"""Near-duplicate documents through min-max hashing, with every link confirmed on full sets.

Each document is the set of its distinct five-word shingles. Every permutation of the hash
space gives two signature values, the smallest and the largest permuted shingle, so 64
multiplications a shingle yield 128 values. They are banded four by four; two sets with a
Jaccard similarity of 0.75 share none of the 32 bands with a chance of 5e-6.

Documents with equal sets are one node. In each bucket the most connected node becomes the centre, and all others are
compared with it alone, on their full sets. That settles most groups, since what is similar to the centre is connected.
Members that aren't similar to their centre may still be similar to another member: these few are compared with all
members of the centre's buckets, in blocks of fixed size that any task can take, and only the links that connect
something leave a block. No link that the bands bring together is lost, and no group meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.llm.graph import components
from creasework.llm.rows import packed, row_key
from creasework.llm.text import lists, mix, shingle_sets, slices, words
from creasework.llm.work import saved

PERMUTATIONS = 64
BAND_ROWS = 4
#: Members of each side of a block of comparisons.
BLOCK = 256
_MULTIPLIERS = np.random.default_rng(2024).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_keys(sets: list[np.ndarray]) -> list[bytes | None]:
    """A 16-byte key of each set; equal sets, equal keys. Empty sets have none."""
    out: list[bytes | None] = []
    for one in sets:
        spread = mix(one.view(np.uint64))
        out.append(np.array([spread.sum(dtype=np.uint64), mix(spread).sum(dtype=np.uint64)]).tobytes() if len(one) else None)
    return out


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each of the (non-empty) sets."""
    shingles = np.concatenate(sets).view(np.uint64)
    firsts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    bands = np.zeros((len(sets), 2 * PERMUTATIONS // BAND_ROWS), np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        permuted = shingles * multiplier
        for side, pick in enumerate((np.minimum, np.maximum)):
            band = 2 * (k // BAND_ROWS) + side
            bands[:, band] = mix(bands[:, band] + pick.reduceat(permuted, firsts) + np.uint64(band + 1))
    return bands.view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                sets = shingle_sets(words(texts), size)
                full = [s for s in sets if len(s)]
                rows = iter(_bands(full) if full else ())
                none = np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(texts)), batch.column(2).slice(row, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(set_keys(sets), pa.binary()), lists([next(rows) if len(s) else none for s in sets], pa.int64())],
                    ["doc_id", "row", "n_shingles", "node", "bands"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                sets = shingle_sets(words(texts), size)
                yield pa.RecordBatch.from_arrays([pa.array(set_keys(sets), pa.binary()), lists(sets, pa.int64())], ["node", "shingles"])
    return run


def _linked(both: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (a + b - both)


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (c, c_at), (o, o_at) = ((x.values.to_numpy(zero_copy_only=False), x.offsets.to_numpy())
                                    for x in (batch.column("centre_set"), batch.column("own_set")))
            both = np.zeros(len(batch), np.int64)
            for i in range(len(batch)):
                centre, own = c[c_at[i]:c_at[i + 1]], o[o_at[i]:o_at[i + 1]]
                both[i] = (centre[np.minimum(np.searchsorted(centre, own), len(centre) - 1)] == own).sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("centre"), batch.column("node"), pa.array(_linked(both, np.diff(c_at), np.diff(o_at), percent))],
                ["centre", "node", "linked"])
    return run


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of a with all of b, a few thousand shared elements at a time."""
    values = [np.concatenate(side) for side in (a, b)]
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (a, b)]
    shared = np.intersect1d(*values)
    out = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(shared), 4096):
        part = shared[at:at + 4096]
        marks = []
        for value, owner, side in zip(values, owners, (a, b), strict=True):
            place = np.minimum(np.searchsorted(part, value), len(part) - 1)
            there = part[place] == value
            mark = np.zeros((len(side), len(part)), np.float32)
            mark[owner[there], place[there]] = 1
            marks.append(mark)
        out += marks[0] @ marks[1].T
    return out.astype(np.int64)


def _block_links(percent: int):
    """Links between the open members of a block and its other members, as few as connect the same."""
    def run(block: pa.Table) -> pa.Table:
        is_open = block.column("open").to_numpy()
        nodes = np.array(block.column("node").to_pylist(), object)
        column = block.column("shingles").combine_chunks()
        values, at = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        sides = [np.flatnonzero(is_open), np.flatnonzero(~is_open)]
        links = np.zeros((len(sides[0]), len(sides[1])), bool)
        if links.size:
            sets = [[values[at[i]:at[i + 1]] for i in side] for side in sides]
            links = _linked(_overlaps(*sets), *np.meshgrid(*[np.array([len(s) for s in side]) for side in sets], indexing="ij"), percent)
            links &= nodes[sides[0]][:, None] != nodes[sides[1]][None, :]
        rows, labels = np.arange(len(sides[0])), np.full(len(sides[1]), len(sides[0]))
        while links.any():  # the smallest row number spreads along the links
            labels = np.where(links, rows[:, None], len(rows)).min(0)
            spread = np.minimum(rows, np.where(links, labels[None, :], len(rows)).min(1))
            if (spread == rows).all():
                break
            rows = spread
        pairs = [(nodes[sides[0][i]], nodes[sides[0][r]]) for i, r in enumerate(rows) if i != r]
        pairs += [(nodes[sides[1][i]], nodes[sides[0][r]]) for i, r in enumerate(labels) if r < len(rows)]
        return pa.table({"centre": pa.array([p[0] for p in pairs], pa.binary()), "node": pa.array([p[1] for p in pairs], pa.binary())})
    return run


def _links_beside_centres(compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (centre, node) of members that aren't linked with their centre to the centre's other members."""
    counts = (compared.groupBy("centre").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("n_open"))
              .where("n > 1 and n_open > 0")
              .select("centre", F.ceil(F.col("n") / BLOCK).cast("int").alias("across"), F.ceil(F.col("n_open") / BLOCK).cast("int").alias("down")))
    members = compared.join(counts, "centre")

    def side(rows: DataFrame, opened: bool) -> DataFrame:
        own, other = ("down", "across") if opened else ("across", "down")
        return (rows.withColumn(f"{own}_block", F.pmod(F.xxhash64("node", F.lit(own)), F.col(own)).cast("int"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("centre", "node", "across_block", "down_block", F.lit(opened).alias("open")))

    blocks = side(members, False).unionByName(side(members.where("not linked"), True)).join(sets, "node")
    return blocks.groupBy("centre", "across_block", "down_block").applyInArrow(_block_links(percent), "centre binary, node binary")


def _centred(members: DataFrame) -> DataFrame:
    """Distinct (centre, node) pairs of buckets given as (bucket, node, reach); centres have the largest reach."""
    centres = members.groupBy("bucket").agg(F.max(F.struct("reach", "node")).alias("top"))
    pairs = members.join(centres.select("bucket", F.col("top.node").alias("centre")), "bucket")
    return pairs.where("node != centre").select("centre", "node").distinct()


def linked_sets(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The root of each set's group (node, root), for sets that are linked with any other.

    ``members`` (bucket, node) says which sets may be similar: those in one bucket. ``sets_of`` gives the elements (node,
    shingles, sorted) of some nodes; links have 100 * intersection >= percent * union.
    """
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared, "bucket"))
    reach = members.groupBy("node").agg(F.sum("n").alias("reach"))
    pairs = saved(_centred(members.join(reach, "node").select("bucket", "node", "reach")))
    sets = sets_of(reach)
    compared = saved(
        pairs.join(sets.select("node", F.col("shingles").alias("own_set")), "node")
        .join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("centre_set")), "centre")
        .select("centre", "node", "centre_set", "own_set")
        .mapInArrow(_compare(percent), "centre binary, node binary, linked boolean"))
    links = compared.where("linked").select("centre", "node").union(_links_beside_centres(compared, sets, percent))
    return components(links, "centre", "node")


def _groups(docs: DataFrame, doc_id: str, text: str, words_per_shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """All rows (doc_id, row, n_shingles, node), and the root of each node's group (node, root)."""
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), row_key(doc_id, text).alias("row"))
    sketch = saved(keyed.mapInArrow(_signatures(words_per_shingle), "doc_id long, row long, n_shingles long, node binary, bands array<long>"))
    nodes = sketch.where("node is not null").groupBy("node").agg(F.any_value("bands").alias("bands"))

    def full_sets(found: DataFrame) -> DataFrame:
        wanted = keyed.join(found.join(sketch, "node").groupBy("node").agg(F.min("row").alias("row")).select("row"), "row", "left_semi")
        return saved(wanted.select("text")
                     .mapInArrow(_full_sets(words_per_shingle), "node binary, shingles array<long>")
                     .where("node is not null").groupBy("node").agg(F.any_value("shingles").alias("shingles")))

    roots = linked_sets(nodes.select("node", F.explode("bands").alias("bucket")), full_sets, percent)
    return sketch.drop("bands"), nodes.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents that a chain of similar documents joins: one row per input row.

    Columns: doc_id, n_shingles (long), component_id (smallest doc_id of the group) and kept (whether
    this row is that document). Documents whose sets have 100 * intersection >= percent * union are linked.
    Words are runs without white space, with A-Z in lower case. A null or empty text, or one of white space,
    has no shingle and stays alone. Repeated rows come out as often as they came in; a null doc_id is a
    member like others but never names a group that has another id. Other columns are ignored.
    """
    sketch, roots = _groups(docs, doc_id, text, words_per_shingle, percent)
    grouped = sketch.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(roots, "node")
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    firsts = grouped.join(least, "root").select("node", "component_id")
    return (sketch.select("doc_id", "n_shingles", "node").join(firsts, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def distinct_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 5,
                       percent: int = 75) -> DataFrame:
    """One document of each group that ``near_duplicates`` finds, with all columns: the one with the smallest id, null last.

    Ids may be null or name several texts. Documents without words stay, but rows alike in id and text are one document.
    """
    sketch, roots = _groups(docs, doc_id, text, words_per_shingle, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    firsts = sketch.where("node is not null").groupBy("node").agg(first).join(roots, "node").groupBy("root").agg(F.min("first").alias("first"))
    kept = firsts.select(F.col("first.row").alias("row")).union(sketch.where("node is null").select("row"))
    return packed(docs, row_key(doc_id, text).alias("row")).join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
