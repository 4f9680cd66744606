"""A manifest of a dataset as a hash tree, against which single records are verified.

Every record is a leaf. The leaves of one source, by id, are hashed 16 at a time into parents, these again, and so on up to the
source's root; the roots of all sources give the dataset's root in the same way. A parent keeps a copy of its hash state from
before each child. To verify a record, the state before its place is resumed with the record's digest and the siblings to its
right, so what lies to its left is never hashed again.

Three levels, 4096 nodes, are one group of a shuffle. Groups are formed from places in the order, so they are of
equal size however many records a source has. Roots are found from the leaves up; siblings are then handed
down, once for each group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasework.llm.work import saved

#: Children of a parent, and levels that one group of a shuffle covers.
CHILDREN, LEVELS = 16, 3
GROUP = CHILDREN**LEVELS
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = "tree long, place long, total long, digest string"
_ABOVE = "tree long, place long, subroot string, siblings array<string>"
_PROVED = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record's values, each as its size in bytes, a colon and its text, or - for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class _Parent:
    """A parent's digest, its children's digests as one text, and the hash states from before each child."""

    def __init__(self, children: list[bytes]):
        self.text, self.states, state = b"".join(children), [], hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def sides(self, slot: int) -> tuple[bytes, bytes]:
        return self.text[:slot * DIGEST], self.text[(slot + 1) * DIGEST:]


def _parents(digests: pd.Series, total: int) -> list[list[_Parent]]:
    """The parents above a group of nodes, level by level; fewer levels where the tree ends within the group."""
    nodes, levels = [d.encode() for d in digests], []
    while len(levels) < LEVELS and (total > GROUP or len(nodes) > 1):
        levels.append([_Parent(nodes[i:i + CHILDREN]) for i in range(0, len(nodes), CHILDREN)])
        nodes = [p.digest for p in levels[-1]]
    return levels


def _root_of_group(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    total = int(nodes["total"].iloc[0])
    levels = _parents(nodes["digest"], total)
    root = levels[-1][0].digest.decode() if levels else nodes["digest"].iloc[0]
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [-(-total // GROUP)], "digest": [root]})


def _siblings_of_nodes(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Each node's siblings up to the root: the text to its left and to its right, level by level."""
    nodes = nodes.sort_values("place")
    levels = _parents(nodes["digest"], int(nodes["total"].iloc[0]))
    later = list(above["siblings"].iloc[0])
    siblings = [[side.decode() for i, level in enumerate(levels) for side in
                 level[at // CHILDREN**(i + 1)].sides(at // CHILDREN**i % CHILDREN)] + later for at in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "subroot": above["subroot"].iloc[0], "siblings": siblings})


def _proved_records(records: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Each record's siblings as one digest, and the root that its claimed digest leads to."""
    records = records.sort_values("place")
    levels = _parents(records["digest"], int(records["total"].iloc[0]))
    later = [side.encode() for side in above["siblings"].iloc[0]]
    resumed = [(hashlib.sha256(left), right) for left, right in zip(later[::2], later[1::2], strict=True)]
    proofs, roots = [], []
    for at, claimed in enumerate(records["claimed"]):
        proof, digest, slot = hashlib.sha256(), claimed.encode(), at
        steps = []
        for level in levels:
            parent, slot, child = level[slot // CHILDREN], slot // CHILDREN, slot % CHILDREN
            left, right = parent.sides(child)
            proof.update(left + right)
            steps.append((parent.states[child], right))
        for side in later:
            proof.update(side)
        for before, right in steps + resumed:
            state = before.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        proofs.append(proof.hexdigest())
        roots.append(digest.decode())
    return pd.DataFrame({"doc_id": records["doc_id"], "leaf": records["digest"], "subroot": above["subroot"].iloc[0],
                         "proof_sha256": proofs, "folded_root": roots})


def _grouped(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / GROUP).alias("group"))


def _levels_up(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes, the roots of their groups, and so on until each tree has one node; no tree has more than ``most`` nodes."""
    steps = [nodes]
    while most > 1:
        steps.append(saved(_grouped(steps[-1].select("tree", "place", "total", "digest")).applyInPandas(_root_of_group, _NODE)))
        most = -(-most // GROUP)
    return steps


def _in_order(leaves: DataFrame) -> DataFrame:
    """Leaves with their source's number (tree), their place in the source and its number of leaves (total).

    Sorted ranges number their own rows. One small row for each source and range tells how many came before.
    """
    keys = ["source", "doc_id", "digest"]
    # Leaves are written before they are sorted: finding the ranges reads them twice.
    ordered = saved(saved(leaves).repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
                    .withColumn("range", F.shiftright("row", 33)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = saved(ordered.groupBy("source", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                   .select(F.col("source").alias("of"), "range", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("source")).alias("total"),
                           (F.dense_rank().over(Window.orderBy("source")) - 1).cast("long").alias("tree")))
    placed = ordered.join(ranges, (ordered["range"] == ranges["range"]) & F.col("source").eqNullSafe(F.col("of")))
    return placed.select("tree", (F.col("row") - F.col("first") + F.col("before")).alias("place"), "total", "digest", "claimed", "doc_id")


def verify_records(docs: DataFrame, copies: Mapping[str, str], fields: Sequence[str] = FIELDS, doc_id: str = "doc_id",
                   source: str = "source") -> DataFrame:
    """Build the manifest of ``docs`` and verify a copy of every record against it, one row per input row.

    ``copies`` maps a field to the column that holds the copy's value; other fields are the same in the copy. Columns: doc_id, leaf (the
    record's digest), subroot (its source's root), root, proof_sha256 (digest of all siblings up to the root), folded_root (the root that
    the copy leads to) and verified (whether that is the manifest's).

    Null values, ids and sources are allowed; a null source is one of its own and comes first. Records with one id are put in the order
    of their digests, so the root doesn't depend on the order of rows. An empty table gives an empty result.
    """
    own = [F.col(f) for f in fields]
    other = [F.col(copies.get(f, f)) for f in fields]
    changed = F.lit(False)
    for field, column in copies.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(column))
    digest = record_digest(*own)
    leaves = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"), digest.alias("digest"),
                         F.when(changed, record_digest(*other)).otherwise(digest).alias("claimed"))
    records = saved(_in_order(leaves))
    most, sources = records.agg(F.coalesce(F.max("total"), F.lit(0)), F.count_distinct("tree")).collect()[0]
    steps = _levels_up(records, most)
    subroots = steps[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(sources).cast("long").alias("total"), "digest")
    top = _levels_up(subroots, sources)
    root = top[-1].select("digest").first()
    above = top[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("siblings"))
    for nodes in reversed(top[:-1]):
        above = saved(_grouped(nodes).cogroup(above.groupBy("tree", "place")).applyInPandas(_siblings_of_nodes, _ABOVE))
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings").join(
        steps[-1].select("tree", F.col("digest").alias("subroot")), "tree").select("tree", "place", "subroot", "siblings")
    for nodes in reversed(steps[1:-1]):
        above = saved(_grouped(nodes).cogroup(above.groupBy("tree", "place")).applyInPandas(_siblings_of_nodes, _ABOVE))
    proved = _grouped(records).cogroup(above.groupBy("tree", "place")).applyInPandas(_proved_records, _PROVED)
    return proved.select("doc_id", "leaf", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.lit(root and root[0])).alias("verified"))
