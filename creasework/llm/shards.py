"""Documents to shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards. From the root, each document draws once for every child of a node,
from its id and the child's name, scaled by the child's weight, and goes to the best draw. When a weight
changes, documents move only into (or out of) that subtree, as all other draws stay as they were.
A region holds two racks and a rack two shards; further shards open further regions, so one more shard
beyond full regions is a subtree of its own and takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_A_RACK, RACKS_A_REGION = 2, 2
#: Groups in which the documents of a shard are numbered; each is a small part of any table.
SLOT_GROUPS = 1024


def shard_tree(count: int) -> dict[int, dict[int, list[int]]]:
    """Regions, their racks, and the racks' shards, for ``count`` shards of equal weight."""
    tree: dict[int, dict[int, list[int]]] = {}
    for shard in range(count):
        rack = shard // SHARDS_A_RACK
        tree.setdefault(rack // RACKS_A_REGION, {}).setdefault(rack, []).append(shard)
    return tree


def _best(key: Column, level: str, weights: dict[int, int]) -> Column:
    """The child with the largest weighted draw: log(u) / weight, u uniform by the hash of key and child."""
    draws = []
    for child, weight in weights.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level} {child}")), 11)
        draws.append(F.struct((F.log((bits + 0.5) / 2.0**53) / weight).alias("draw"), F.lit(child).alias("child")))
    return F.greatest(*draws)["child"] if len(draws) > 1 else draws[0]["child"]


def shard_of(key: Column, count: int) -> Column:
    """The shard (0 to count - 1) of a key, decided by the key and the number of shards alone."""
    tree = shard_tree(count)
    regions = _best(key, "region", {r: sum(map(len, racks.values())) for r, racks in tree.items()})
    out = F.lit(None).cast("int")
    for region, racks in tree.items():
        rack, within = _best(key, "rack", {k: len(s) for k, s in racks.items()}), F.lit(None).cast("int")
        for number, shards in racks.items():
            within = F.when(rack == number, _best(key, "shard", dict.fromkeys(shards, 1))).otherwise(within)
        out = F.when(regions == region, within).otherwise(out)
    return out


def assign_shards(docs: DataFrame, count: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place all documents: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot, grown_shard.

    slot numbers a shard's rows without gaps from 0; grown_shard is the shard with one shard more. A null id is an id like
    others, and a null text an empty one. Repeated rows go to the same shard and have a slot each. The text stays
    where it is read: only its size and checksum move.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    rows = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
            .select("*", shard_of(key, count).alias("shard"), shard_of(key, count + 1).alias("grown_shard"),
                    F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(SLOT_GROUPS)).alias("part")))
    # One row for each shard and group, whatever the number of documents.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", within).join(F.broadcast(firsts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))
