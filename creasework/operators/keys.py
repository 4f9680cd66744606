"""Generated keys for newly staged rows.

A new match gets ``base + position``, where the base is the largest staged match id and
the position is its row's place in the landed table: the rows of the files before its
own, plus its row number there. Parquet scans give both without a sort or a shuffle;
only one small row per file is looked up. Positions are unique, with gaps where a
landed file isn't staged.

Children take keys derived from their parent's position and their own position in
the document, so no join or second numbering pass is needed:

    innings slot  = match position * innings width   + innings number
    over slot     = innings slot   * over width      + over position
    delivery slot = over slot      * delivery width  + delivery number
    wicket slot   = delivery slot  * dismissal width + wicket position

A level's width is one more than the most children that the batch holds there, so
every document fits. Each key is the table's largest staged key plus the slot, which
keeps keys of old and new rows apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(written: DataFrame) -> DataFrame:
    """A written table, as read, with ``position``: each row's place in it, counted from 1."""
    rows = written.select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.count("*").alias("_n"))
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # A load writes few files: sent to every task, their offsets leave the rows, with whole documents in them, where they are.
    return (rows.join(F.broadcast(offsets), "_file")
            .withColumn("position", F.col("_offset") + F.col("_row") + 1).drop("_file", "_row", "_offset"))


def longest_lists(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """One row with the largest position at each level of a batch of documents."""
    innings = F.coalesce(F.col(f"{doc}.innings"), F.array())
    overs = F.transform(innings, lambda i: F.coalesce(i["overs"], F.array()))
    flat_overs = F.flatten(overs)
    deliveries = F.transform(flat_overs, lambda o: F.coalesce(o["deliveries"], F.array()))
    flat_deliveries = F.flatten(deliveries)
    return docs.agg(
        F.max(F.size(innings)).alias("innings"),
        F.max(F.array_max(F.transform(overs, F.size))).alias("overs"),
        F.max(F.array_max(F.transform(deliveries, F.size))).alias("deliveries"),
        F.max(F.array_max(F.transform(flat_deliveries,
                                      lambda d: F.size(F.coalesce(d["wickets"], F.array()))))).alias("wickets"))


def slot_widths(docs: DataFrame) -> dict[str, int]:
    """Slots for each level of a batch of documents: its longest list there, plus one."""
    row = longest_lists(docs).collect()[0]
    return {level: (row[level] or 0) + 1 for level in ("innings", "overs", "deliveries", "wickets")}
