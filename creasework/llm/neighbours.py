"""Texts beside the next text in the order of ids, every text moved once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of ids for each partition of a shuffle, so that partitions come out even.
RANGES_A_PARTITION = 4
_FIRST_ID = -2**63


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text with the next one by ascending id; after the last comes the first: doc_id, text and next, one row per input row.

    Null texts count as empty. Null ids come first; rows with one id are in the order of their texts' checksums. A single row is
    its own next.

    Ranges of ids are the parts of the shuffle, and a range's first id is also sent to the range before. There are as many ranges as
    the session's shuffle has partitions, whatever the number of rows, and a row finds its own by binary search.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_FIRST_ID)).alias("id"), F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = RANGES_A_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inner = rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts)
    # Large ids are rounded there, which moves a bound but not the order. The smallest id of a range must be one that occurs.
    bounds = np.unique(np.array([int(b) for b in inner], np.int64))

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), side="right").astype(np.int32))

    ranges = rows.select("id").withColumn("part", part("id")).groupBy("part").agg(F.min("id").alias("first"))
    before = F.lag("part").over(Window.orderBy("part"))
    last = F.max("part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # One row for each range: its first id, and the range before it (for the first range, the last one).
    firsts = ranges.select("part", "first", F.coalesce(before, last).alias("before"))
    placed = rows.withColumn("part", part("id")).join(F.broadcast(firsts), "part")
    own = F.struct("part", F.lit(False).alias("carried"))
    places = F.when(F.col("id") == F.col("first"), F.array(own, F.struct(F.col("before").alias("part"), F.lit(True).alias("carried")))).otherwise(F.array(own))
    order = Window.partitionBy("part").orderBy("carried", "id", F.crc32("text"))
    return (placed.select("id", "doc_id", "text", F.inline(places)).withColumn("next", F.lead("text").over(order))
            .where("not carried").select("doc_id", "text", F.coalesce("next", "text").alias("next")))
