"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should enter the mix a fractional number of times. The whole part is
settled at once. The fractions are paired: two documents exchange mass, counted in words, in a random
direction until one of them is in or out for good, and the other meets the next. This keeps each
document's chance and the source's number of words. Buckets of a few thousand documents do so side by
side, each leaves at most one open document, and these meet in buckets again, until a source
has at most one left. So even a source with most of the rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasework.llm.rows import packed, row_key
from creasework.llm.work import saved

BUCKET_ROWS = 4096
_STATE = "row long, doc_id long, source string, size long, copies long, part double, rank int, bucket long"


def _settle(last: bool):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "row"], kind="stable", ignore_index=True)
        draw = np.random.default_rng([int(key[0]), int(key[1]), int(last)]).random(len(rows) + 1)
        part, size = rows["part"].to_numpy(copy=True), np.maximum(rows["size"].to_numpy(), 1).astype(float)
        held = -1
        for i in range(len(part)):
            if not 0 < part[i] < 1:
                continue
            if held < 0:
                held = i
                continue
            up = min((1 - part[held]) * size[held], part[i] * size[i])
            down = min(part[held] * size[held], (1 - part[i]) * size[i])
            moved = up if draw[i] * (up + down) < down else -down
            part[held] += moved / size[held]
            part[i] -= moved / size[i]
            for j in (held, i):
                if min(part[j], 1 - part[j]) * size[j] < 1e-6:
                    part[j] = round(part[j])
            held = next((j for j in (held, i) if 0 < part[j] < 1), -1)
        if last and held >= 0:
            part[held] = float(draw[-1] < part[held])
        rows["part"] = part
        return rows
    return run


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """Targets of sources (source, source_size, rows): their weight's share of all words, at most ``most_copies``
    times their own words; what is above goes to the others by weight. Adds rank and target.

    Weights repeat along the sources in code-point order, null last. There is one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = saved(sizes.withColumn("rank", F.row_number().over(order) - 1)
                   .withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int"))))
    total = ranked.agg(F.sum("source_size")).collect()[0][0] or 0
    level, before = 0.0, -1.0
    while level != before:  # the words for one unit of weight rise until no further source reaches its limit
        before = level
        full = F.col("source_size") * most_copies <= F.col("weight") * level
        taken, open_weight = ranked.agg(F.sum(F.when(full, F.col("source_size") * most_copies).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).collect()[0]
        if not open_weight:
            break
        level = max(level, (total - taken) / open_weight)
    return ranked.withColumn("target", F.least(F.col("source_size") * float(most_copies), F.col("weight") * level))


def _decided(docs: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """The columns of ``source_mix`` and row, the key of doc_id, source and text."""
    sized = saved(docs.select(
        row_key("doc_id", "source", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")))
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
                                   weights, most_copies).select("source", "source_size", "rows", "rank", "target"))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    known = targets.select(F.col("source").alias("of"), "rank", "rows", wanted.alias("wanted"))
    state = (sized.join(known, F.col("source").eqNullSafe(F.col("of")))
             .select("row", "doc_id", "source", "size", F.floor("wanted").alias("copies"), (F.col("wanted") - F.floor("wanted")).alias("part"), "rank",
                     F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("rows") / BUCKET_ROWS)).alias("bucket")))
    buckets = -(-(targets.agg(F.max("rows")).collect()[0][0] or 0) // BUCKET_ROWS)
    settled = None
    while True:
        state = saved(state.groupBy("rank", "bucket").applyInPandas(_settle(buckets <= 1), _STATE))
        done = state.where("part in (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        if buckets <= 1:
            break
        buckets = -(-buckets // BUCKET_ROWS)
        state = state.where("part not in (0, 1)").withColumn("bucket", F.floor(F.col("bucket") / BUCKET_ROWS))
    copies = (F.col("copies") + F.col("part")).cast("long")
    return (settled.join(targets.select("rank", "source_size", "target"), "rank")
            .select("row", "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def source_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Decide how often each document (doc_id, source, text) enters the mix, one row per input row.

    Columns: doc_id, source, size (words without white space; null text: 0), source_size, target (the source's words
    in the mix), copies and taken (copies * size). A source's taken words miss its target by less than its largest
    document; no document comes more than ``most_copies`` times. Documents of one source have the same expected
    copies. Draws depend on the rows alone, so reruns agree. A null source is a source of its own; repeated rows are
    decided one by one, alike but for the draw.
    """
    return _decided(docs, weights, most_copies).drop("row")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """The mix itself: each document as often as ``source_mix`` decides, with the input's columns.

    Ids and sources may be null or repeated; an empty table gives an empty mix. Rows alike in id, source and text share the copies decided for them as evenly as whole numbers allow.
    """
    decided = _decided(docs, weights, most_copies).groupBy("row").agg(F.sum("copies").alias("copies"), F.count("*").alias("alike"))
    place = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    rows = packed(docs, row_key("doc_id", "source", "text").alias("row")).withColumn("place", place).join(decided, "row")
    copies = F.floor(F.col("copies") / F.col("alike")) + F.when(F.col("place") <= F.col("copies") % F.col("alike"), 1).otherwise(0)
    return rows.select("doc", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select("doc.*")
