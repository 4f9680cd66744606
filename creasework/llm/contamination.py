"""Documents that hold passages of benchmark items, found by a prefix-filtered set join.

An item is cut into windows of ten consecutive words (a shorter item is one window), and a window is the
set of its five-word shingles, ordered by how few windows have them. A document that contains a window
contains all of its shingles, so the rarest one alone is a sufficient prefix to join on. Where a shingle
matches, its offset gives the window's place; places before the start or beyond the end are out by length
and position, and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasework.llm.urls import lower_ascii
from creasework.llm.work import saved

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 5
SIGN_BITS = 20


def content_words(text: Column) -> Column:
    """Words of digits, letters and all characters beyond ASCII, A-Z in lower case; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _folded_words(text: Column) -> Column:
    """The same words with all letters folded: what content_words finds equal is equal here too, and this is faster."""
    return F.array_remove(F.split(F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ")), SEPARATORS), "")


def _shingles(words: Column, size: int) -> Column:
    """A hash of the words from each place on that ``size`` words follow; one hash where there are fewer."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)]))


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows: window_id, passage (words), length, items (ids), and the rarest shingle with its offset."""
    cut = items.select(F.col("item_id").cast("string").alias("item_id"), content_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    windows = (cut.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("passage"))
               .groupBy("passage").agg(F.collect_set("item_id").alias("items"))
               .select(F.xxhash64("passage").alias("window_id"), "passage", F.size("passage").alias("length"), "items"))
    folded = _folded_words(F.array_join("passage", " "))
    tokens = windows.select("*", F.posexplode(_shingles(folded, SHINGLE)).alias("offset", "shingle"))
    tokens = tokens.withColumn("frequency", F.count("*").over(Window.partitionBy("shingle")))
    rarest = F.row_number().over(Window.partitionBy("passage").orderBy("frequency", "shingle", "offset"))
    return tokens.withColumn("place", rarest).where("place = 1").drop("place", "frequency")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Mark documents that contain windows of benchmark items (item_id, text); one row per input row.

    Columns: doc_id, n_words, n_hit (words inside any occurrence of a window), n_items and item_ids (items with an
    occurring window, as sorted strings) and contaminated (n_hit > 0). Null and empty texts have no words; items without
    words have no window. Items with equal passages are all named; an item without an id counts as a hit but isn't named.
    """
    windows = saved(benchmark_windows(items, window))
    sizes = sorted({min(r[0], SHINGLE) for r in windows.select("length").distinct().collect()})
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(doc_id, text).alias("row"), F.col(text).alias("text"))
    counted = rows.select("doc_id", "row", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    if sizes:
        marked = counted.join(_verified_hits(rows, _possible_hits(rows, windows, sizes)), "row", "left")
    else:
        marked = counted.withColumns({"n_hit": F.lit(None).cast("long"), "item_ids": F.lit(None).cast("array<string>")})
    return (marked.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))})
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids", (F.col("n_hit") > 0).alias("contaminated")))


def _possible_hits(rows: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """For each row that shares a window's rarest shingle where the window would fit: the places and windows to compare."""
    # The join sees a hash and a position for each word, not the words.
    cut = rows.select("row", _folded_words(F.col("text")).alias("w"))
    tokens = None
    for size in sizes:
        part = cut.select("row", F.size("w").alias("n"), F.posexplode(_shingles(F.col("w"), size)).alias("at", "shingle"))
        tokens = part if tokens is None else tokens.unionByName(part)
    prefix = saved(windows.select("shingle", "window_id", F.col("offset").cast("int").alias("offset"), "length"))
    start = F.col("at") - F.col("offset")
    possible = (tokens.join(prefix, "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n")))
                .select("row", "window_id", start.alias("start")).distinct())
    return saved(possible.join(windows.select("window_id", "passage", "length", "items"), "window_id")
                 .groupBy("row").agg(F.collect_list(F.struct("start", "length", "passage", "items")).alias("possible")))


def _verified_hits(rows: DataFrame, possible: DataFrame) -> DataFrame:
    """Words hit and items named in each row with a possible hit, compared word by word.

    Only texts whose row's sign (its last bits) is among those of possible hits are moved. There are at most 2 ** SIGN_BITS signs,
    however many rows there are, so they can be sent to every task.
    """
    sign = F.col("row").bitwiseAND(F.lit(2 ** SIGN_BITS - 1)).cast("int").alias("sign")
    signs = possible.select(sign).distinct()
    texts = rows.select("row", "text", sign).join(F.broadcast(signs), "sign", "left_semi").select("row", "text")
    compared = texts.join(possible, "row").select("row", "possible", content_words(F.col("text")).alias("w"))
    hits = F.array_sort(F.filter("possible", lambda p: F.slice("w", p["start"] + 1, p["length"]) == p["passage"]))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, h: F.struct((a["n"] + F.greatest(h["start"] + h["length"] - F.greatest(h["start"], a["upto"]), F.lit(0))).alias("n"),
                              F.greatest(a["upto"], h["start"] + h["length"]).alias("upto")), lambda a: a["n"])
    named = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    # Equal rows of the input share one key and have equal hits.
    return (compared.select("row", hits.alias("hits")).select("row", covered.cast("long").alias("n_hit"), named.alias("item_ids"))
            .dropDuplicates(["row"]))
