"""Ready-to-run jobs over a folder of tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasework.llm.contamination import find_contamination
from creasework.llm.mixing import source_mix
from creasework.llm.neardup import near_duplicates
from creasework.llm.packing import packed_rows
from creasework.llm.quality import fit_quality, score_quality
from creasework.llm.secrets import KINDS, find_secrets, spans_text
from creasework.llm.shards import assign_shards
from creasework.llm.tokens import token_counts
from creasework.llm.toxicity import fit_toxicity, score_toxicity
from creasework.llm.urls import judge_urls
from creasework.sources.tables import read_table

#: Host rules of the web crawl: host and start of the path, and whether pages there are allowed.
URL_RULES = [("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False)]


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by id, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page with its host, path, fitting rule and verdict."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages, and a digest of the items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with counts of its secrets by kind, all spans, and a digest of those that patterns find."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in eight shards, and its shard if there were nine."""
    return assign_shards(read_table(spark, folder, "documents"), 8).withColumn("law", F.lit("key"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that the mix of sources takes."""
    return source_mix(read_table(spark, folder, "documents"), (5, 2, 1), 3)


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size in bytes and tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, from a model that saw no label of the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    scored = score_quality(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score, from a model that saw no label of a held-out fifth."""
    docs = read_table(spark, folder, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels"), ~apart))
    return scored.select("doc_id", apart.alias("held_out"), "score", "predicted")


def token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2048."""
    return packed_rows(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
