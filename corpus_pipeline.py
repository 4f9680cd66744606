"""From raw documents to packed token rows, in five stages.

Each stage is a function of (spark, docs, folder). It gets all documents that the stage before kept and returns those
that it keeps, with all of their columns; the last returns token rows. Null ids and texts, repeated rows and empty tables are
handled as the operators behind the stages say; no documents give no token rows. ``run`` writes what each stage returns and reads it
again for the next, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasework.llm.contamination import find_contamination
from creasework.llm.jobs import tokenizer_file
from creasework.llm.mixing import mixed_documents
from creasework.llm.neardup import distinct_documents
from creasework.llm.packing import packed_rows
from creasework.llm.quality import fit_quality, score_quality
from creasework.llm.rows import packed, row_key
from creasework.llm.work import saved
from creasework.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects.

    Without labelled documents of both kinds there is nothing to learn from, and all documents stay.
    """
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    if model.classes < 2:
        return docs
    return score_quality(packed(docs, F.col("text")), model).where("predicted = 1").select("doc.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    return distinct_documents(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items. Rows alike in id and text go or stay together, null ids too."""
    keyed = packed(docs, row_key("doc_id", "text").alias("row"), F.col("text"))
    found = find_contamination(keyed, read_table(spark, folder, "benchmark"), doc_id="row").where("contaminated")
    return keyed.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in rows of equal length."""
    return packed_rows(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [("quality", keep_good), ("near duplicates", keep_distinct), ("decontamination", keep_uncontaminated), ("mixing", mix), ("token rows", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
