"""The corpus pipeline over a small sample: columns kept between stages, decisions in effect."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creasework.llm.mixing import source_mix


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_stages_keep_the_columns_and_only_drop_or_repeat_documents(spark, tiny):
    docs = before = spark.read.parquet(f"{tiny}/documents.parquet").persist()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny).persist()
        assert docs.columns == before.columns and docs.count()
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    packed = {d for r in rows.select("doc_ids").collect() for d in r.doc_ids}
    assert packed == {r.doc_id for r in docs.where("text != ''").select("doc_id").collect()}


def test_documents_with_null_or_repeated_ids_are_judged_by_their_texts(spark, tmp_path):
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    leak = text("item", 12)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    near = text("c") + " more"
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (None, near), (7, text("d")), (7, text("e")), (7, text("e")),
            (8, text("a")), (None, f"{text('f')} {leak}"), (9, text("g")), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    distinct = corpus_pipeline.keep_distinct(spark, docs, str(tmp_path)).persist()
    kept = [(r.doc_id, r.text) for r in distinct.collect()]
    assert len([k for k in kept if k in ((None, text("c")), (None, near))]) == 1
    assert collections.Counter(k for k in kept if k[1] not in (text("c"), near)) == collections.Counter(
        {(None, text("b")), (7, text("d")), (7, text("e")), (8, text("a")), rows[8], (9, text("g")), (None, None), (9, "")})
    clean = corpus_pipeline.keep_uncontaminated(spark, distinct, str(tmp_path))
    assert sorted(map(str, clean.collect())) == sorted(str(r) for r in distinct.collect() if leak not in (r.text or ""))


def test_mix_repeats_each_row_of_a_shared_id_as_decided(spark):
    rows = [(i % 2 or None, f"{'w ' * (i % 5)}t{i // 2}", "ab"[i % 3 == 0]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, mixed = collections.Counter(), collections.Counter()
    for r in source_mix(docs).collect():
        taken[r.source] += r.taken
    for r in corpus_pipeline.mix(spark, docs, "").collect():
        mixed[r.source] += len(r.text.split())
    assert mixed == taken


@pytest.mark.parametrize("labels", [[], [(99, 1), (98, 0)], [(1, 0)]])
def test_all_documents_stay_without_labels_to_learn_from(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "some words"), (2, "other words"), (None, None)], "doc_id long, text string")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 3


def test_input_columns_of_any_name_come_out_unchanged(spark, tiny):
    names = ["score", "predicted", "_row", "_copies", "row", "doc", "place", "copies", "alike", "a.b"]
    docs = spark.read.parquet(f"{tiny}/documents.parquet").withColumns({n: F.concat(F.lit(f"{n} "), F.col("doc_id").cast("string")) for n in names}).persist()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_no_documents_give_no_token_rows(spark, tiny, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tiny}/{table}.parquet").limit(0 if table == "documents" else 1000).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
