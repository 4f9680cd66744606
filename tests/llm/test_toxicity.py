"""Toxic documents learned from confirmed examples and unlabelled text. All texts are made up; the insults are invented words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from creasework.llm.toxicity import fit_toxicity, score_toxicity, train_unlabelled
from tests.llm.test_operators import ODD, documents, prose

INSULTS = ["Blorg", "snarfle", "GRUMPH", "dweezil"]


def texts_and_marks(rng, n):
    """Every fifth text holds a few insults, whatever its length."""
    out = []
    for i in range(n):
        found = prose(rng, rng.randrange(20, 400))
        if i % 5 == 0:
            for _ in range(rng.randrange(1, 6)):
                found.insert(rng.randrange(len(found)), rng.choice(INSULTS) + rng.choice(["", "!", ","]))
        out.append(" ".join(found))
    return out


def test_held_out_toxic_documents_are_found_and_clean_ones_left_alone(spark):
    texts = texts_and_marks(random.Random(1), 3000) + ODD
    docs = documents(spark, texts)
    # Half of the toxic documents are confirmed; nothing is known to be clean.
    labels = spark.createDataFrame([(i, 1) for i in range(0, 1500, 5)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, labels, F.col("doc_id") < 1500, prior=0.2)).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    apart = [r for r in rows if 1500 <= r.doc_id < 3000]
    assert np.mean([r.predicted for r in apart if r.doc_id % 5 == 0]) > 0.95
    assert np.mean([r.predicted for r in apart if r.doc_id % 5]) < 0.01
    assert not any(r.predicted for r in rows if r.doc_id >= 3000)


def test_the_risk_of_clean_text_never_falls_below_zero():
    rng = np.random.default_rng(2)
    held = np.eye(60, dtype=bool)  # every example has a word of its own, so all could be learned by heart
    toxic = np.arange(60) < 30
    weights = train_unlabelled(held, toxic, 0.9, np.zeros(60), steps=2000)
    logits = held @ weights[:-1] + weights[-1]
    clean_risk = np.logaddexp(0, logits[~toxic]).mean() - 0.9 * np.logaddexp(0, logits[toxic]).mean()
    assert clean_risk > -0.2 and np.isfinite(weights).all()
    assert np.abs(train_unlabelled(rng.random((60, 5)) < 0.5, toxic, 0.5, np.full(5, 1e3)))[:-1].max() < 0.1


def test_nothing_to_learn_from_means_nothing_is_toxic(spark):
    docs = documents(spark, ["some text", None, "more of it"])
    clean = spark.createDataFrame([(0, 0), (2, 0)], "doc_id long, toxic int")
    for labels in (clean, clean.limit(0)):
        assert [r.predicted for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()] == [0, 0, 0]
    empty = documents(spark, [])
    assert score_toxicity(empty, fit_toxicity(empty, clean)).count() == 0
