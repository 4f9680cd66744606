"""A toxicity classifier learned from confirmed toxic documents and unlabelled text.

Labels of toxic text are incomplete: what nobody marked may be toxic or clean. So no document serves as a clean example. The risk of
calling clean text toxic is the risk over unlabelled text less the share that toxic documents have in it, by the known share of
toxic documents. That difference can't be negative for any classifier, so when it falls below zero, which is a sign of learning
the sample by heart, training steps back.

A document is described by the words it holds, whatever its length, out of those that toxic documents hold
more often than unlabelled ones. Several linear classifiers, each trained on its own share of the examples, are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasework.llm.text import slices, words

#: About so many documents, toxic and unlabelled, and at most so many words train the classifiers.
TOXIC_DOCUMENTS, UNLABELLED_DOCUMENTS, TERMS = 4000, 12000, 512
MEMBERS = 5
#: A word counts if so many toxic documents hold it and its excess in them is so many standard deviations.
LEAST_DOCUMENTS, LEAST_EXCESS = 3, 3.0
#: How strongly a word's weight is held down, divided by the square of its excess: weak evidence needs more to count.
DECAY = 0.01
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


def _distinct_words(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's words: letters only, in any case."""
    found = words(texts, _LETTERS)
    return [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a batch (text, toxic) the number of toxic and of unlabelled documents that hold it."""
    for batch in batches:
        for row, texts in slices(batch.column(0)):
            toxic = batch.column(1).slice(row, len(texts)).to_numpy(zero_copy_only=False).astype(bool)
            held = _distinct_words(texts)
            terms, place = np.unique(np.concatenate(held), return_inverse=True)
            marked = np.repeat(toxic, [len(h) for h in held])
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.bincount(place[marked], minlength=len(terms))),
                                              pa.array(np.bincount(place[~marked], minlength=len(terms)))], ["term", "toxic", "unlabelled"])


def _holds(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Which of some (sorted) words each text holds."""
    out = np.zeros((len(texts), len(terms)), bool)
    for i, held in enumerate(_distinct_words(texts)):
        out[i] = np.isin(terms, held, assume_unique=True)
    return out


def train_unlabelled(held: np.ndarray, toxic: np.ndarray, prior: float, decay: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights and bias (last) that minimise the non-negative risk, by full-batch Adam.

    ``held`` marks the words (columns) of each example, ``toxic`` tells confirmed toxic examples from unlabelled ones, and
    ``decay`` holds down each word's weight.
    """
    doc, term = np.nonzero(held)
    weights = np.zeros(held.shape[1] + 1)
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    # Each example's weight in the risk of toxic text, and in the risk of clean text.
    missed = np.where(toxic, prior / toxic.sum(), 0)
    alarm = np.where(toxic, -prior / toxic.sum(), 1 / (~toxic).sum())
    for step in range(1, steps + 1):
        logits = np.bincount(doc, weights[term], len(held)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        error = alarm * chance
        # Beyond what is possible: undo the fit of the clean part alone.
        error = error + missed * (chance - 1) if alarm @ np.logaddexp(0, logits) >= 0 else -error
        grad = np.append(np.bincount(term, error[doc], len(weights) - 1), error.sum())
        grad[:-1] += decay * weights[:-1]
        slope, square = 0.9 * slope + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        weights -= 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


@dataclass
class ToxicityModel:
    #: Word hashes in order, and one row of weights (the bias last) for each classifier.
    terms: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = _holds(texts, self.terms) @ self.weights[:, :-1].T + self.weights[:, -1]
        return (1 / (1 + np.exp(-np.clip(logits, -30, 30)))).mean(axis=1)


def _sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, picked by a hash of their doc_id; all if there are no more."""
    share = most / max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, prior: float | None = None) -> ToxicityModel:
    """Learn from documents (doc_id, text) of which ``labels`` (doc_id, toxic) marks some as toxic (1).

    ``usable`` is a condition on doc_id that every training row meets. ``prior`` is the share of toxic documents; without it, it is the
    share of 1 among the usable labels, which are used for nothing else. About ``TOXIC_DOCUMENTS`` toxic and
    ``UNLABELLED_DOCUMENTS`` other documents are used, picked by a hash of their id; null ids and labels are left out.
    Without a toxic document nothing can be learned, and every text scores 0. Only bounded samples of word marks reach the driver.
    """
    condition = F.col("doc_id").isNotNull() if usable is None else F.col("doc_id").isNotNull() & usable
    known = labels.where(condition).where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = _sampled(known.where("toxic = 1").select("doc_id"), TOXIC_DOCUMENTS)
    texts = docs.where(condition).select("doc_id", "text")
    # Repeated ids count once, so the sample stays within its bound. The confirmed ids are about ``TOXIC_DOCUMENTS`` at most.
    marked = texts.join(F.broadcast(confirmed), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", F.lit(True).alias("toxic"))
    others = _sampled(texts, UNLABELLED_DOCUMENTS).dropDuplicates(["doc_id"]).select("doc_id", "text", F.lit(False).alias("toxic"))
    sample = marked.unionByName(others).repartition(8, "doc_id", "toxic").persist()
    total = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not total.get(True) or not total.get(False) or not prior:
        sample.unpersist()
        return ToxicityModel(np.zeros(0, np.uint64), np.full((1, 1), -30.0))
    counts = (sample.select("text", "toxic").mapInArrow(_word_counts, "term long, toxic long, unlabelled long")
              .groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("unlabelled").alias("b")))
    share = (F.col("a") + F.col("b")) / sum(total.values())
    spread = F.sqrt(share * (1 - share) * (1 / total[True] + 1 / total[False]))
    # A word that every document holds has no spread, and tells nothing.
    excess = F.try_divide(F.col("a") / total[True] - F.col("b") / total[False], spread)
    chosen = (counts.where(F.col("a") >= LEAST_DOCUMENTS).select("term", excess.alias("excess")).where(F.col("excess") >= LEAST_EXCESS)
              .orderBy(F.desc("excess"), "term").limit(TERMS).toPandas())
    terms = chosen["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, decay = terms[order], DECAY / chosen["excess"].to_numpy(float)[order] ** 2

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(1)):
                held = [r.tobytes() for r in np.packbits(_holds(part, terms), axis=1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(part)), batch.column(2).slice(row, len(part)), pa.array(held, pa.binary())],
                                                 ["doc_id", "toxic", "held"])

    rows = sorted(sample.mapInArrow(marks, "doc_id long, toxic boolean, held binary").collect())
    sample.unpersist()
    held = np.array([np.unpackbits(np.frombuffer(r["held"], np.uint8), count=len(terms)) for r in rows]).reshape(len(rows), len(terms))
    toxic = np.array([r["toxic"] for r in rows])
    parts = np.arange(len(rows)) % MEMBERS
    members = [train_unlabelled(held[parts != i], toxic[parts != i], prior, decay) for i in range(MEMBERS)]
    return ToxicityModel(terms, np.array(members))


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """Score documents (doc_id, text): doc_id, score (0 to 1, higher: likelier toxic) and predicted (1 if score >= least, else 0).

    Whole texts are scored, one row per input row, and the text is the only input. Null counts as an empty text, which has the score
    of a text without any telling word. Other columns are ignored.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        parts = [model.scores(part) for _, part in slices(column)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), score("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= least, 1).otherwise(0))
