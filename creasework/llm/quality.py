"""A document quality classifier: random-indexing word vectors and a small network.

Every word has two terms, its hashed spelling and its shape (kinds of its outer characters, length,
whether it repeats the word before). Each term owns a sparse random index vector; its word vector is
that plus the normalised sum of the index vectors of its neighbours in the training texts. A
document is the mean of its words' vectors. A two-layer network scores it, and one temperature, fitted
on documents that the network didn't train on, calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasework.llm.text import Words, slices, words

SHAPES, TERMS, DIMENSIONS, HIDDEN = 2160, 8192, 48, 24
#: Most labelled documents that a classifier is trained on.
TRAINING_DOCUMENTS = 8000
_KINDS = np.full(256, 5)
_KINDS[97:123] = _KINDS[128:] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[list(b".,;:'\"?()")] = 3
_KINDS[33] = 4


def _index_vectors() -> np.ndarray:
    """Six random places of +1 or -1 in each term's vector."""
    rng = np.random.default_rng(5)
    out = np.zeros((TERMS, DIMENSIONS), np.float32)
    for _ in range(6):
        out[np.arange(TERMS), rng.integers(0, DIMENSIONS, TERMS)] += rng.choice([-1, 1], TERMS)
    return out


def _terms(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The shape term and the spelling term of each word."""
    first, last = _KINDS[found.data[found.starts]], _KINDS[found.data[found.ends - 1]]
    inner = _KINDS[found.data[np.maximum(found.ends - 2, found.starts)]]
    length = np.searchsorted([2, 4, 8, 16], found.ends - found.starts, side="right")
    place, _ = found.places()
    again = np.zeros(len(place), np.int64)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (place[1:] > 0)
    shape = (((first * 6 + last) * 6 + inner) * 5 + length) * 2 + again
    return shape, SHAPES + (found.hashes % np.uint64(TERMS - SHAPES)).astype(np.int64)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One matrix a task: for each term, the sum of the index vectors up to two words away."""
    index, total = _index_vectors(), np.zeros((TERMS, DIMENSIONS))
    for batch in batches:
        for _, texts in slices(batch.column(0), 1 << 18):
            found = words(texts, lower=False)
            shape, spelling = _terms(found)
            place, count = found.places()
            own = index[shape] + index[spelling]
            around = np.zeros_like(own)
            for step in (1, 2):
                if len(own) > step:
                    joined = (place[step:] >= step)[:, None]
                    around[step:] += own[:-step] * joined
                    around[:-step] += own[step:] * joined
            for d in range(DIMENSIONS):
                total[:, d] += np.bincount(shape, around[:, d], TERMS) + np.bincount(spelling, around[:, d], TERMS)
    yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector and its length; zeros for a text without words."""
    found = words(texts, lower=False)
    doc = np.repeat(np.arange(len(texts)), found.counts)
    counts = np.zeros(len(texts) * TERMS)
    for term in _terms(found):
        counts += np.bincount(doc * TERMS + term, minlength=len(counts))
    mean = counts.reshape(-1, TERMS).astype(np.float32) @ vectors / np.maximum(found.counts, 1)[:, None]
    return np.column_stack([mean, np.log1p(found.counts)]).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    #: Different labels seen in training; with fewer than two the scores tell nothing apart.
    classes: int

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(_pooled(texts, self.vectors)) / self.temperature, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, steps: int = 600) -> list[np.ndarray]:
    """Two layers, full-batch Adam on the cross-entropy with both classes weighted alike."""
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    slope, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        hidden = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - y) * weight
        back = np.outer(error, w2) * (1 - hidden**2)
        grads = [x.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
        for i, g in enumerate(grads):
            slope[i] = 0.9 * slope[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.02 * (slope[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the smallest cross-entropy on held-back documents, of a fixed grid."""
    grid = np.geomspace(0.25, 8, 41)
    losses = [np.mean(np.logaddexp(0, np.where(y == 1, -1, 1) * logits / t)) for t in grid]
    return float(grid[int(np.argmin(losses))]) if len(y) else 1.0


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on documents (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    ``usable`` is a condition on doc_id that training rows meet. At most ``most`` labelled documents are used,
    picked by a hash of their id; rows with a null id or label are left out. With no such row, or with one class
    only, the model answers from what it has (0.5 with nothing). Only word-vector sums and pooled vectors, both of
    bounded size, reach the driver.
    """
    known = labels.where("doc_id is not null and quality is not null")
    picked = (known.where(usable) if usable is not None else known).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .repartition(8).select("doc_id", "text", "quality").persist())
    index = _index_vectors()
    sums = sum((np.frombuffer(r[0], np.float32).reshape(TERMS, DIMENSIONS)
                for r in sample.select("text").mapInArrow(_neighbour_sums, "sums binary").collect()), np.zeros((TERMS, DIMENSIONS)))
    vectors = (index + 2 * sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1), 1 << 18):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), batch.column(2).slice(row, len(texts)),
                     pa.array([r.tobytes() for r in _pooled(texts, vectors)], pa.binary())], ["doc_id", "quality", "pooled"])

    rows = sorted(sample.mapInArrow(pool, "doc_id long, quality int, pooled binary").collect())
    sample.unpersist()
    x = np.array([np.frombuffer(r[2], np.float32) for r in rows]).reshape(-1, DIMENSIONS + 1)
    y = np.array([r[1] for r in rows], float)
    centre, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(DIMENSIONS + 1), np.ones(DIMENSIONS + 1))
    back = np.arange(len(x)) % 5 == 4
    model = QualityModel(vectors, centre, scale, [np.zeros((DIMENSIONS + 1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)], 1.0, len(set(y)))
    if len(x):
        model.layers = _train((x[~back] - centre) / scale, y[~back])
        model.temperature = _temperature(model.logits(x[back]), y[back])
    return model


def score_quality(docs: DataFrame, model: QualityModel, accept: float = 0.7) -> DataFrame:
    """Add score (0 to 1, higher: better text) and predicted (1 if score >= accept, else 0) to documents.

    Whole texts are scored, and the text is the only input. Null counts as an empty text; that has a score too.
    Columns of the input called score or predicted are replaced.
    """
    # The function takes the text column alone; other columns stay in the JVM.
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        parts = [model.scores(part) for _, part in slices(column, 1 << 18)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", score("text")).withColumn("predicted", F.when(F.col("score") >= accept, 1).otherwise(0))
