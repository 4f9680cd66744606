"""Groups of similar fingerprints against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from creasework.llm.spots import buckets_of, length_class, likeness, signatures, similar_fingerprints
from tests.llm.test_operators import ODD, documents


def prose_with_anchors(rng, n):
    return [rng.choice(["the", "of", "and", "is"]) if rng.random() < 0.3 else f"w{rng.randrange(400)}" for _ in range(n)]


def edited(rng, base, most):
    out = list(base)
    for _ in range(rng.randrange(most)):
        out[rng.randrange(len(out))] = f"new{rng.randrange(9999)}"
    return out[:len(out) - rng.randrange(len(out) // 5)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    bases = [prose_with_anchors(rng, n) for n in (30, 60, 200, 600)]
    texts = [" ".join(edited(rng, base, 12)) for base in bases for _ in range(50)] + [" ".join(prose_with_anchors(rng, 80)) for _ in range(30)] + ODD
    prints = signatures(pa.array(texts))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(prints[a]) and len(prints[b]) and likeness(prints[a], prints[b]) >= 0.75:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = similar_fingerprints(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_signatures, r.group_id) for r in rows} == {i: (len(prints[i]), group[i]) for i in range(len(texts))}
    assert 50 < len(set(group)) < len(texts) - 50
    assert similar_fingerprints(documents(spark, [])).count() == 0


def test_only_neighbouring_length_classes_meet():
    frequency = np.ones(1 << 18, np.int64)
    for long in range(1, 800):
        assert length_class(long, 75) - length_class(-(-75 * long // 100), 75) in (0, 1)
    for sizes, meet in (((40, 50), True), ((40, 80), False), ((100, 400), False)):
        a, b = (set(buckets_of(np.arange(n, dtype=np.int64) << 8, frequency, 75)) for n in sizes)
        assert bool(a & b) == meet
