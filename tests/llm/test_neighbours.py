"""Each text beside the next by id, against a plain sort."""

from __future__ import annotations

import random
import zlib

from creasework.llm.neighbours import with_next


def expected(rows):
    """(doc_id, text, next) for rows of (doc_id, text)."""
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, zlib.crc32(r[1].encode())))
    return sorted(((*r, rows[(n + 1) % len(rows)][1]) for n, r in enumerate(rows)), key=repr)


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, next string")
    assert sorted(map(tuple, with_next(docs.repartition(3)).collect()), key=repr) == expected(rows)


def test_next_texts_equal_a_sort(spark):
    rng = random.Random(1)
    check(spark, [(i * 7 - 5000, f"text {i}") for i in range(3000)])
    check(spark, [(rng.choice([1, 2**62, -3]) + rng.randrange(50) if rng.random() < 0.9 else None, rng.choice(["", None, "a", f"t{i}"])) for i in range(500)])


def test_few_rows_and_none(spark):
    for rows in ([(None, "a")], [(5, "a"), (4, "b")], [(1, "same")] * 4, [(None, "a"), (None, "b"), (0, None)], []):
        check(spark, rows)
