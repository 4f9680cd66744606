"""The dataset's manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from creasework.llm.manifest import verify_records
from tests.llm.test_operators import ODD

ROW = "doc_id long, source string, lang string, n_chars long, text string, copy string, tree string, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        start = at // 16 * 16
        yield "".join(level[start:at]), "".join(level[at + 1:start + 16])
        at //= 16


def expected(rows):
    """Each row's results, in plain Python, for rows of (doc_id, source, lang, n_chars, text, copy)."""
    first = lambda v: (v is not None, v)
    rows = sorted(rows, key=lambda r: (first(r[1]), (r[0] is not None, r[0] or 0), leaf(r[:5])))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: [r for r in rows if r[1] == s] for s in sources}
    trees = {s: tree([leaf(r[:5]) for r in of[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    for n, s in enumerate(sources):
        for i, r in enumerate(of[s]):
            beside = [*siblings(trees[s], i), *siblings(top, n)]
            folded = leaf((*r[:4], r[5]))
            for left, right in beside:
                folded = sha(left + folded + right)
            yield (str(r[0]), leaf(r[:5]), trees[s][-1][0], top[-1][0], sha("".join(a + b for a, b in beside)), folded, folded == top[-1][0])


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], ROW)
    got = verify_records(docs, {"text": "copy"}).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("None"))).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_a_source_of_several_groups_beside_small_ones(spark):
    rows = [(i, "large", "en", i, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}") for i in range(4200)]
    rows += [(10000 + i, f"s{i % 20:02}", None, None, "t", "t") for i in range(60)] + [(20000, "alone", "en", 1, "a", "b")]
    check(spark, rows)


def test_nulls_repeated_rows_and_odd_texts(spark):
    rows = [(i // 2 if i % 5 else None, [None, "ü", "u", ""][i % 4], "", None, t, t) for i, t in enumerate(ODD * 4)] + [(1, None, None, None, None, "")]
    check(spark, rows)


def test_one_record_is_its_own_root_and_none_give_nothing(spark):
    check(spark, [(1, "s", "en", 3, "abc", "abc")])
    assert verify_records(spark.createDataFrame([], ROW), {"text": "copy"}).count() == 0
