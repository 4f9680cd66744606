"""Periodic runs of words, against a search of every period of every text."""

from __future__ import annotations

import random

import pyarrow as pa

from creasework.llm.repeats import collapse_runs, runs_of
from creasework.llm.text import words
from tests.llm.test_operators import ODD, documents


def every_run(text):
    """(start, length, period) of all runs of 24 words and three periods or more, by trying every period."""
    found, periods = (text or "").split(), {}
    for period in range(1, len(found) // 3 + 1):
        start = 0
        while start + period < len(found):
            end = start
            while end + period < len(found) and found[end] == found[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period) and end > start:
                periods.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((a, b - a, p) for (a, b), p in periods.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    """Random words and repeated passages, some of which hold shorter repeats themselves."""
    out = []
    for _ in range(rng.randrange(1, 5)):
        out += [rng.choice("abc") if rng.random() < 0.5 else str(rng.randrange(50)) for _ in range(rng.randrange(40))]
        passage = [rng.choice("ab") if rng.random() < 0.5 else str(rng.randrange(9)) for _ in range(rng.randrange(1, 70))]
        if rng.random() < 0.3:
            passage = passage * rng.randrange(1, 6) + ["z"]
        out += (passage * 6)[:int(len(passage) * rng.uniform(1, 6))]
    return rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n ", "\t"]) for w in out)


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    texts = [repetitive(rng) for _ in range(300)] + [None, "", " \n"]
    assert runs_of(words(pa.array(texts), lower=False)) == [every_run(t) for t in texts]


def test_collapsed_texts_keep_the_first_period_of_each_run(spark):
    rng = random.Random(2)
    texts = [t for t in ODD if len(t or "") < 1000] + [repetitive(rng).rstrip() for _ in range(40)] + ["one two three " * 20] * 2
    for row in collapse_runs(documents(spark, texts)).collect():
        runs = every_run(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate((texts[row.doc_id] or "").split()) if i not in gone)
    assert row.collapsed == "one two three"


def test_long_repeats_null_ids_and_empty_tables(spark):
    passage = " ".join(str(i) for i in range(7000))
    rows = spark.createDataFrame([(None, f"start {passage} {passage} {passage} end", 1), (1, "word " * 100000, 2)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in collapse_runs(rows).collect()}
    assert [tuple(r) for r in got[None].runs] == [(1, 21000, 7000)] and got[None].collapsed == f"start {passage} end"
    assert [tuple(r) for r in got[1].runs] == [(0, 100000, 1)] and got[1].collapsed == "word"
    assert collapse_runs(documents(spark, [])).count() == 0
