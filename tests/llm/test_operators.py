"""Each corpus operator on small rows built here, against plain Python. Texts, keys and passwords are made up."""

from __future__ import annotations

import base64
import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creasework.llm.contamination import find_contamination
from creasework.llm.mixing import mixed_documents, source_mix
from creasework.llm.neardup import near_duplicates
from creasework.llm.packing import SPLIT, best_fit_decreasing, packed_rows
from creasework.llm.quality import fit_quality, score_quality
from creasework.llm.secrets import KINDS, find_secrets
from creasework.llm.shards import assign_shards
from creasework.llm.spots import compare_fingerprints, likeness, signatures
from creasework.llm.tokens import token_counts
from creasework.llm.urls import judge_urls

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, row string, hits string"
ODD = [None, "", "  \n\t ", "one", "one", "Ünï çode ß", "a  b   c\n \n d", "word " * 30000, "x" * 50000]


def documents(spark, texts, sources=("s",)):
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], None, "x", "x", "x") for i, t in enumerate(texts)], DOCUMENT)


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited_copies(rng, copies):
    base = prose(rng, 120)
    out = [" ".join(base)]
    for _ in range(copies):
        one = list(base)
        for _ in range(rng.randrange(9)):
            one[rng.randrange(len(one))] = f"new{rng.random()}"
        out.append(" ".join(one))
    return out


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = edited_copies(rng, 60) + edited_copies(rng, 20) + [" ".join(prose(rng, 80)) for _ in range(20)] + ODD
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").lower().split()) else frozenset() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [i for i in got if got[i].kept] == [i for i in got if group[i] == i]


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(2)
    items = [" ".join(prose(rng, n)) for n in (3, 9, 10, 11, 40)] + ["", None]
    texts = [f"{' '.join(prose(rng, 20))} {items[i % 5].upper()}, {' '.join(prose(rng, 5))}" for i in range(10)] + [items[4][: len(items[4]) // 2]] + ODD
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {tuple(w[i:i + 10]): str(n) for n, t in enumerate(items) if (w := find(t)) for i in range(max(1, len(w) - 9))}
    found = find_contamination(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    for row in found.collect():
        words = find(texts[row.doc_id])
        places = [(i, k) for k in windows for i in range(len(words) - len(k) + 1) if tuple(words[i:i + len(k)]) == k] if len(words) < 200 else []
        assert row.n_hit == len({p for i, k in places for p in range(i, i + len(k))})
        assert row.item_ids == sorted({windows[k] for _, k in places}) and row.contaminated == bool(places) and row.n_words == len(words)


def test_secrets_of_every_kind_and_no_ordinary_words(spark):
    rng = random.Random(3)
    drawn = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=44))
    texts = [f"ß Password: \"hunter22\" and AKIA{'Q7' * 9} or {'0a1b' * 7}", f"see {drawn} here", "token=abc", *ODD]
    texts += [f"the_internationalisation_committee_report_{i}_of_the_year" for i in range(40)]
    found = {r.doc_id: [(texts[r.doc_id][s.start:s.end], KINDS[s.kind]) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert found.pop(0) == [('Password: "hunter22', "assign"), (f"AKIA{'Q7' * 9}", "access"), ("0a1b" * 7, "hex")]
    assert found.pop(1) == [(drawn, "random")]
    assert not any(found.values())


def test_random_keys_of_every_alphabet_are_secrets(spark):
    rng = random.Random(7)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    grouped = lambda letters: "-".join("".join(rng.choices(letters, k=n)) for n in (8, 4, 4, 4, 12))
    # All keys are made up for this test.
    kinds = {"lower": lambda: "".join(rng.choices(lower + digits, k=40)), "upper": lambda: "".join(rng.choices(lower.upper() + digits, k=40)),
             "letters": lambda: "".join(rng.choices(lower + lower.upper() + digits, k=64)), "long lower": lambda: "".join(rng.choices(lower + digits, k=64)),
             "upper hex": lambda: "".join(rng.choices(digits + "ABCDEF", k=40)), "groups": lambda: grouped(digits + "abcdef"),
             "upper groups": lambda: grouped(digits + "ABCDEF"), "url-safe": lambda: "".join(rng.choices(lower + lower.upper() + digits + "-_", k=43))}
    keys = [(kind, make()) for kind, make in kinds.items() for _ in range(50)]
    ordinary = [f"{'the_committee_of_the_internationalisation_report_' * n}{i}_of_the_year" for n in (1, 2) for i in range(60)]
    rows = find_secrets(documents(spark, [f"see {t} here" for _, t in keys] + ordinary)).collect()
    found = collections.Counter(keys[r.doc_id][0] for r in rows if r.doc_id < len(keys) and [(s.start, s.end) for s in r.spans] == [(4, 4 + len(keys[r.doc_id][1]))])
    assert all(found[kind] >= 45 for kind in kinds), found
    assert not any(r.spans for r in rows if r.doc_id >= len(keys))


def test_shards_have_gapless_slots_and_a_new_shard_only_receives(spark):
    rows = assign_shards(documents(spark, [f"t{i % 7}" for i in range(3000)])).collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert sorted(by) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in by.values())
    assert min(map(len, by.values())) > 250 and 200 < sum(r.grown_shard == 8 for r in rows) < 480


def test_mix_meets_targets_within_a_document_and_repeats(spark):
    rng = random.Random(4)
    docs = documents(spark, [" ".join(prose(rng, rng.randrange(1, 60))) for _ in range(9000)] + ODD, ("b", "a", "a", "a", None))
    rows = source_mix(docs).collect()
    taken, target, whole = collections.Counter(), {}, {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source], whole[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(whole.values()))
    assert all(abs(taken[s] - target[s]) <= 30000 and target[s] <= 3 * whole[s] + 1e-6 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, source_mix(docs).collect()))
    assert mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_fingerprints_of_equal_texts_are_equal_and_likeness_is_graded(spark):
    text = "the cat sat on a mat and the dog lay in the sun with an old bone for the day " * 3 + "and the last word is here"
    rows = spark.createDataFrame([(1, text, text), (2, text, text[:90] + " the moon was over a hill"), (3, text, "the other story of a fish"), (4, None, "")], "doc_id long, text string, other string")
    got = {r.doc_id: r for r in compare_fingerprints(rows, "doc_id", "text", {"other": "other"}).collect()}
    assert got[1].fingerprint == got[1].other_fingerprint and got[1].near_other == 1 == got[4].near_other
    assert 1 > got[2].near_other > got[3].near_other


def test_one_sentence_leaves_the_fingerprint_of_a_list_almost_whole():
    dishes = " ".join(f"dish{i}" for i in range(60))
    plain, longer, within = signatures(pa.array([dishes, dishes + " the cook was here", dishes.replace("dish30", "the")]))
    assert len(plain) == 60 and likeness(plain, longer) > 0.8 and likeness(plain, within) > 0.6


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A byte-level tokenizer of single bytes and a few pairs, as both kinds of files."""
    tokenizers = pytest.importorskip("tokenizers")
    from tokenizers import models, normalizers, pre_tokenizers

    folder = tmp_path_factory.mktemp("tokenizer")
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {c: i for i, c in enumerate([*letters, "or", "wor"])}
    made = tokenizers.Tokenizer(models.BPE(vocabulary, [("o", "r"), ("w", "or")]))
    made.normalizer, made.pre_tokenizer = normalizers.NFC(), pre_tokenizers.ByteLevel(add_prefix_space=False)
    made.save(str(folder / "t.json"))
    ranks = [bytes([i]) for i in range(256)] + [b"or", b"wor"]
    (folder / "t.tiktoken").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(ranks)))
    return made, folder, ranks


def test_token_counts_equal_the_whole_texts_encoding(spark, tokenizer):
    made, folder, _ = tokenizer
    texts = [*ODD, "word  word\n\n word \x1c word", "word word word!"]
    got = {r.doc_id: r.n_tokens for r in token_counts(documents(spark, texts), str(folder / "t.json")).collect()}
    assert got == {i: len(made.encode(t or "").ids) for i, t in enumerate(texts)}


def test_packed_rows_give_back_every_text(spark, tokenizer):
    assert SPLIT
    _, folder, ranks = tokenizer
    back = collections.defaultdict(list)
    for r in packed_rows(documents(spark, ODD), str(folder / "t.tiktoken"), 64).collect():
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == 64 and r.cu_seqlens[-1] == r.n_tokens and r.position_resets[0] == 0
        for doc, at, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            back[doc].append((at, b"".join(ranks[i] for i in ids[a:b])))
    assert {d: b"".join(x for _, x in sorted(p)).decode() for d, p in back.items()} == {i: t for i, t in enumerate(ODD) if t}


def test_best_fit_takes_the_fullest_bin_with_room():
    rng = random.Random(5)
    sizes = [rng.randrange(1, 101) for _ in range(400)]
    bins, plain = best_fit_decreasing(sizes, 100), []
    for size in sorted(sizes, reverse=True):
        fit = [b for b in plain if sum(b) + size <= 100]
        max(fit, key=sum).append(size) if fit else plain.append([size])
    assert sorted(i for b in bins for i in b) == list(range(400)) and len(bins) == len(plain)
    assert all(sum(sizes[i] for i in b) <= 100 for b in bins)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(6)
    texts = [" ".join(w + ("$$$" if i % 2 and rng.random() < 0.8 else "") for w in prose(rng, 60)) for i in range(400)] + ODD
    docs, labels = documents(spark, texts), spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality(docs, labels)).select("doc_id", "score", "predicted").collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in rows if 200 <= r.doc_id < 400]) > 0.95
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).where("score = 0.5").count() == len(texts)


def test_urls_follow_the_longest_rule(spark):
    rules = [("org/", True), ("bad.org/x", False), ("com/", False)]
    urls = ["http://A.bad.ORG/x1?q=1", "https://bad.org/y", "http://notorg/x", "http://z.com/a#b", "ftp://other.net", "no scheme", None, ""]
    urls += [f"http://h{i}.org/p/{i}" for i in range(30)] + [f"http://h{i}.com/{i}?a={i}&b=1" for i in range(30)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(got[i].rule, got[i].verdict) for i in (0, 1, 3)] == [("bad.org/x", "block"), ("org/", "allow"), ("com/", "block")]
    assert (got[0].host, got[0].path, got[5].host, got[6].path) == ("a.bad.org", "/x1", "", "")
    assert all(r.verdict in ("allow", "block") for r in got.values()) and got[2].rule is None


def test_copies_of_one_url_do_not_hide_the_others_from_the_trees(spark):
    rules = [("good.net/a", True), ("bad.org/a", False)]
    urls = [f"http://{h}/a{i}" for h in ("good.net", "bad.org") for i in range(100)]
    hot = spark.createDataFrame([(u,) for u in urls], "url string").orderBy(F.xxhash64("url")).first().url
    rows = spark.createDataFrame(list(enumerate(urls + ["http://bad.org/b", "http://good.net/b"] + [hot] * 3000)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(rows, rules, most=50).where("page_id in (200, 201)").collect()}
    assert got[200].verdict == "block" and got[201].verdict == "allow"


def test_empty_tables_give_empty_results(spark, tokenizer):
    folder, docs = tokenizer[1], documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(docs), find_contamination(docs, items), find_secrets(docs), assign_shards(docs), source_mix(docs),
                   token_counts(docs, str(folder / "t.json")), packed_rows(docs, str(folder / "t.tiktoken"))):
        assert result.count() == 0
