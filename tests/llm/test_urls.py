"""What the trees learn about pages that no rule decides. All URLs are made up."""

from __future__ import annotations

import random

from creasework.llm.urls import judge_urls

RULES = [("net/", True), ("org/", False)]


def spam_like(rng, host):
    return f"http://{host}/{rng.randrange(10**9)}/win-{rng.randrange(10**6)}?id={rng.randrange(10**6)}&ref={rng.randrange(999)}&x={rng.randrange(99)}"


def clean_like(rng, host):
    return f"http://{host}/{rng.choice(['news', 'about', 'travel'])}/{rng.choice(['garden', 'history', 'music'])}"


def blocked_of_new_urls(spark, hosts):
    """How many of 100 spam-like and 100 clean-like URLs on new hosts are blocked, with labelled URLs on so many hosts."""
    rng = random.Random(4)
    urls = []
    for i in range(2000):
        make, top = (spam_like, "org") if i % 2 else (clean_like, "net")
        urls.append(make(rng, f"h{i % hosts}.{top}"))
    urls += [make(rng, f"new{i}.com") for make in (spam_like, clean_like) for i in range(100)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).where("page_id >= 2000").collect()
    return [sum(r.verdict == "block" for r in rows if (r.page_id >= 2100) == clean) for clean in (False, True)]


def test_new_hosts_are_judged_by_their_urls(spark):
    for hosts in (2000, 40):
        spam, clean = blocked_of_new_urls(spark, hosts)
        assert spam >= 80 and clean <= 20, (hosts, spam, clean)


def test_no_urls_and_other_columns(spark):
    schema = "page_id long, url string, suffix string, n int, host long, blocked string"
    assert judge_urls(spark.createDataFrame([], schema), RULES).count() == 0
    rows = [(1, "http://a.net/x", "s", 1, 2, "b"), (2, "http://a.org/x", None, None, None, None), (3, None, "s", 1, 2, "b")]
    assert {r.page_id: r.rule for r in judge_urls(spark.createDataFrame(rows, schema), RULES).collect()} == {1: "net/", 2: "org/", 3: None}
