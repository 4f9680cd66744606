"""Allow or block web pages by host rules, and by boosted trees on lexical features where no rule fits.

The URLs that a rule decides are the labelled ones: the trees learn from them which lengths, depths, digit
shares, entropies, parameter counts and host suffixes go with a blocked page.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasework.llm.work import saved

#: About so many distinct labelled URLs of each verdict train the trees.
TRAINING_URLS = 50_000
#: Parts of the labelled URLs; a URL's suffix is described by the other parts in training.
FOLDS = 5
FEATURES = ["url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked", "suffix_rows"]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ://, A-Z in lower case) and path (up to ? or #); both empty without ://."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, bool]]) -> tuple[Column, Column]:
    """The longest rule (host/path, allowed) that fits a page, and whether it allows; both null without one.

    A rule fits its host and that host's subdomains, if the page's path starts with the rule's path.
    """
    name, allowed = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule, allow in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        name, allowed = F.when(fits, rule).otherwise(name), F.when(fits, allow).otherwise(allowed)
    return name, allowed


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the features that need the URL alone (columns url, host, path) and the host's suffix."""
    url = F.lower(F.coalesce("url", F.lit("")))
    length = F.greatest(F.length(url), F.lit(1))
    shares = [(F.length(url) - F.length(F.replace(url, F.lit(c), F.lit("")))) / length
              for c in string.ascii_lowercase + string.digits + "/.-_?=&"]
    return pages.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(F.array(*shares), F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
        "suffix": F.regexp_extract("host", r"[^.]*\.?[^.]*$", 0)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, bool]], most: int = TRAINING_URLS) -> DataFrame:
    """Judge every page (page_id, url): page_id, host, path, rule, verdict ('allow' or 'block') and blocked (a chance).

    The fitting rule decides, else the trees do: 'block' from a chance of 0.5 on. They know each host suffix
    by all URLs that a rule decides. In training, a URL's own fold is left out of that, so the trees can't read its verdict from its suffix. They are trained on about ``most`` distinct ones of each verdict, picked by their hash and
    weighted by their rows, with both verdicts weighted alike. Without URLs of both verdicts there is
    nothing to learn, and pages without a rule are allowed. Null and malformed URLs have an empty host and path and are
    judged like others. Each input row gives one row; other columns of the input are ignored.
    """
    host, path = host_and_path(F.col("url"))
    known = pages.select(F.col("page_id"), F.col("url"), host.alias("host"), path.alias("path"))
    rule, allowed = fitting_rule(F.col("host"), F.col("path"), rules)
    known = known.select("*", rule.alias("rule"), allowed.alias("allowed"))
    urls = saved(lexical_features(known.where("allowed is not null").groupBy("url", "host", "path", "allowed").agg(F.count("*").alias("n")))
                 .select("url", "suffix", "n", F.when(F.col("allowed"), 0.0).otherwise(1.0).alias("label"), *FEATURES[:6]))
    known = lexical_features(known)
    distinct = {r["label"]: r["count"] for r in urls.groupBy("label").count().collect()}
    by_rule = F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block")
    out = ["page_id", "host", "path", "rule"]
    if len(distinct) < 2:
        return known.select(*out, F.coalesce(by_rule, F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("blocked"))
    share = F.when(F.col("label") == 1, most / distinct[1.0]).otherwise(most / distinct[0.0])
    labelled = urls.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < share * (1 << 30)).persist()
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    average = urls.agg(F.sum(F.col("label") * F.col("n")) / F.sum("n")).collect()[0][0]
    fold = F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    by_fold = saved(urls.groupBy("suffix", fold).agg(F.sum(F.col("label") * F.col("n")).alias("blocks"), F.sum("n").alias("rows")))
    suffixes = by_fold.groupBy("suffix").agg(F.sum("blocks").alias("blocks"), F.sum("rows").alias("rows"))
    totals = suffixes.select("suffix", F.col("blocks").alias("all_blocks"), F.col("rows").alias("all_rows"))
    other_folds = by_fold.join(totals, "suffix").select("suffix", "fold", (F.col("all_blocks") - F.col("blocks")).alias("blocks"), (F.col("all_rows") - F.col("rows")).alias("rows"))

    def with_suffix(rows: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
        joined = rows.join(counts, keys, "left").fillna(0, ["blocks", "rows"]).withColumns({
            "suffix_blocked": (F.col("blocks") + 5 * average) / (F.col("rows") + 5), "suffix_rows": F.log1p("rows")})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)

    weight = F.col("n") * F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values())
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=1, weightCol="weight")
    model = trees.fit(with_suffix(labelled.select("*", fold), other_folds, ["suffix", "fold"]).withColumn("weight", weight))
    judged = model.transform(with_suffix(known, suffixes, ["suffix"])).withColumn("blocked", vector_to_array("probability")[1])
    learned = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    return judged.select(*out, F.coalesce(by_rule, learned).alias("verdict"), "blocked")
