"""Secrets in texts: assignments, access keys, long hexadecimal strings, and strings that look random.

Patterns find the first three. For the fourth, every long mixed token is read in the smallest alphabet that holds its
characters, without separators, and a test battery asks whether it could be random: a chi-squared test of a uniform alphabet, a runs test
of digits among letters, and lag-one serial correlation. The first groups the alphabet into letters that are common in writing, other letters
and digits, since a short token says little about single characters: names and slugs have few rare letters, and their digits stand
together. Tokens that are not random are told apart by a
false-discovery procedure within each class of lengths over the whole corpus, since short tokens give weak evidence and
long ones strong. Where there are few such tokens it asks for much evidence; one that is less likely random than ``LEAST_CHANCE`` is never reported.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = "AKIA[A-Z0-9]{16,}", "[0-9a-f]{24,}"
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
_UPPER, _LOWER, _DIGITS = string.ascii_uppercase, string.ascii_lowercase, string.digits
#: Patterns of tokens without separators and their alphabets in the order of values; the first that fits holds.
ALPHABETS = [("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"), ("^[A-Z2-7]+$", _UPPER + "234567"), ("^[a-z2-7]+$", _LOWER + "234567"),
             ("^[A-Z0-9]+$", _UPPER + _DIGITS), ("^[a-z0-9]+$", _LOWER + _DIGITS), ("^[A-Za-z0-9]+$", _UPPER + _LOWER + _DIGITS),
             ("", _UPPER + _LOWER + _DIGITS + "+/")]
#: The alphabet's groups: letters common in European languages, other letters, digits, and signs.
_COMMON = "etaoinsrhl"
GROUPS = [_COMMON, "".join(sorted(set(_LOWER) - set(_COMMON))), _COMMON.upper(), "".join(sorted(set(_UPPER) - set(_COMMON.upper()))), _DIGITS, "+/"]
#: Tokens that random ones are so seldom like are ordinary, however few there are.
LEAST_CHANCE = 0.01
#: Shortest lengths of the classes; bins of the p-value's negative logarithm, two a unit.
LENGTH_CLASSES, LAST_BIN = [20, 32, 64], 400
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches (start, kind, end, in code points) whose ``group`` has ``least`` characters or more."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(a: Column, m: Column) -> Column:
        at = a["at"] + F.length(m["gap"])
        end = at + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(at.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        keep = F.coalesce(F.length(m["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda a: a["spans"])).otherwise(F.array().cast(_SPANS))


def _tail(z: Column) -> Column:
    """Negative logarithm of the chance of a normal value beyond z on either side (close approximation, 0 below the mean)."""
    z = F.greatest(z, F.lit(0.0))
    return 0.717 * z + 0.416 * z * z


def _upper_tail(z: Column) -> Column:
    """The same for values beyond z on its own side."""
    return F.when(z > 0, _tail(z) + math.log(2)).otherwise(0.0)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def evidence_against_randomness(token: Column) -> Column:
    """Bin of the battery's combined p-value for one token; higher bins are less random."""
    clean = F.translate(token, "-_=", "")
    letters = F.coalesce(*[F.when(clean.rlike(pattern), alphabet) for pattern, alphabet in ALPHABETS])
    plain = F.when(clean.rlike(ALPHABETS[0][0]), F.lower(clean)).otherwise(clean)

    def tests(x: Column) -> Column:
        clean, k = x["clean"], F.length(x["letters"])
        n = F.greatest(F.length(clean), F.lit(2)).cast("double")
        expected = [_count_of(x["letters"], group) * n / k for group in GROUPS]
        squares = sum(F.when(e > 0, (_count_of(clean, group) - e) ** 2 / e).otherwise(0.0) for group, e in zip(GROUPS, expected, strict=True))
        free = sum(F.when(e > 0, 1).otherwise(0) for e in expected) - 1
        # The cube root of a chi-squared value is nearly normal.
        uniform = (F.cbrt(squares / free) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free))
        values = F.transform(F.split(clean, ""), lambda c: F.instr(x["letters"], c) - (k + 1) / 2)
        steps = F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values)).alias("b"))
        digits = _count_of(clean, _DIGITS)
        turns = F.regexp_count(clean, F.lit("[0-9](?=[^0-9])|[^0-9](?=[0-9])"))
        mean = 2 * digits * (n - digits) / n
        runs = (mean - turns - 0.5) / F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
        products = F.aggregate(steps, F.lit(0.0), lambda s, v: s + v["a"] * v["b"])
        power = F.aggregate(values, F.lit(0.0), lambda s, v: s + v * v)
        serial = F.abs(products / F.greatest(power, F.lit(1e-9))) * F.sqrt(n)
        worst = F.greatest(_upper_tail(uniform), _upper_tail(runs), _tail(serial)) - math.log(3)
        return F.least(F.greatest(F.floor(2 * worst), F.lit(0)), F.lit(LAST_BIN)).cast("int")

    return F.transform(F.array(F.struct(plain.alias("clean"), letters.alias("letters"))), tests)[0]


def _mixed(token: Column) -> Column:
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]") & (F.length(F.translate(token, "+/_=-", "")) >= 16)


def _length_class(length: Column) -> Column:
    out = F.lit(0)
    for i, least in enumerate(LENGTH_CLASSES[1:], 1):
        out = F.when(length >= least, i).otherwise(out)
    return out


def rejection_bins(docs: DataFrame, text: str = "text", rate: float = 0.05) -> dict[int, int]:
    """For each class of lengths the first bin in which tokens count as not random, at a false-discovery rate.

    One small count for each class and bin reaches the driver, whatever the number of tokens.
    """
    tokens = (docs.where(F.col(text).rlike(TOKEN)).select(F.explode(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).alias("token"))
              .where(_mixed(F.col("token"))))
    counts = (tokens.select(_length_class(F.length("token")).alias("class"), evidence_against_randomness(F.col("token")).alias("bin"))
              .groupBy("class", "bin").agg(F.count("*").alias("n")))
    beyond = F.sum("n").over(Window.partitionBy("class").orderBy(F.desc("bin")))
    total = F.sum("n").over(Window.partitionBy("class"))
    passed = counts.select("class", "bin", beyond.alias("beyond"), total.alias("total")).where(F.col("total") * F.exp(-F.col("bin") / 2) <= rate * F.col("beyond"))
    return {r["class"]: r["bin"] for r in passed.groupBy("class").agg(F.min("bin").alias("bin")).collect()}


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rate: float = 0.05) -> DataFrame:
    """All secrets of every text, one row per input row: doc_id, base_spans and spans.

    Both are arrays of (start, kind, end) in code points, end exclusive, by start and then kind (numbers into KINDS).
    base_spans has assignments of values of six characters or more, access keys and hexadecimal strings; spans adds tokens
    that look random and touch none of these. Null and empty texts have none. Repeated rows give repeated results.
    """
    bins = rejection_bins(docs, text, rate)
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(_matches(body, ASSIGN, "assign", 2, 6), _matches(body, ACCESS, "access"), _matches(body, HEX, "hex"))
    found = docs.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("text"), F.array_sort(base).alias("base_spans"),
                        _matches(body, TOKEN, "random").alias("tokens"))
    least = math.ceil(-2 * math.log(LEAST_CHANCE)) - 1
    limits = F.array(*[F.lit(min(bins.get(i, LAST_BIN + 1), least)) for i in range(len(LENGTH_CLASSES))])

    def random(span: Column) -> Column:
        token = F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"])
        free = ~F.exists("base_spans", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return free & _mixed(token) & (evidence_against_randomness(token) < F.element_at(limits, _length_class(F.length(token)) + 1))

    more = F.when(F.size("tokens") > 0, F.filter("tokens", random)).otherwise(F.array().cast(_SPANS))
    return found.select("doc_id", "base_spans", F.array_sort(F.concat("base_spans", more)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
