"""Random keys and ordinary identifiers told apart; base patterns against plain Python. All keys and passwords are made up."""

from __future__ import annotations

import random
import re
import string

from creasework.llm.secrets import KINDS, find_secrets
from tests.llm.test_operators import ODD, documents

WORDS = """
account active address after archive article backup balance basic before billing branch bridge browser buffer build button cache calendar camera
center change channel chapter client cluster collect column comment commit compare complete config connect content context control convert country
create current customer daily data default delete deliver deploy design detail device discount document domain download driver editor email enable
engine entry error event example export factory feature filter finance folder format forward frame function garden gateway general global group
handler header health history holiday image import index inline input insert internal invoice journal kernel keyboard language latest layout legal
letter library license limit listener local logger machine manager market master matrix measure member memory message method metric minute mobile
model module monitor monthly network normal notes number object office online option order output package page parser partner payment person picture
planning platform player plugin policy portal power preview price primary print private process product profile program project provider public
quality quarter query question queue quick random reader record region release remote render report request reserve response result return review
river rotate router sample schedule schema search season second section secure select server service session setting shadow shared shipping signal
simple single source special standard status storage stream string summary support switch system table target template tender thread ticket timeout
token tools traffic transfer trigger update upload user value vector version video visitor wallet weather weekly widget window winter worker writer
yearly
""".split()


def snake_case(rng):
    return "_".join(rng.choices(WORDS, k=rng.randrange(3, 6))) + f"_{rng.randrange(200)}"


def dated_slug(rng):
    return f"{rng.randrange(2000, 2025)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}-" + "-".join(rng.choices(WORDS, k=rng.randrange(2, 5)))


def camel_case(rng):
    return "".join(w.title() for w in rng.choices(WORDS, k=rng.randrange(3, 6))) + str(rng.randrange(100))


def path(rng):
    return "/".join(rng.choices(WORDS, k=rng.randrange(3, 6))) + f"/v{rng.randrange(9)}"


def reported(spark, tokens):
    rows = find_secrets(documents(spark, [f"see {t} here" for t in tokens])).collect()
    return {r.doc_id for r in rows if r.spans}


def random_keys(rng, n):
    letters = string.ascii_letters + string.digits
    kinds = [(string.ascii_lowercase + string.digits, 24), (string.ascii_uppercase + string.digits, 40), (letters, 32), (letters + "+/", 44), (letters + "-_", 43)]
    return [[key for key in ("".join(rng.choices(alphabet, k=size)) for _ in range(n)) if re.search("[0-9]", key)] for alphabet, size in kinds]


def test_ordinary_identifiers_are_left_alone_and_random_keys_found(spark):
    rng = random.Random(6)
    ordinary = [make(rng) for make in (snake_case, dated_slug, camel_case, path) for _ in range(200)]
    assert len(reported(spark, ordinary)) <= 40
    keys = random_keys(rng, 100)
    flat = [k for kind in keys for k in kind]
    found, at = reported(spark, ordinary + flat), len(ordinary)
    assert sum(i < at for i in found) <= 40
    for kind in keys:
        assert sum(at <= i < at + len(kind) for i in found) >= 0.9 * len(kind)
        at += len(kind)


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(7)
    pieces = ["password", "Secret", "api_key", "APIKEY", "token", '"', "'", ":", "=", " ", "  ", "\t", "abc", "abcdef", "x1/+_.-", "AKIA", "AKIA" + "Q7" * 9, "0a1b" * 6, "0A", "ß", "😀", "\n", "passwd"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(600)] + ODD
    patterns = [(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    for row in find_secrets(documents(spark, texts)).collect():
        expected = [(m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(patterns)
                    for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m[group]) >= least]
        assert [tuple(s) for s in row.base_spans] == sorted(expected)
        assert set(row.base_spans) <= set(row.spans) and all(0 <= s.kind < len(KINDS) for s in row.spans)
