"""Name repairs derived from staged names, against Python's own codecs and Unicode tables."""

from __future__ import annotations

import collections
import json
import re
import unicodedata

import pytest

from creasework import jobs
from creasework.functions.names import plain_form
from creasework.sources.tables import read_table
from tests.conftest import scale

STROKES = {"ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T"}


def plain(name):
    try:
        name = name.encode("cp1252").decode("utf-8")
    except UnicodeError:
        pass
    out = "".join(STROKES.get(c, c) for c in name)
    return re.sub("[̀-ͯ]+", "", re.sub("[À-ɏ]", lambda c: unicodedata.normalize("NFD", c[0]), out))


# Made-up spellings, most of them misread or accented in odd ways.
SPELLINGS = ["S FouchÃ©", "S Fouché", "S Fouche", "Ã˜rsted", "Ørsted", "Ñíguez ", " Łukasz", "ÃƒÂ©", "â‚¬uro", "€uro", "émile", "Ã", "Ã©é", "naïve Ã", "日本é",
             "", "A, B", "Ã\u0081bel", "Ábel", "Žižka", "Å½iÅ¾ka", "plain", "ß", "Æ", "x\x9dy", "’Dea", " é"]


def test_plain_forms_equal_pythons_codecs(spark):
    rows = spark.createDataFrame([(s,) for s in SPELLINGS] + [(None,)], "name string").select("name", plain_form("name").alias("plain")).collect()
    assert {r.name: r.plain for r in rows} == {s: plain(s) for s in SPELLINGS} | {None: None}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_fixes_of_all_staged_names(spark, folder_name):
    folder = scale(folder_name)
    uses = collections.Counter()
    for m in read_table(spark, folder, "staged_matches").select("team1_players", "team2_players").collect():
        uses.update(n for roster in m if roster for n in json.loads(roster))
    for table, columns in (("staged_deliveries", ["batter", "bowler", "non_striker"]), ("staged_wickets", ["player_out"])):
        for column in columns:
            for name, n in read_table(spark, folder, table).groupBy(column).count().collect():
                uses[name] += n
    forms = collections.defaultdict(set)
    for name in uses:
        forms[plain(name)].add(name)
    expected = {(name, form, uses[name]) for form, names in forms.items() if len(names) > 1 for name in names if name != form}
    found = jobs.derive_name_fixes(spark, folder).collect()
    assert len(found) == len(expected) > 0 and {tuple(r) for r in found} == expected
