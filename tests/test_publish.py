"""Published documents flatten back into the staged values; copies of a match are found under any file name."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from creasework import jobs
from creasework.operators.publish import duplicate_documents, match_documents
from creasework.operators.validate import classify, valid_documents
from creasework.sources.documents import current_files, parse_documents
from tests import brute
from tests.conftest import scale
from tests.golden import DOCUMENTS


def staged_levels(staging):
    """The rows that flattening the published documents must give, from repaired staging in plain Python."""
    tables = {name: [r.asDict() for r in staging[name].collect()] for name in ("staged_matches", "staged_innings", "staged_overs", "staged_deliveries", "staged_wickets")}

    def children(table, parent, *order):
        found = {}
        for row in sorted(tables[table], key=lambda r: [r[c] for c in order]):
            found.setdefault(row[parent], []).append(row)
        return found

    innings, overs = children("staged_innings", "match_id", "innings_number", "innings_id"), children("staged_overs", "innings_id", "over_number", "over_id")
    deliveries = children("staged_deliveries", "over_id", "delivery_number", "delivery_id")
    wickets = children("staged_wickets", "delivery_id", "wicket_id")
    first = {}
    for m in sorted(tables["staged_matches"], key=lambda r: r["match_id"]):
        first.setdefault(m["source_filename"], m)
    out = {level: [] for level in ("flatten_matches", "flatten_innings", "flatten_overs", "flatten_deliveries", "flatten_wickets")}
    for stem, m in first.items():
        decided = None not in (m["winning_team"], m["win_type"], m["win_margin"])
        out["flatten_matches"].append((
            stem, m["match_date"], m["city"] or "Unknown", m["match_type"], m["result"], m["team1"], m["team2"], m["winning_team"],
            m["win_type"] if decided else None, m["win_margin"] if decided else None, m["event_name"], m["team1_players"], m["team2_players"]))
        for i, inn in enumerate(innings.get(m["match_id"], []), 1):
            out["flatten_innings"].append((stem, i, inn["team"]))
            for o, over in enumerate(overs.get(inn["innings_id"], []), 1):
                out["flatten_overs"].append((stem, i, o, over["over_number"]))
                for n, d in enumerate(deliveries.get(over["over_id"], []), 1):
                    outs = wickets.get(d["delivery_id"], [])
                    out["flatten_deliveries"].append((stem, i, o, n, *[d[c] for c in ("batter", "bowler", "non_striker", "total_runs", "batter_runs", "extras")],
                                                      d["wicket_taken"] or bool(outs)))
                    out["flatten_wickets"] += [(stem, i, o, n, w, x["player_out"], x["kind"]) for w, x in enumerate(outs, 1)]
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_published_documents_flatten_back_into_staging(spark, folder_name):
    staging = jobs.tidied_staging(spark, scale(folder_name))
    published = match_documents(staging).persist()
    bodies = {r.file_name.removesuffix(".json"): r.body for r in published.collect()}
    assert {name: brute.problem(body) for name, body in bodies.items()} == dict.fromkeys(bodies)
    landed = published.select("file_name", F.current_timestamp().alias("received_at"), "body")
    assert valid_documents(classify(parse_documents(current_files(landed)))).count() == len(bodies)
    expected = staged_levels(staging)
    for level, rows in brute.flattened(bodies).items():
        assert sorted(map(repr, rows)) == sorted(map(repr, expected[level])) and rows, level
    sums = published.agg(*[F.sum(c) for c in ("n_innings", "n_overs", "n_deliveries", "n_wickets")]).first()
    assert list(sums) == [len(expected[f"flatten_{c}"]) for c in ("innings", "overs", "deliveries", "wickets")]


def test_copies_of_a_match_under_other_names(spark):
    original = DOCUMENTS["m1"]
    reordered = {"extra": [1], "innings": original["innings"], "info": dict(reversed(original["info"].items()))}
    changed = json.loads(json.dumps(original))
    changed["info"]["teams"].reverse()
    day = dt.datetime(2020, 1, 1)
    files = [("b.json", day, json.dumps(original)), ("a.json", day, json.dumps(reordered, indent=3, ensure_ascii=False)),
             ("c.json", day - dt.timedelta(1), json.dumps(changed)), ("d.json", day + dt.timedelta(1), json.dumps(original))]
    landed = spark.createDataFrame(files, "file_name string, received_at timestamp, body string")
    found = duplicate_documents(valid_documents(classify(parse_documents(current_files(landed))))).collect()
    assert {(r.source_filename, r.first_source_filename, r.copies) for r in found} == {("a", "a", 3), ("b", "a", 3), ("d", "a", 3)}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_copies_equal_a_comparison_of_flattened_rows(spark, folder_name):
    folder = scale(folder_name)
    latest = brute.current_files([tuple(r) for r in jobs.read_match_files(spark, folder).collect()])
    groups = {}
    for name, (received, body) in latest.items():
        if brute.problem(body) is None:
            stem = name.removesuffix(".json")
            groups.setdefault(repr(brute.flattened({"": body})), []).append((received, stem))
    expected = {(stem, received, min(g)[1], len(g)) for g in groups.values() if len(g) > 1 for received, stem in g}
    assert {tuple(r) for r in jobs.duplicate_match_documents(spark, folder).collect()} == expected
