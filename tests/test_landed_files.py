"""Validation and flattening of landed files against a plain-Python reading of the
same rules, on the samples and on hand-made faulty bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from creasework import jobs
from creasework.operators import validate
from creasework.sources.documents import current_files, parse_documents
from creasework.sources.tables import read_match_files
from tests import brute
from tests.conftest import scale
from tests.golden import DOCUMENTS

MATCH_FILES = "file_name string, received_at timestamp, body string"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_validation_and_flattening_match_brute_force(spark, folder_name):
    folder = scale(folder_name)
    rows = [tuple(r) for r in read_match_files(spark, folder).collect()]
    latest = brute.current_files(rows)
    expected = {name: brute.problem(body) for name, (_, body) in latest.items()}
    got = {r.file_name: r.problem for r in jobs.validate_match_files(spark, folder).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}
    count = jobs.match_document_count(spark, folder).collect()[0]
    assert (count.n_files, count.n_valid) == (len(latest), sum(v is None for v in expected.values()))
    valid = {name[:-len(".json")]: body for name, (_, body) in latest.items() if expected[name] is None}
    for job, rows in brute.flattened(valid).items():
        found = getattr(jobs, job)(spark, folder).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, rows)) and found, job


def _body(**changes):
    doc = json.loads(json.dumps(DOCUMENTS["m1"]))
    for path, value in changes.items():
        target = doc
        keys = path.split("__")
        for key in keys[:-1]:
            target = target[int(key)] if isinstance(target, list) else target[key]
        last = keys[-1]
        if value is KeyError:
            del target[last]
        else:
            target[int(last) if isinstance(target, list) else last] = value
    return json.dumps(doc)


# Faulty bodies, made up for the test: each names the path reported missing.
FAULTS = {
    "empty.json": ("", "malformed", None),
    "cut.json": (_body()[:200], "malformed", None),
    "array.json": ("[1, 2]", "malformed", None),
    "no_info.json": (_body(info=KeyError), "missing_key", "info"),
    "one_team.json": (_body(info__teams=["Pakistan"]), "missing_key", "info.teams"),
    "no_roster.json": (_body(info__players={"Pakistan": ["P1"]}), "missing_key", "info.players"),
    "event_no_name.json": (_body(info__event={}), "missing_key", "info.event.name"),
    "null_innings.json": (_body(innings=None), "missing_key", "innings"),
    "text_total.json": (_body(innings__0__overs__0__deliveries__0__runs__total="5"), "missing_key",
                        "innings.overs.deliveries.runs.total"),
    "no_kind.json": (_body(innings__0__overs__1__deliveries__0__wickets=[{"player_out": "P1"}]),
                     "missing_key", "innings.overs.deliveries.wickets.kind"),
    "number_type.json": (_body(info__match_type=20), "missing_key", "info.match_type"),
    "number_team.json": (_body(info__teams=["Pakistan", 5]), "missing_key", "info.teams"),
    "object_event_name.json": (_body(info__event={"name": {"name": "Cup"}}), "missing_key", "info.event.name"),
    "list_innings_team.json": (_body(innings__0__team=["Pakistan"]), "missing_key", "innings.team"),
    "number_batter.json": (_body(innings__0__overs__0__deliveries__0__batter=5), "missing_key", "innings.overs.deliveries.batter"),
    "flag_bowler.json": (_body(innings__0__overs__0__deliveries__0__bowler=True), "missing_key", "innings.overs.deliveries.bowler"),
    "number_city.json": (_body(info__city=5), None, None),
    "digits_batter.json": (_body(innings__0__overs__0__deliveries__0__batter='5 "x": 1'), None, None),
    "null_event.json": (_body(info__event=None), None, None),
    "null_wickets.json": (_body(innings__0__overs__0__deliveries__0__wickets=None), None, None),
}


def test_faulty_bodies(spark):
    when = dt.datetime(2023, 1, 1)
    rows = [(name, when, body) for name, (body, _, _) in FAULTS.items()]
    rows.append(("empty.json", when - dt.timedelta(days=1), _body()))
    classified = validate.classify(parse_documents(current_files(spark.createDataFrame(rows, MATCH_FILES))))
    got = {r.file_name: (r.problem, r.missing_path) for r in classified.collect()}
    assert got == {name: (p, path) for name, (_, p, path) in FAULTS.items()}
    for name, (body, expected, _) in FAULTS.items():
        assert brute.problem(body) == expected, name


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_late_file_arrivals_match_brute_force(spark, folder_name):
    folder = scale(folder_name)
    rows = [tuple(r) for r in read_match_files(spark, folder).collect()]
    expected = {}
    for name, (received, body) in brute.current_files(rows).items():
        if brute.problem(body) is not None:
            continue
        last = max(dt.date.fromisoformat(d) for d in json.loads(body)["info"]["dates"])
        midnight = dt.datetime(last.year, last.month, last.day)
        days = (received.replace(tzinfo=None) - midnight) // dt.timedelta(days=1)
        if days > 30:
            expected[name] = (last, days)
    got = {r.file_name: (r.last_match_date, r.days_late) for r in jobs.late_file_arrivals(spark, folder).collect()}
    assert got == expected


def test_every_key_of_a_delivery_is_looked_for_when_one_is_absent(spark):
    """Made-up documents of one delivery, each without one key."""
    def document(*path):
        ball = {"batter": "A", "bowler": "B", "non_striker": "C", "runs": {"batter": 1, "extras": 0, "total": 1}, "wickets": [{"player_out": "A", "kind": "bowled"}]}
        part = ball
        for step in path[:-1]:
            part = part[step][0] if step == "wickets" else part[step]
        if path:
            del part[path[-1]]
        info = {"dates": ["2020-01-01"], "match_type": "T20", "outcome": {}, "teams": ["X", "Y"], "players": {"X": ["A"], "Y": ["B"]}}
        return json.dumps({"info": info, "innings": [{"team": "X", "overs": [{"over": 0, "deliveries": [ball]}]}]})

    paths = [(), ("batter",), ("bowler",), ("non_striker",), ("runs",), *[("runs", k) for k in ("batter", "extras", "total")],
             *[("wickets", k) for k in ("player_out", "kind")]]
    rows = [(".".join(p) + ".json", dt.datetime(2020, 1, 2), document(*p)) for p in paths]
    classified = validate.classify(parse_documents(current_files(spark.createDataFrame(rows, MATCH_FILES))))
    found = {r.file_name: r.missing_path for r in classified.collect()}
    assert found == {name: "innings.overs.deliveries." + name.removesuffix(".json") if name != ".json" else None for name, _, _ in rows}
