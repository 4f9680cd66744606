"""Six small match documents, made up for the tests, with the odd cases the loader
must handle: an innings win that also lists runs, dates across a year end, a score of
exactly 100, a double dismissal, an empty wickets list, a tie for top score, no city,
event, winner or innings, a date before the calendar, both misspellings of one name,
a comma in a name, a batter on no roster, an innings without overs, an over without
deliveries, a winner without a margin."""

from __future__ import annotations

import datetime as dt
import json


def _d(batter, bowler, non_striker, runs, extras=0, wickets=None):
    delivery = {"batter": batter, "bowler": bowler, "non_striker": non_striker,
                "runs": {"batter": runs, "extras": extras, "total": runs + extras}}
    if wickets is not None:
        delivery["wickets"] = [{"player_out": p, "kind": k} for p, k in wickets]
    return delivery


ROSTERS = {"Pakistan": ["P1", "P2"], "Australia": ["A1", "A2"]}

DOCUMENTS = {
    "m1": {"info": {"city": "Sydney", "event": {"name": "Cup"}, "match_type": "Test",
                    "dates": ["2020-12-30", "2020-12-31", "2021-01-01"], "teams": ["Pakistan", "Australia"],
                    "players": ROSTERS, "outcome": {"winner": "Pakistan", "by": {"innings": 1, "runs": 12}}},
           "innings": [
               {"team": "Pakistan", "overs": [
                   {"over": 0, "deliveries": [_d("P1", "A1", "P2", 101), _d("P2", "A1", "P1", 100, 2)]},
                   {"over": 1, "deliveries": [
                       _d("P1", "A1", "P2", 0, wickets=[("P1", "bowled"), ("P2", "retired hurt")]),
                       _d("P2", "A2", "P1", 0, wickets=[("P2", "run out")])]}]},
               {"team": "Australia", "overs": [
                   {"over": 0, "deliveries": [_d("A1", "P1", "A2", 4), _d("A2", "P1", "A1", 4, wickets=[])]}]}]},
    "m2": {"info": {"match_type": "Test", "dates": ["1999-12-31"], "teams": ["Pakistan", "Australia"],
                    "players": ROSTERS, "outcome": {"result": "no result"}}, "innings": []},
    "m3": {"info": {"city": "Perth", "event": {"name": "Cup"}, "match_type": "Test", "dates": ["2020-06-01"],
                    "teams": ["Australia", "Namibia"],
                    "players": {"Australia": ["A1", "A2"], "Namibia": ["S FouchÃ©", "N1, Jr"]},
                    "outcome": {"winner": "Australia", "by": {"wickets": 5}}},
           "innings": [
               {"team": "Australia", "overs": [
                   {"over": 0, "deliveries": [
                       _d("A1", "S Fouché", "A3", 90),
                       _d("A3", "S Fouché", "A1", 0, wickets=[("A3", "caught"), ("A1", "retired not out")])]}]},
               {"team": "Namibia"}]},
    "m4": {"info": {"city": "Sydney", "match_type": "T20", "dates": ["2021-02-01"], "teams": ["Australia", "Pakistan"],
                    "players": ROSTERS, "outcome": {"winner": "Australia", "by": {"wickets": 5}}},
           "innings": [{"team": "Pakistan", "overs": [{"over": 0, "deliveries": []}]}]},
    "m5": {"info": {"city": "Perth", "match_type": "T20", "dates": ["2021-02-02"], "teams": ["Australia", "Pakistan"],
                    "players": ROSTERS, "outcome": {"winner": "Pakistan"}}, "innings": []},
    "m6": {"info": {"city": "Perth", "match_type": "T20", "dates": ["2021-02-03"], "teams": ["Australia", "Pakistan"],
                    "players": ROSTERS, "outcome": {"winner": "Pakistan", "by": {"runs": 7}}}, "innings": []},
}

# Repairs for the two spellings of one name.
RULES = [("S FouchÃ©", "S Fouche", 1), ("S Fouché", "S Fouche", 2)]

ARRIVED = dt.datetime(2022, 1, 1, 12, 0, 0)


def match_file_rows(extra: list[tuple[str, dt.datetime, str]] | None = None) -> list[tuple]:
    """One landed row per document (\\u-escaped JSON), plus any extra rows."""
    rows = [(f"{stem}.json", ARRIVED, json.dumps(doc)) for stem, doc in DOCUMENTS.items()]
    return rows + (extra or [])
