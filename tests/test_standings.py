"""Event tables and namesakes on small matches made up for the tests."""

from __future__ import annotations

import datetime as dt

from creasework.plans.teams import event_standings, find_namesakes

MATCH = ("match_id long, match_date array<string>, match_type string, event_name string, team1 string, team2 string, winning_team string, "
         "team1_players array<string>, team2_players array<string>, source_filename string")


def match(number, team1, team2, winner, name=None, days=("2020-05-01",), event="Cup", players=(["A"], ["B"])):
    return number, list(days), "T20", event, team1, team2, winner, *players, name or f"f{number}"


def staged(spark, matches, innings):
    """Staging of some matches; innings are (match_id, team, runs of each over, or None for an over without deliveries)."""
    numbered = list(enumerate(innings))
    overs = [(100 * i + j, i, runs) for i, (_, _, by_over) in numbered for j, runs in enumerate(by_over)]
    return {"staged_matches": spark.createDataFrame(matches, MATCH),
            "staged_innings": spark.createDataFrame([(i, m, t) for i, (m, t, _) in numbered], "innings_id long, match_id long, team string"),
            "staged_overs": spark.createDataFrame([o[:2] for o in overs], "over_id long, innings_id long"),
            "staged_deliveries": spark.createDataFrame([(o, r) for o, _, runs in overs if runs is not None for r in (runs, 0)], "over_id long, total_runs int")}


def test_ties_missing_rates_and_a_file_staged_twice(spark):
    matches = [match(1, "X", "Y", "X"), match(2, "Z", "W", "Z"), match(3, "V", "U", None), match(4, "T", "S", None), match(5, "X", "Y", "X", name="f1"),
               match(6, "X", "Y", "X", event=None), match(7, "X", "Y", "Y", days=("2021-01-01", "2020-05-01")), match(8, "Z", "Z", "Q")]
    innings = [(1, "X", [6, 7, None]), (1, "Y", [4]), (2, "Z", [6, 7]), (2, "W", [4]), (3, "V", [3]), (5, "X", [30]), (6, "X", [30])]
    rows = event_standings(staged(spark, matches, innings)).collect()
    table = {(r.year, r.team_name): (r.played, r.won, r.lost, r.undecided, r.points, r.net_run_rate, r.position) for r in rows}
    assert table == {
        (2020, "X"): (1, 1, 0, 0, 2, 2.5, 1), (2020, "Z"): (2, 1, 1, 0, 2, 2.5, 1),
        (2020, "V"): (1, 0, 0, 1, 1, None, 3), (2020, "U"): (1, 0, 0, 1, 1, None, 3), (2020, "T"): (1, 0, 0, 1, 1, None, 3), (2020, "S"): (1, 0, 0, 1, 1, None, 3),
        (2020, "Y"): (1, 0, 1, 0, 0, -2.5, 7), (2020, "W"): (1, 0, 1, 0, 0, -2.5, 7),
        (2021, "Y"): (1, 1, 0, 0, 2, None, 1), (2021, "X"): (1, 0, 1, 0, 0, None, 2)}


def test_namesakes_over_several_days_and_teams(spark):
    test_days = ("2020-05-01", "2020-05-02", "2020-05-03")
    matches = [match(1, "X", "Y", "X", days=test_days, players=(["Ann", "Bob", "Cat"], ["Dan"])),
               match(2, "Z", "W", "Z", days=("2020-05-02",), players=(["Ann"], ["Eve", "Eve"])),
               match(3, "V", "W", "V", days=("2020-05-03",), players=(["Ann", "Dan"], ["Cat"])),
               match(4, "U", "X", "X", days=("2020-06-01",), players=(["Bob"], ["Fay"])),
               match(5, "T", "S", "T", days=("2020-07-01",), players=(["Gus"], ["Gus"]))]
    once = spark.createDataFrame(matches, MATCH)
    expected = {"Ann": (["V", "X", "Z"], 2, dt.date(2020, 5, 2)), "Cat": (["W", "X"], 1, dt.date(2020, 5, 3)),
                "Dan": (["V", "Y"], 1, dt.date(2020, 5, 3)), "Gus": (["S", "T"], 1, dt.date(2020, 7, 1))}
    for rows in (once, once.union(once)):
        assert {r.player_name: tuple(r)[1:] for r in find_namesakes(rows).collect()} == expected
