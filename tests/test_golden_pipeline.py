"""The whole pipeline on six made-up match documents: load into an empty warehouse,
repair names, publish the star, and answer the questions."""

from __future__ import annotations

import os
import tempfile

import pytest

from creasework.functions.names import load_rules
from creasework.operators import loading
from creasework.plans import questions
from creasework.sources.warehouse import Warehouse
from tests.golden import RULES, match_file_rows

MATCH_FILES = "file_name string, received_at timestamp, body string"


@pytest.fixture(scope="module")
def loaded(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="golden-", dir=os.environ.get("TMPDIR", "/tmp")))
    files = spark.createDataFrame(match_file_rows(), MATCH_FILES)
    first = loading.ingest(warehouse, files)
    rules = load_rules(spark.createDataFrame(RULES, "bad_text string, good_text string, apply_order int"))
    loading.tidy(warehouse, rules)
    star = loading.publish_star(warehouse)
    ids = {r.source_filename: r.match_id for r in warehouse.staging()["staged_matches"].collect()}
    return warehouse, files, first, star, ids


def test_staging_row_counts(loaded):
    warehouse, _, first, _, _ = loaded
    staging = warehouse.staging()
    counts = {t: staging[t].count() for t in staging}
    assert counts == {"staged_matches": 6, "staged_innings": 5, "staged_overs": 5,
                      "staged_deliveries": 8, "staged_wickets": 5}
    report = {r.source_filename: (r.n_innings, r.n_overs, r.n_deliveries, r.n_wickets)
              for r in first.report.collect()}
    assert report["m1"] == (2, 3, 6, 3)
    assert report["m3"] == (2, 1, 2, 2)


def test_win_columns(loaded):
    warehouse = loaded[0]
    got = {r.source_filename: (r.win_type, r.win_margin) for r in warehouse.staging()["staged_matches"].collect()}
    assert got == {"m1": ("innings", 1), "m2": (None, None), "m3": ("wickets", 5), "m4": ("wickets", 5),
                   "m5": (None, None), "m6": ("runs", 7)}


def test_dimensions_and_bridges(loaded):
    star = loaded[3]
    assert sorted(r.team_name for r in star["dim_team"].collect()) == ["Australia", "Namibia", "Pakistan"]
    assert sorted(r.city for r in star["dim_city"].collect()) == ["Perth", "Sydney", "Unknown"]
    assert sorted(r.player_name for r in star["dim_player"].collect()) == [
        "A1", "A2", "A3", "N1, Jr", "P1", "P2", "S Fouche"]
    assert star["match_date_bridge"].count() == 7
    assert star["match_player_bridge"].count() == 24
    assert star["match_innings_bridge"].count() == 5


def test_match_totals(loaded):
    star, ids = loaded[3], loaded[4]
    totals = {r.match_id: (r.total_overs, r.total_runs) for r in star["fact_match"].collect()}
    assert totals[ids["m1"]] == (3, 211)
    assert totals[ids["m3"]] == (1, 90)
    assert totals[ids["m4"]] == (1, None)
    assert totals[ids["m2"]] == (None, None)


def test_questions(loaded):
    star, ids = loaded[3], loaded[4]
    by_id = {v: k for k, v in ids.items()}
    assert sorted(by_id[r.match_id] for r in questions.matches_in_city(star).collect()) == ["m1", "m4"]
    assert {by_id[r.match_id]: r.TotalWicketsTaken for r in questions.wickets_per_match(star).collect()} == \
        {"m1": 3, "m3": 1}
    assert sorted(r.player_name for r in questions.players_for_team(star).collect()) == ["P1", "P2"]
    assert [tuple(r) for r in questions.bowler_wickets(star).collect()] == [("A1", 2), ("S Fouche", 1)]
    once = {r.player_name: r.TotalWicketsTaken for r in questions.bowler_wickets(star, once_per_match=True).collect()}
    assert once == {"A1": 1, "S Fouche": 1}
    names = {r.player_id: r.player_name for r in star["dim_player"].collect()}
    top = sorted((by_id[r.match_id], names[r.batsman_id], r.TotalRuns) for r in questions.top_scorers(star).collect())
    assert top == [("m1", "A1", 4), ("m1", "P1", 101), ("m3", "A1", 90)]
    assert sorted(tuple(r) for r in questions.bowler_economy(star).collect()) == [
        ("A1", 2, 203, 101), ("A2", 1, 0, 0), ("P1", 1, 8, 8), ("S Fouche", 1, 90, 90)]
    assert [(by_id[r.match_id], r.player_name, r.TotalRuns) for r in questions.centuries(star).collect()] == \
        [("m1", "P1", 101)]
    assert len(questions.centuries(star, inclusive=True).collect()) == 2
    margins = [tuple(r) for r in questions.best_win_margins(star).collect()]
    assert sorted(margins, key=repr) == sorted(
        [("Australia", "wickets", 5, "Cup"), ("Australia", "wickets", 5, None), ("Pakistan", "runs", 7, None)],
        key=repr)
    assert sorted(tuple(r) for r in questions.event_top_wicket_takers(star).collect()) == [
        ("Cup", "A1", 1, 1), ("Cup", "A2", 1, 1), ("Cup", "P1", 1, 1), ("Cup", "S Fouche", 1, 1)]
    assert [(by_id[r.match_id], r.total_runs) for r in questions.high_scoring_matches(star).collect()] == \
        [("m1", 211)]
    assert questions.high_scoring_matches(star, exact=True).count() == 0


def test_load_checks_and_warnings(loaded):
    star = loaded[3]
    checks = {r.check_name: r.offending for r in star["_checks"].collect()}
    assert len(checks) == 14
    assert checks["matches_without_innings"] == 3
    assert checks["innings_without_overs"] == 1
    assert all(v == 0 for k, v in checks.items() if k not in loading_warnings())


def loading_warnings():
    from creasework.operators.quality import WARNING_CHECKS
    return WARNING_CHECKS


def test_second_load_adds_nothing(loaded, spark):
    warehouse, files = loaded[0], loaded[1]
    again = loading.ingest(warehouse, files)
    assert again.report.count() == 0
    report = loading.load_report(again.landed).collect()[0]
    assert (report.n_current, report.n_loaded, report.n_skipped, report.n_quarantined) == (6, 0, 6, 0)
    assert warehouse.staging()["staged_matches"].count() == 6
