"""Ratings by opposition against a dense solution of the same least squares, and the laws of the course of play."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from creasework import jobs
from creasework.plans.ratings import PENALTY
from tests.conftest import scale


def dense_solution(rows):
    """Rates by (role, name) for deliveries (batter, bowler, runs), from one dense system over all players."""
    names = {("batter", r[0]) for r in rows} | {("bowler", r[1]) for r in rows}
    index = {name: i for i, name in enumerate(sorted(names))}
    mean = np.mean([r[2] for r in rows])
    left, right = np.eye(len(index)) * PENALTY, np.zeros(len(index))
    for batter, bowler, runs in rows:
        pair = [index["batter", batter], index["bowler", bowler]]
        left[np.ix_(pair, pair)] += 1
        right[pair] += runs - mean
    return {name: mean + value for name, value in zip(sorted(names), np.linalg.solve(left, right), strict=True)}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_ratings_equal_a_dense_solution(spark, folder_name):
    folder = scale(folder_name)
    balls = collections.defaultdict(list)
    tidied = jobs.build_ball_by_ball(spark, folder)
    for r in tidied.select("match_type", "batter", "bowler", "batter_runs").collect():
        balls[r.match_type].append(tuple(r)[1:])
    found = collections.defaultdict(dict)
    for r in jobs.rate_players_by_opposition(spark, folder).collect():
        own = [b[2] for b in balls[r.match_type] if b[r.role == "bowler"] == r.player_name]
        assert r.balls == len(own) and r.raw_rate == pytest.approx(np.mean(own))
        found[r.match_type][r.role, r.player_name] = r.adjusted_rate
    assert found.keys() == balls.keys()
    for match_type, rows in balls.items():
        assert found[match_type] == pytest.approx(dense_solution(rows), abs=1e-6)


def test_every_delivery_is_in_the_ball_by_ball_table_once_and_replays(spark, small):
    rows = jobs.build_ball_by_ball(spark, small).collect()
    staged = {r.delivery_id: r for r in spark.read.parquet(f"{small}/staged_deliveries.parquet").collect()}
    overs = {r.over_id: r for r in spark.read.parquet(f"{small}/staged_overs.parquet").collect()}
    out = collections.Counter(r.delivery_id for r in spark.read.parquet(f"{small}/staged_wickets.parquet").collect()
                              if r.kind not in ("retired hurt", "retired not out"))
    assert sorted(r.delivery_id for r in rows) == sorted(staged)

    def turn(r):
        ball = staged[r.delivery_id]
        return r.match_id, r.innings_number, r.innings_id, overs[ball.over_id].over_number, ball.over_id, ball.delivery_number, r.delivery_id

    match = innings = None
    for r in sorted(rows, key=turn):
        if r.match_id != match:
            match, runs = r.match_id, collections.Counter()
        if r.innings_id != innings:
            innings, balls, score, wickets = r.innings_id, 0, 0, 0
        balls, score, wickets = balls + 1, score + r.total_runs, wickets + out[r.delivery_id]
        runs[r.batting_team] += r.total_runs
        assert (r.ball_number, r.score, r.wickets, r.lead) == (balls, score, wickets, 2 * runs[r.batting_team] - sum(runs.values()))


def test_spells_add_up_to_careers(spark, small):
    sums = [F.sum(c).alias(c) for c in ("balls", "runs_conceded", "wickets")]
    spells = jobs.bowler_spells(spark, small).groupBy("player_name").agg(*sums).collect()
    careers = jobs.bowler_career_stats(spark, small).select("player_name", "balls", "runs_conceded", "wickets").collect()
    assert sorted(map(tuple, spells)) == sorted(map(tuple, careers))


def test_states_of_play_cover_every_delivery(spark, small):
    total = jobs.expected_runs_remaining(spark, small).agg(F.sum("deliveries")).first()[0]
    assert total == spark.read.parquet(f"{small}/staged_deliveries.parquet").count()
