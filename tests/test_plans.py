"""Plan shape of the read-only jobs: no Python functions in any plan, and no
Cartesian product outside the checks that join one-row aggregates."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from creasework import jobs
from creasework.operators import keys, loading
from creasework.plans import careers, history
from creasework.sources.tables import read_staging

ROW_LEVEL = ["wickets_per_match", "players_for_team", "bowler_wickets", "top_scorers", "bowler_economy",
             "centuries", "best_win_margins", "event_top_wicket_takers", "high_scoring_matches",
             "batter_career_stats", "bowler_career_stats", "innings_scorecard", "batting_partnerships",
             "season_run_leaders", "player_appearances", "team_results", "head_to_head",
             "validate_match_files", "flatten_deliveries", "dim_deliveries", "fact_match"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_plan_is_jvm_only_and_has_no_cartesian_product(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_delivery_names_are_resolved_without_shuffling_deliveries(spark, small):
    plan = _plan(jobs.dim_deliveries(spark, small))
    joins = re.findall(r"^\(\d+\) (\w+Join)", plan, flags=re.M)
    assert joins == ["BroadcastHashJoin"] * 3


def test_jobs_without_players_skip_the_name_lookup(spark, small):
    plan = _plan(jobs.wickets_per_match(spark, small))
    assert "changed-names" not in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any(s.startswith("ReadSchema: struct<over_id:bigint,batter:string,bowler:string,non_striker:string,"
                            "wicket_taken:boolean>") for s in scans), scans


@contextlib.contextmanager
def _broadcast_up_to(spark, size: str):
    """Within this, only tables known to be smaller are sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _shuffled_columns(plan: str) -> list[set[str]]:
    """The columns that each shuffle of a plan moves."""
    return [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, flags=re.M)]


def test_positions_leave_written_rows_in_place(spark, tmp_path):
    spark.range(20).selectExpr("id", "repeat('x', 100) as doc").write.parquet(str(tmp_path / "rows"))
    with _broadcast_up_to(spark, "-1"):
        placed = keys.with_positions(spark.read.parquet(str(tmp_path / "rows")))
        assert not [c for c in _shuffled_columns(_plan(placed)) if "doc" in c]
        assert sorted(r.position for r in placed.collect()) == list(range(1, 21))


def test_files_are_shuffled_once_to_meet_staged_ones(spark, small):
    with _broadcast_up_to(spark, "-1"):
        files = loading.current_files(jobs.read_match_files(spark, small))
        staged = read_staging(spark, small)["staged_matches"].selectExpr("source_filename as stem", "true as already_staged").distinct()
        shuffles = _shuffled_columns(_plan(files.join(staged, "stem", "left")))
    assert len([c for c in shuffles if c & {"body", "valueWithExtremumOrdering"}]) == 1


def test_removing_few_matches_does_not_shuffle_deliveries(spark, small):
    staging = read_staging(spark, small)
    with _broadcast_up_to(spark, "16k"):
        left = loading.remaining(staging, loading.cascade(staging, staging["staged_matches"].orderBy("match_id").limit(2)))
        assert not _shuffled_columns(_plan(left["staged_deliveries"]))


def test_partnerships_shuffle_single_deliveries_once(spark, small):
    with _broadcast_up_to(spark, "-1"):
        plan = _plan(careers.partnerships(read_staging(spark, small), read_staging(spark, small)["staged_wickets"]))
    assert len([c for c in _shuffled_columns(plan) if {"delivery_id", "batter_1"} <= c]) == 1


def test_player_figures_are_summed_by_match_not_by_over(spark, small):
    with _broadcast_up_to(spark, "-1"):
        staging = read_staging(spark, small)
        plan = _plan(history._figures_by_match(staging, staging["staged_matches"], []))
    assert not [c for c in _shuffled_columns(plan) if {"over_id", "name"} <= c]


def test_bodies_of_files_that_arrived_once_stay_in_place(spark, tmp_path):
    # Made-up bodies.
    day = dt.datetime(2024, 1, 1)
    rows = [(f"{i}.json", day, "once") for i in range(50)] + [("a.json", day, "old"), ("a.json", day + dt.timedelta(1), "new"), ("b.json", day, "copy"), ("b.json", day, "copy")]
    spark.createDataFrame(rows, "file_name string, received_at timestamp, body string").write.parquet(str(tmp_path / "files"))
    with _broadcast_up_to(spark, "16k"):
        files = loading.latest_files(spark.read.parquet(str(tmp_path / "files")))
        assert not [c for c in _shuffled_columns(_plan(files)) if "body" in c]
        found = sorted((r.file_name, r.stem, r.body) for r in files.collect())
    assert found == sorted([(f"{i}.json", str(i), "once") for i in range(50)] + [("a.json", "a", "new"), ("b.json", "b", "copy")])
